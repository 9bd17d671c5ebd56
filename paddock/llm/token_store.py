"""Store a corpus as token ids in compact binary shards, and read them back.

Ids are replaced by their frequency rank over the whole corpus, so that common
ids take one byte. Each document's ranks are coded in whole bytes, one to four
each, with the byte counts held apart as two bits per id. Decoding is a table
lookup per control byte: which data bytes belong to each of its four ids. A
document's last control byte is filled up with ids of rank 0.

Shards are Parquet part files with one row per document. Documents ascend by id
within and across shards, and each row says how many ids precede it in its shard.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.common import read_table, stage
from paddock.llm.token_ids import TokenIds, vocabulary_path
from paddock.session import new_run_root

# Documents coded at a time within a batch.
CODED_AT_ONCE = 2000

# For each control byte, which of 16 bytes the data holds: one to four for each of its four ids.
_HELD = np.arange(4) < (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3)[:, :, None] + 1
_DATA_BYTES = _HELD.sum((1, 2))


def encode_ranks(ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Control and data bytes of unsigned 32-bit ranks, a multiple of four of them."""
    size = (ranks > 0xFF).astype(np.uint8)
    size += ranks > 0xFFFF
    size += ranks > 0xFFFFFF
    size = size.reshape(-1, 4)
    control = size[:, 0] | size[:, 1] << 2 | size[:, 2] << 4 | size[:, 3] << 6
    return control, ranks.astype("<u4", copy=False).view(np.uint8).reshape(-1, 4, 4)[_HELD[control]]


def decode_ranks(control: np.ndarray, data: np.ndarray) -> np.ndarray:
    """The ranks behind :func:`encode_ranks`."""
    out = np.zeros((len(control), 4, 4), np.uint8)
    out[_HELD[control]] = data
    return out.reshape(-1).view("<u4")


def _bytes_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a binary column, and where each value starts and the last one ends."""
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    return np.frombuffer(data or b"", np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def _binary(data: np.ndarray, ends: np.ndarray) -> pa.Array:
    """A binary column from its bytes and the end of each value."""
    offsets = np.concatenate([[0], ends]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))])


def _places(counts: np.ndarray) -> np.ndarray:
    """Positions of all ids when each document is padded to a multiple of four."""
    padding = -counts % 4
    return np.arange(counts.sum()) + np.repeat(np.cumsum(padding) - padding, counts)


def tokenize(docs: DataFrame, vocabulary: str, end_id: int, id_column: str, text_column: str) -> DataFrame:
    """``doc_id`` and ``ids`` (little-endian uint16, or uint32 for large vocabularies)."""
    end = end_id.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TokenIds.load(vocabulary)
        narrow = encoder.tokenizer.get_vocab_size() <= 1 << 16
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                ids = [encoder.encode(text.as_py()) + end for text in part.column(1)]
                if narrow:
                    ids = [np.frombuffer(x, "<u4").astype("<u2").tobytes() for x in ids]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([len(x) // (2 if narrow else 4) for x in ids], pa.int64()),
                     pa.array(ids, pa.binary())], ["doc_id", "n_tokens", "ids"])

    return docs.select(F.col(id_column).cast("long").alias("doc_id"), F.encode(text_column, "UTF-8").alias("text")) \
        .mapInArrow(run, "doc_id long, n_tokens long, ids binary")


def _ids(column: pa.Array, counts: np.ndarray) -> np.ndarray:
    """The ids of all documents of a batch."""
    data, _ = _bytes_of(column)
    return np.ascontiguousarray(data).view("<u2" if len(data) == 2 * counts.sum() else "<u4")


def id_counts(tokens: DataFrame) -> DataFrame:
    """How often each id occurs in the corpus: ``id``, ``count``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            found = np.bincount(_ids(batch.column(1), batch.column(0).to_numpy()), minlength=len(total))
            found[:len(total)] += total
            total = found
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["id", "count"])

    return tokens.select("n_tokens", "ids").mapInArrow(run, "id long, count long").groupBy("id").agg(
        F.sum("count").alias("count"))


def write_store(docs: DataFrame, path: str, vocabulary: str, end_id: int = 1, id_column: str = "doc_id",
                text_column: str = "text") -> None:
    """Write the ids of all rows of ``docs`` as a store below ``path``.

    Each document is its text's ids and ``end_id``; NULL or empty texts are the
    end id alone. NULL document ids come first; repeated ids are kept, next to
    each other. An empty table gives an empty store. Other columns are ignored.
    """
    spark = docs.sparkSession
    tokens = stage(tokenize(docs, vocabulary, end_id, id_column, text_column), "token-ids", "snappy")
    # one entry per id of the vocabulary at most
    ranking = [row.id for row in id_counts(tokens).orderBy(F.desc("count"), "id").collect()]
    spark.createDataFrame([(ranking,)], "ids array<long>").write.parquet(f"{path}/ranking")
    ranks = np.zeros(max(ranking, default=0) + 1, "<u4")
    ranks[ranking] = np.arange(len(ranking))
    ranks_of = spark.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, before = TaskContext.get().partitionId(), 0
        for whole in batches:
            for at in range(0, len(whole), CODED_AT_ONCE):
                batch = whole.slice(at, CODED_AT_ONCE)
                counts = batch.column(1).to_numpy()
                groups = -(-counts // 4)
                padded = np.zeros(4 * groups.sum(), "<u4")
                padded[_places(counts)] = ranks_of.value[_ids(batch.column(2), counts)]
                control, data = encode_ranks(padded)
                ends = np.cumsum(groups)
                data_ends = np.concatenate([[0], np.cumsum(_DATA_BYTES[control])])[ends]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(counts), shard)), batch.column(0), pa.array(before + np.cumsum(counts) - counts),
                     batch.column(1), _binary(control, ends), _binary(data, data_ends)],
                    ["shard", "doc_id", "before", "n_tokens", "control", "data"])
                before += int(counts.sum())

    tokens.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "n_tokens", "ids").mapInArrow(
        run, "shard long, doc_id long, before long, n_tokens long, control binary, data binary") \
        .write.option("compression", "zstd").parquet(f"{path}/shards")


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``ids`` (little-endian uint32) of every document.

    ``start`` is the number of ids of all documents before it.
    """
    shards = spark.read.parquet(f"{path}/shards")
    ids_of = spark.sparkContext.broadcast(np.array(spark.read.parquet(f"{path}/ranking").first().ids, "<u4"))
    # one row per shard, of which there are as many as tasks wrote
    sums = shards.groupBy("shard").agg(F.sum("n_tokens").alias("n")).orderBy("shard").collect()
    first = dict(zip([row.shard for row in sums], np.cumsum([0] + [row.n for row in sums]).tolist()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), CODED_AT_ONCE):
                batch = whole.slice(at, CODED_AT_ONCE)
                shard, before, counts = (batch.column(i).to_numpy() for i in (0, 2, 3))
                ranks = decode_ranks(_bytes_of(batch.column(4))[0], _bytes_of(batch.column(5))[0])
                ids = ids_of.value[ranks[_places(counts)]]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(1), pa.array(before + np.array([first[s] for s in shard.tolist()], np.int64)),
                     batch.column(3), _binary(ids.view(np.uint8), 4 * np.cumsum(counts))],
                    ["doc_id", "start", "n_tokens", "ids"])

    return shards.select("shard", "doc_id", "before", "n_tokens", "control", "data") \
        .mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary")


def run_token_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store all documents as ids and read them back; a checksum stands for the ids."""
    path = new_run_root(spark, "token-store")
    write_store(read_table(spark, tables_dir, "documents"), path, vocabulary_path("word_bpe_49k.json"))
    return read_store(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
