"""Pack documents into training sequences of bounded length and even cost.

Long documents are cut at the sequence length. What is left of each goes, in
descending order, to the open sequence of lowest estimated cost (linear in its
tokens plus quadratic in its documents, as attention within documents costs)
that still has room; a piece that fits nowhere whole is cut to fill the gaps.
Packing runs within blocks of documents inside each task: nothing is shuffled,
and a task that is run again gives the same sequences.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.common import read_table
from paddock.llm.token_ids import TokenIds, vocabulary_path

SEQUENCE_TOKENS = 1024
# Remainders packed together: bounds memory, and leaves at most one part-filled
# sequence per block.
BLOCK_DOCUMENTS = 4096
# Cost of a token, and of a pair of tokens in one document.
LINEAR_COST, QUADRATIC_COST = 1.0, 1.0 / 2048

PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def pack_lengths(lengths: list[int], capacity: int) -> list[list[tuple[int, int, int]]]:
    """Sequences for pieces shorter than ``capacity``, as (piece, start, length).

    There are as few sequences as the total allows. All are full but the last
    ones' rest, which is cut into lengths that are powers of two, so that
    nothing needs padding.
    """
    total = sum(lengths)
    full, rest = divmod(total, capacity)
    room = [capacity] * full + [1 << b for b in range(capacity.bit_length(), -1, -1) if rest >> b & 1]
    out: list[list[tuple[int, int, int]]] = [[] for _ in room]
    cost = lambda n: LINEAR_COST * n + QUADRATIC_COST * n * n
    # Sequences by cost, the rest's last. Those without room for a piece wait, by
    # room, for one that fits: pieces only get shorter. ``gaps`` has them by cost.
    ready = [(0.0 if i < full else math.inf, i) for i in range(len(room))]
    waiting: list[list[tuple[float, int]]] = [[] for _ in range(capacity + 1)]
    gaps: list[tuple[float, int, int]] = []
    longest = capacity
    for piece in sorted(range(len(lengths)), key=lambda p: (-lengths[p], p)):
        n, start = lengths[piece], 0
        for free in range(n, longest):
            for spent, i in waiting[free]:
                if room[i] == free:  # else filled since
                    heapq.heappush(ready, (spent, i))
        longest = n
        while ready and room[ready[0][1]] < n:
            spent, i = heapq.heappop(ready)
            waiting[room[i]].append((spent, i))
            heapq.heappush(gaps, (spent, i, room[i]))
        while n:
            if ready:
                spent, i = heapq.heappop(ready)
            else:  # no room for it whole: fill gaps, cheapest sequences first
                spent, i, free = heapq.heappop(gaps)
                if room[i] != free:
                    continue
            part = min(n, room[i])
            out[i].append((piece, start, part))
            room[i] -= part
            start, n = start + part, n - part
            if room[i]:
                heapq.heappush(ready, (spent + cost(part), i))
    return out


def pack(docs: DataFrame, vocabulary: str, end_id: int = 0, id_column: str = "doc_id", text_column: str = "text",
         capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per piece of each document, with its ids as little-endian uint32.

    A document is its text's ids and ``end_id``; a NULL or empty text is the end
    id alone. Pieces of one ``sequence_id`` lie gapless from ``offset`` 0; every
    id is in exactly one piece. A sequence shorter than ``capacity`` has a power
    of two of tokens. Repeated rows are packed each on their own; an empty
    table gives no rows; other columns are ignored.
    """
    end = end_id.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TokenIds.load(vocabulary)
        sequence = TaskContext.get().partitionId() << 40
        rows: list[tuple] = []
        held: list[tuple[int | None, int, int, bytes]] = []  # id, start, tokens of the document, ids
        size = 0

        def flush() -> Iterator[pa.RecordBatch]:
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(zip(*rows), [pa.int64()] * 6 + [pa.binary()])],
                    ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])
                rows.clear()

        def settle() -> None:
            nonlocal sequence
            for parts in pack_lengths([len(ids) // 4 for *_, ids in held], capacity):
                offset = 0
                for piece, start, n in parts:
                    doc, at, tokens, ids = held[piece]
                    rows.append((doc, at + start, n, tokens, sequence, offset, ids[4 * start:4 * (start + n)]))
                    offset += n
                sequence += 1
            held.clear()

        for batch in batches:
            for doc, text in zip(batch.column(0), batch.column(1)):
                doc, ids = doc.as_py(), encoder.encode(text.as_py()) + end
                tokens = len(ids) // 4
                whole = tokens - tokens % capacity
                for at in range(0, whole, capacity):
                    rows.append((doc, at, capacity, tokens, sequence, 0, ids[4 * at:4 * (at + capacity)]))
                    sequence += 1
                    size += capacity
                    if size > 1_000_000:
                        yield from flush()
                        size = 0
                if tokens > whole:
                    held.append((doc, whole, tokens, ids[4 * whole:]))
                if len(held) == BLOCK_DOCUMENTS:
                    settle()
                    yield from flush()
        settle()
        yield from flush()

    return docs.select(F.col(id_column).cast("long").alias("doc_id"), F.encode(text_column, "UTF-8").alias("text")) \
        .mapInArrow(run, PIECES)


def run_pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1024 tokens; a checksum stands for the ids."""
    packed = pack(read_table(spark, tables_dir, "documents"), vocabulary_path("byte_bpe_50k.json"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
