"""Reject text that public tokenisers find unlike language, and repetitive text.

Prose of a language spends a typical number of characters per token, hardly
falls back to single bytes, and spreads over many different tokens. Gibberish,
shouting, symbol salad and tables leave these bands. Fixed bands are per
language, or per script where the language has none of its own. Within them,
tighter limits are learned from all texts of like language and length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.common import read_table, stage
from paddock.llm.token_ids import vocabulary_path

LEAST_WORDS = 10
REPEAT_WINDOW, MOST_REPEATED_PERCENT = 5, 20
SYMBOLS = b"#*$%&|<>"

# Lowest and highest characters per token, and highest share of byte tokens.
LANGUAGE_BANDS = {
    "en": (1.75, 8.0, 0.1),
    "de": (1.85, 8.0, 0.1),
    "fr": (1.65, 8.0, 0.1),
    "es": (1.70, 8.0, 0.1),
}
SCRIPT_BANDS = {"latin": (1.5, 10.0, 0.2), "other": (0.3, 10.0, 0.9)}
# Least entropy of the token distribution in bits, by number of tokens. Below the
# first number, tokens may repeat so much that the entropy stays this far under
# its maximum, the logarithm of their number; less for fewer tokens.
ENTROPY_FLOOR = ((90, 4.9), (256, 5.7), (724, 6.1))
SHORT_SHORTFALL = 1.59
# A phone number or a key weighs more in such a short text: its least fertility is
# this part of the band's, one emoji's or character's bytes are free, and learned
# limits are this much wider in the octaves up to the one that holds that number.
SHORT_FERTILITY, FREE_BYTE_TOKENS, SHORT_OCTAVE, SHORT_SPREAD = 0.65, 4, 6, 1.5

# Learned limits lie this many spreads below the median of texts of the same
# language and octave of length, if there are enough of them. The spread is that
# from the median to the 84th percentile: bad texts lie on the other side. It
# counts as at least the second figure, so that like texts do not reject others.
LEAST_TEXTS = 50
ENTROPY_SPREADS, FERTILITY_SPREADS = (3.5, 0.05), (8, 0.03)

CACHED_WORDS = 500_000
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
FIGURES = ("n_tokens", "byte_tokens", "entropy", "other_script")


def repeated_words(words: list[bytes], window: int = REPEAT_WINDOW) -> int:
    """Words that lie in a window of ``window`` words found twice or more in the text."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    with np.errstate(over="ignore"):
        codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
        windows = np.zeros(n, np.uint64)
        for k in range(window):
            windows = windows * np.uint64(0x9E3779B97F4A7C15) + codes[k:k + n]
            windows ^= windows >> np.uint64(29)
    order = np.argsort(windows, kind="stable")
    same = windows[order[1:]] == windows[order[:-1]]
    if not same.any():
        return 0
    twice = np.zeros(n, bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    edges = np.zeros(len(words) + 1, np.int64)
    edges[:n] += twice
    edges[window:window + n] -= twice
    return int((np.cumsum(edges[:-1]) > 0).sum())


def repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = text.split(b"\n")
    if len(set(lines)) == len(lines):
        return 0
    lines = [line for line in lines if line and not line.isspace()]
    return len(lines) - len(set(lines))


class Fertility:
    """Token figures of a text, from a vocabulary with byte fallback. Words are cached."""

    def __init__(self, path: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.is_byte = np.array([self.model.is_byte(i) for i in range(self.model.get_piece_size())])
        self.known: dict[bytes, bytes] = {}

    def __call__(self, words: list[bytes]) -> tuple[int, int, float]:
        """Number of tokens, of byte tokens, and the entropy of the tokens in bits."""
        new = [w for w in set(words) if w not in self.known]
        if len(self.known) + len(new) > CACHED_WORDS:
            self.known = {}
            new = list(set(words))
        for at in range(0, len(new), 10_000):
            part = new[at:at + 10_000]
            ids = self.model.encode([w.decode("utf-8", "replace") for w in part], num_threads=1)
            self.known.update((w, np.array(i, "<u4").tobytes()) for w, i in zip(part, ids))
        counts = np.bincount(np.frombuffer(b"".join([self.known[w] for w in words]), "<u4"), minlength=len(self.is_byte))
        seen = counts[counts > 0]
        total = int(seen.sum())
        share = seen / max(total, 1)
        return total, int(counts[self.is_byte].sum()), float(-(share * np.log2(share)).sum())


def text_figures(docs: DataFrame, vocabulary: str, text_column: str = "text") -> DataFrame:
    """``docs`` with its text replaced by the counts and token figures of the whole text."""
    kept = [field for field in docs.schema if field.name != text_column]
    schema = type(docs.schema)(list(kept))
    for name in COUNTS:
        schema.add(name, "long")
    for name in FIGURES:
        schema.add(name, "double")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fertility = Fertility(vocabulary)
        for batch in batches:
            rows = []
            for value in batch.column("_text"):
                text = value.as_py() or b""
                words = text.split()
                letters = sum(map(len, words))
                # UTF-8 bytes 0x80-0xBF go on with a character; lead bytes from 0xD0 start other scripts
                trailing = len(text) - len(text.translate(None, bytes(range(0x80, 0xC0))))
                other = len(text) - len(text.translate(None, bytes(range(0xD0, 0x100))))
                symbols = len(text) - len(text.translate(None, SYMBOLS))
                tokens, as_bytes, entropy = fertility(words)
                rows.append((len(words), letters - trailing, symbols, repeated_lines(text), repeated_words(words),
                             float(tokens), float(as_bytes), entropy, other / max(letters - trailing, 1)))
            columns = zip(*rows) if rows else [[]] * (len(COUNTS) + len(FIGURES))
            kinds = [pa.int64()] * len(COUNTS) + [pa.float64()] * len(FIGURES)
            yield pa.RecordBatch.from_arrays(
                [batch.column(field.name) for field in kept] + [pa.array(c, k) for c, k in zip(columns, kinds)],
                names=schema.names)

    return docs.select(*[F.col(field.name) for field in kept], F.encode(text_column, "UTF-8").alias("_text")) \
        .mapInArrow(run, schema)


def base_failed() -> Column:
    """Too few words, or too many of them in repeated windows."""
    return (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))


def within_bands(language: Column) -> Column:
    """Whether the token figures lie in the bands of the language or script."""
    band = F.when(F.col("other_script") > 0.3, F.array(*map(F.lit, SCRIPT_BANDS["other"])))
    for code, limits in LANGUAGE_BANDS.items():
        band = band.when(language == code, F.array(*map(F.lit, limits)))
    band = band.otherwise(F.array(*map(F.lit, SCRIPT_BANDS["latin"])))
    least_tokens = ENTROPY_FLOOR[0][0]
    short = F.col("n_tokens") < least_tokens
    floor = F.log2(F.greatest("n_tokens", F.lit(1.0))) - SHORT_SHORTFALL * F.sqrt(F.col("n_tokens") / least_tokens)
    for tokens, bits in ENTROPY_FLOOR:
        floor = F.when(F.col("n_tokens") >= tokens, bits).otherwise(floor)
    # scripts with a token per character spread differently
    floor = F.when(F.col("other_script") > 0.3, floor / 2).otherwise(floor)
    fertility = F.try_divide("word_chars", "n_tokens")
    return fertility.between(band[0] * F.when(short, SHORT_FERTILITY).otherwise(1.0), band[1]) \
        & (F.col("byte_tokens") <= band[2] * F.col("n_tokens") + F.when(short, FREE_BYTE_TOKENS).otherwise(0)) \
        & (F.col("entropy") >= floor)


def _limit(figure: Column, spreads: tuple[float, float]) -> Column:
    """Lower limit of a figure within a group and octave. Rounding bounds the distinct values to be counted."""
    middle = F.percentile(F.round(figure, 2), F.array(F.lit(0.5), F.lit(0.84)))
    wider = F.when(F.col("_octave") <= SHORT_OCTAVE, SHORT_SPREAD).otherwise(1.0)
    return middle[0] - spreads[0] * wider * F.greatest(middle[1] - middle[0], F.lit(spreads[1]))


def within_learned(figures: DataFrame, language: Column) -> DataFrame:
    """``figures`` with ``typical``: whether entropy and fertility reach what texts of their kind have.

    A length with too few texts takes the limits of the next shorter one that has
    enough; without any, only the fixed bands hold. Latin texts of no known
    language are a group of their own, whose fertility has no learned limit, as it
    differs between languages; other scripts need a language.
    """
    other = F.col("other_script") > 0.3
    fertility = F.try_divide("word_chars", "n_tokens")
    grouped = figures.withColumn("_group", F.when(language != "", F.struct(language.alias("language"), other.alias("other")))
                                 .when(~other, F.struct(F.lit("").alias("language"), other.alias("other")))) \
        .withColumn("_octave", F.floor(F.log2(F.greatest("n_tokens", F.lit(1.0)))).cast("int"))
    limits = grouped.where(~F.col("base_failed") & F.col("_group").isNotNull()).groupBy("_group", "_octave").agg(
        F.count(F.lit(1)).alias("texts"), _limit(F.col("entropy"), ENTROPY_SPREADS).alias("entropy"),
        _limit(fertility, FERTILITY_SPREADS).alias("fertility")) \
        .where(F.col("texts") >= LEAST_TEXTS).groupBy("_group") \
        .agg(F.sort_array(F.collect_list(F.struct("_octave", "entropy", "fertility")), asc=False).alias("_limits"))
    limit = F.get(F.filter("_limits", lambda x: x["_octave"] <= F.col("_octave")), F.lit(0))
    reached = (F.col("entropy") >= limit["entropy"]) & ((language == "") | (fertility >= limit["fertility"]))
    return grouped.join(F.broadcast(limits), "_group", "left") \
        .withColumn("typical", F.coalesce(reached, F.lit(True))).drop("_group", "_octave", "_limits")


def judge(docs: DataFrame, vocabulary: str, text_column: str = "text", language_column: str = "lang") -> DataFrame:
    """Counts, token figures, ``base_failed`` and ``kept`` for each row of ``docs``.

    Returns the columns of ``docs`` but the text, which counts as empty if NULL
    and then fails. A NULL or unknown language is judged by script. Equal rows
    get equal verdicts; an empty table gives no rows. Verdicts depend on the
    other rows too, as limits are learned from all of them.
    """
    language = F.coalesce(F.col(language_column), F.lit(""))
    figures = stage(text_figures(docs, vocabulary, text_column).withColumn("base_failed", base_failed()), "text-figures")
    return within_learned(figures, language) \
        .withColumn("kept", ~F.col("base_failed") & within_bands(language) & F.col("typical")).drop("typical")


def keep_good(docs: DataFrame, vocabulary: str) -> DataFrame:
    """The rows of ``docs`` that pass, with their columns."""
    carried = docs.select("lang", "text", F.struct(*docs.columns).alias("row"))
    return judge(carried, vocabulary).where("kept").select("row.*")


def run_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "lang", "text")
    return judge(docs, vocabulary_path("piece_bpe_32k.model")).select("doc_id", *COUNTS, "base_failed", "kept", *FIGURES)
