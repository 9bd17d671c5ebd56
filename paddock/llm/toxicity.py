"""Score texts for toxicity with boosted trees over a few dense features.

A lexicon of word stems is learned from labelled texts: stems that toxic texts
hold far more often than chance explains. A text's features are how densely it
holds such stems, how near they are to words that address the reader, and its
rates of capitals, punctuation and disguised spellings. Trees learn from the
features, and isotonic regression on texts they have not seen turns their
output into a probability.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.common import read_table, stage
from paddock.llm.token_ids import Cache

# Learning uses at most about this many labelled texts, chosen by hash of their id.
TRAINING_TEXTS = 20_000
# Stems in the lexicon, and what each needs: toxic texts that hold it, and how
# many standard deviations their number lies above the expected one.
LEXICON_STEMS, LEAST_TEXTS, LEAST_SCORE = 4000, 3, 4.0
STEM_LENGTHS = (4, 5, 6)
# Words that address the reader, in English, German, French and Spanish.
SECOND_PERSON = frozenset("you your yours yourself u ur du dich dir dein deine ihr euch euer tu te toi ton ta tes vous "
                          "votre vos tú ti usted ustedes vosotros".split())
NEAR_WORDS = 5
# Characters that stand in for letters in disguised words.
LOOKALIKES = str.maketrans("013457@$!", "oieastasi")

CACHED_WORDS = 400_000
FEATURES = ("log_words", "strong_share", "weak_share", "strong_count", "top_score", "mean_score", "near_reader",
            "capitals", "punctuation", "exclamations", "disguised")
_CAPITALS = bytes(range(65, 91))
_PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
_EDGES = re.compile(r"^[\W_]+|[\W_]+$")


def stems(word: str) -> list[str]:
    """A lower-case word and its beginnings; the whole word ends in ``$``."""
    return [word + "$", *[word[:n] for n in STEM_LENGTHS if len(word) > n]]


def bare(word: str) -> tuple[str, bool]:
    """A word in lower case without outer punctuation and disguise, and whether it had any disguise."""
    word = _EDGES.sub("", word.lower())
    plain = word.translate(LOOKALIKES) if not word.isalpha() and any(map(str.isalpha, word)) else word
    return plain, plain != word


def learn_lexicon(labelled: DataFrame) -> dict[str, float]:
    """Stems with their scores from ``text`` (UTF-8 binary) and ``toxic`` (0 or 1).

    Each stem counts once per text. The result has at most LEXICON_STEMS entries.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, toxic = Counter(), Counter()
        for batch in batches:
            for text, label in zip(*batch.columns):
                words = {bare(w)[0] for w in set((text.as_py() or b"").decode("utf-8", "replace").split())}
                terms = {s for w in words if w for s in stems(w)}
                found.update(terms)
                if label.as_py():
                    toxic.update(terms)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(toxic), pa.string()), pa.array(list(toxic.values()), pa.int64()),
             pa.array([found[t] for t in toxic], pa.int64())], ["stem", "toxic", "texts"])
        clean = [t for t in found if t not in toxic]
        yield pa.RecordBatch.from_arrays([pa.array(clean, pa.string()), pa.array(np.zeros(len(clean), np.int64)),
                                          pa.array([found[t] for t in clean], pa.int64())], ["stem", "toxic", "texts"])

    rate = labelled.agg(F.avg("toxic")).first()[0] or 0.0
    expected = F.col("texts") * rate
    scored = labelled.select("text", "toxic").mapInArrow(run, "stem string, toxic long, texts long") \
        .groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("texts").alias("texts")) \
        .withColumn("score", (F.col("toxic") - expected) / F.sqrt(expected + 0.25)) \
        .where((F.col("toxic") >= LEAST_TEXTS) & (F.col("score") >= LEAST_SCORE))
    return {r.stem: r.score for r in scored.orderBy(F.desc("score"), "stem").limit(LEXICON_STEMS).collect()}


def features(docs: DataFrame, lexicon: dict[str, float], text_column: str = "text") -> DataFrame:
    """``docs`` with its UTF-8 text replaced by the features of the whole text."""
    kept = [field for field in docs.schema if field.name != text_column]
    schema = type(docs.schema)(list(kept))
    for name in FEATURES:
        schema.add(name, "double")
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = shared.value

        def learn(word: bytes) -> bytes:
            plain, disguised = bare(word.decode("utf-8", "replace"))
            score = max((scores.get(s, 0.0) for s in stems(plain)), default=0.0) if plain else 0.0
            return bytes([min(255, round(4 * score)), 2 * (plain in SECOND_PERSON) + disguised])

        known = Cache(learn, CACHED_WORDS)
        for batch in batches:
            rows = []
            for value in batch.column(text_column):
                text = value.as_py() or b""
                words = text.split()
                codes = np.frombuffer(b"".join(map(known.__getitem__, words)), np.uint8).reshape(-1, 2)
                score, n, size = codes[:, 0] / 4.0, max(len(words), 1), max(len(text), 1)
                hits = np.flatnonzero(score >= 2 * LEAST_SCORE)
                near = 0.0
                if len(hits):
                    reader = np.concatenate([[0], np.cumsum(codes[:, 1] >= 2)])
                    near = float((reader[np.minimum(hits + NEAR_WORDS + 1, len(words))]
                                  > reader[np.maximum(hits - NEAR_WORDS, 0)]).mean())
                without = lambda chars: (len(text) - len(text.translate(None, chars))) / size
                rows.append((math.log1p(len(words)), len(hits) / n, float((score > 0).sum()) / n, float(len(hits)),
                             float(score.max(initial=0)), float(score[score > 0].mean()) if score.any() else 0.0, near,
                             without(_CAPITALS), without(_PUNCTUATION), text.count(b"!") / size,
                             float((codes[:, 1] & 1).sum()) / n))
            columns = zip(*rows) if rows else [[]] * len(FEATURES)
            yield pa.RecordBatch.from_arrays([batch.column(f.name) for f in kept]
                                             + [pa.array(c, pa.float64()) for c in columns], names=schema.names)

    return docs.select(*[f.name for f in kept], text_column).mapInArrow(run, schema)


def score(docs: DataFrame, labels: DataFrame, training_texts: int = TRAINING_TEXTS) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row of ``docs`` (``doc_id``, ``text``).

    ``labels`` holds ``doc_id`` and ``toxic`` of the texts to learn from; rows
    with a NULL in either are ignored and contradicting ones are averaged. If
    all have one label, its value is every score; without labels scores are 0.
    NULL texts count as empty, and repeated rows get equal scores. An empty
    table gives no rows; other columns are ignored.
    """
    texts = docs.select(F.col("doc_id"), F.encode("text", "UTF-8").alias("text"))
    labels = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id") \
        .agg((F.avg("toxic") >= 0.5).cast("double").alias("toxic"))
    total = labels.count()
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(min(1.0, training_texts / max(total, 1)) * (1 << 30))
    # a sample of bounded size, so it can be broadcast and no text is shuffled
    labelled = stage(texts.join(F.broadcast(labels.where(chosen)), "doc_id"), "toxicity-training")
    sides = labelled.agg(F.avg("toxic")).first()[0]
    if sides is None or sides in (0.0, 1.0):
        return docs.select("doc_id", F.lit(sides or 0.0).alias("score"))
    # lexicon and trees see three quarters, the calibration the rest; all see everything if either part has one label only
    unseen = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(4)) == 0
    if labelled.select(unseen, "toxic").distinct().count() < 4:
        fit = check = F.lit(True)
    else:
        fit, check = ~unseen, unseen
    lexicon = learn_lexicon(labelled.where(fit))
    assemble = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform
    known = assemble(stage(features(labelled, lexicon), "toxicity-features").coalesce(4))
    model = GBTClassifier(labelCol="toxic", maxIter=15, maxDepth=4, stepSize=0.3, seed=7).fit(known.where(fit))
    raw = lambda df: model.transform(df).withColumn("raw", vector_to_array("probability")[1])
    calibrated = IsotonicRegression(featuresCol="raw", labelCol="toxic", predictionCol="calibrated") \
        .fit(raw(known.where(check)).select("raw", "toxic"))
    # a trace of the trees' own output keeps the order within calibrated steps
    return calibrated.transform(raw(assemble(features(texts, lexicon)))) \
        .select("doc_id", (0.98 * F.col("calibrated") + 0.02 * F.col("raw")).alias("score"))


def run_toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones."""
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0, F.lit(False))
    labels = read_table(spark, tables_dir, "labels").where(~held_out)
    return score(read_table(spark, tables_dir, "documents"), labels).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
