"""Allow or block URLs by host and path rules, and by a model where none fits.

The model is gradient-boosted trees over lexical features of the URL: length,
depth, digits, entropy, parameters and how often URLs of the same host ending
or first folder are blocked. It learns from the URLs that the rules judge.
Everything is DataFrame expressions and Spark's own learner.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.common import ascii_lower, read_table, stage

# Verdict by host and path; a host stands for its subdomains too.
RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)
# The model learns from at most about this many labelled URLs, chosen by hash.
TRAINING_URLS = 20_000
# Statistics of up to this many host endings or folders are broadcast; more are joined by shuffle.
BROADCAST_KEYS = 100_000
FEATURES = ("length", "depth", "digits", "entropy", "parameters", "hyphens", "host_parts",
            "host_ending_blocked", "folder_blocked", "folder_share")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-cased host, and path without query and fragment; both empty without ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    return ascii_lower(F.regexp_extract(rest, r"^[^/?#]*", 0)), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]] = RULES) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; else NULL."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        name, slash, folder = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + folder)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _entropy(text: Column) -> Column:
    """Entropy of the characters of a short text in bits."""
    n = F.length(text)
    part = lambda c: (n - F.length(F.replace(text, c, F.lit("")))) / n
    return F.aggregate(F.array_distinct(F.split(text, "")), F.lit(0.0),
                       lambda total, c: total - F.when(c == "", 0.0).otherwise(part(c) * F.log2(part(c))))


def lexical(url: Column, host: Column, path: Column) -> dict[str, Column]:
    """The features that need nothing but the URL itself."""
    n = F.greatest(F.length(url), F.lit(1))
    count = lambda text, pattern: F.length(text) - F.length(F.regexp_replace(text, pattern, ""))
    return {
        "length": F.length(url).cast("double"),
        "depth": count(path, "/").cast("double"),
        "digits": count(url, "[0-9]") / n,
        "entropy": F.when(F.length(url) > 0, _entropy(url)).otherwise(0.0),
        "parameters": count(url, "[&?=]").cast("double"),
        "hyphens": count(host, "-").cast("double"),
        "host_parts": count(host, "[.]").cast("double"),
        "host_ending": F.regexp_extract(host, r"[^.]*$", 0),
        "folder": F.regexp_extract(path, r"^/([^/]*)/", 1),
    }


def judge(pages: DataFrame, id_column: str = "page_id", url_column: str = "url",
          rules: Sequence[tuple[str, str]] = RULES, training_urls: int = TRAINING_URLS) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``block_score`` of each row.

    A NULL URL, or one without ``://``, has an empty host and path. Where no
    rule fits, the model's verdict holds; if the rules give examples of one
    verdict only (or none), that verdict (or allow) stands for all. Repeated
    rows get equal results, an empty table gives no rows, and other columns are
    ignored.
    """
    url = F.coalesce(F.col(url_column), F.lit(""))
    host, path = host_and_path(url)
    urls = stage(pages.select(F.col(id_column).alias("page_id"), url.alias("url"), host.alias("host"), path.alias("path"))
                 .withColumn("match", matching_rule(F.col("host"), F.col("path"), rules))
                 .withColumns(lexical(F.col("url"), F.col("host"), F.col("path"))), "urls")
    blocked = (F.col("match.verdict") == "block").cast("double")
    sides = urls.where("match is not null").agg(F.count(F.lit(1)).alias("n"), F.sum(blocked).alias("blocked")).first()
    out = ["page_id", "host", "path", "match.rule"]
    if not sides.blocked or sides.blocked == sides.n:
        only = "block" if sides.blocked else "allow"
        return urls.select(*out, F.coalesce("match.verdict", F.lit(only)).alias("verdict"),
                           F.lit(float(only == "block")).alias("block_score"))
    share = min(1.0, training_urls / sides.n)
    chosen = F.pmod(F.xxhash64("url", "page_id"), F.lit(1 << 30)) < int(share * (1 << 30))
    labelled = urls.where(F.col("match").isNotNull() & chosen).withColumn("label", blocked)
    prior = sides.blocked / sides.n

    statistics = []
    for key, names in (("host_ending", ("host_ending_blocked", None)), ("folder", ("folder_blocked", "folder_share"))):
        table = stage(urls.where("match is not null").groupBy(F.col(key).alias("_key")).agg(
            ((F.sum(blocked) + 5 * prior) / (F.count(F.lit(1)) + 5)).alias("_rate"),
            (F.count(F.lit(1)) / sides.n).alias("_share")), "url-statistics")
        statistics.append((key, names, F.broadcast(table) if table.count() <= BROADCAST_KEYS else table))

    def with_statistics(df: DataFrame) -> DataFrame:
        for key, names, table in statistics:
            df = df.join(table, F.col(key) == F.col("_key"), "left") \
                .withColumn(names[0], F.coalesce("_rate", F.lit(prior)))
            if names[1]:
                df = df.withColumn(names[1], F.coalesce("_share", F.lit(0.0)))
            df = df.drop("_key", "_rate", "_share")
        return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(df)

    training = stage(with_statistics(labelled).select(*FEATURES, "label"), "url-training")
    training = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(training.coalesce(4))
    model = GBTClassifier(maxIter=12, maxDepth=4, stepSize=0.3, seed=7).fit(training.select("features", "label"))
    return model.transform(with_statistics(urls)).select(
        *out, F.coalesce("match.verdict", F.when(F.col("prediction") > 0, "block").otherwise("allow")).alias("verdict"),
        vector_to_array("probability")[1].alias("block_score"))


def run_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, rule and verdict of every page's URL."""
    return judge(read_table(spark, tables_dir, "pages"))
