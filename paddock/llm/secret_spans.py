"""Find credentials in texts and tell live ones from copied examples.

Candidates are found by pattern in each whole text. How many distinct
repositories and owners hold the same value, counted over the whole corpus,
then separates examples that everybody copies from credentials that only one
owner has. Everything is DataFrame expressions; only spans and hashes of
values are shuffled, never texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.common import read_table, stage

# Kind, pattern, group that holds the value, least length of that group.
PATTERNS = (
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    ("access", r"AKIA[A-Z0-9]++", 0, 18),
    ("hex", r"[0-9a-f]{16,}+", 0, 16),
    ("opaque", r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{24,}+", 0, 24),
)
BASE_KINDS = ("assign", "access", "hex")
KIND_ORDER = {kind: i for i, (kind, *_) in enumerate(PATTERNS)}
# A value that this many owners hold is a copied example, not a credential of one of them.
COPIED_OWNERS = 3
# So is one in this many repositories, whoever owns them.
COPIED_REPOSITORIES = 1_000
# Steps taken at a time where a result grows with every step.
GROUP = 64
# Code points of a text that are cut out together.
BLOCK = 4_096

_SPAN = "struct<start:int,rank:int,end:int,value:binary>"


def _in_groups(items: Column, step, kind: str) -> Column:
    """Walk an array, adding up an offset and gathering results of type ``kind``.

    ``step`` takes (state, item) to a state of ``at`` and ``out``. The items are
    taken in groups, as every step copies the results gathered so far.
    """
    # the items stand in an array of one element, so that they are worked out once for all groups
    groups = F.transform(F.array(items), lambda items: F.when(F.size(items) > 0, F.transform(
        F.sequence(F.lit(0), F.floor((F.size(items) - 1) / GROUP).cast("int")), lambda i: F.slice(items, i * GROUP + 1, GROUP))))[0]
    state = lambda at: F.struct(at.alias("at"), F.array().cast(f"array<{kind}>").alias("out"))
    done = F.aggregate(groups, F.array().cast(f"array<struct<at:int,out:array<{kind}>>>"), lambda done, group: F.concat(done, F.array(
        F.aggregate(group, state(F.coalesce(F.get(done, F.size(done) - 1)["at"], F.lit(0))), step))))
    return F.flatten(F.transform(done, lambda group: group["out"]))


def _matches(text: Column, rank: int, pattern: str, group: int, least: int) -> Column:
    """Spans of all leftmost, non-overlapping matches, shorter values left out.

    The pieces between matches give each match's offset in code points.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else found
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("match"), values.alias("value"))

    def step(state: Column, part: Column) -> Column:
        begin = state["at"] + F.length(part["gap"])
        end = begin + F.coalesce(F.length(part["match"]), F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), end.alias("end"),
                        F.unhex(F.sha2(part["value"], 256)).alias("value"))
        keep = F.length(part["value"]) >= least
        if PATTERNS[rank][0] == "opaque":
            keep &= part["value"].rlike("[0-9]") & part["value"].rlike("[a-z]") & part["value"].rlike("[A-Z]")
        return F.struct(end.alias("at"), F.when(keep, F.concat(state["out"], F.array(span))).otherwise(state["out"]).alias("out"))

    return F.when(text.rlike(pattern), _in_groups(parts, step, _SPAN)).otherwise(F.array().cast(f"array<{_SPAN}>"))


def candidate_spans(text: Column) -> Column:
    """All pattern spans of a text (NULL counts as empty), by start, then kind.

    An opaque string counts only where no base span overlaps it.
    """
    text = F.coalesce(text, F.lit(""))
    *base, opaque = [_matches(text, i, pattern, group, least)
                     for i, (_, pattern, group, least) in enumerate(PATTERNS)]
    return F.struct(F.concat(*base).alias("base"), opaque.alias("more"))


def scan(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
         owner: str | Column = "source", repository: str | Column = "doc_id",
         copied_owners: int = COPIED_OWNERS, copied_repositories: int = COPIED_REPOSITORIES) -> DataFrame:
    """One row per row of ``docs``: its id, ``text_key`` and the judged spans.

    ``spans`` is an array of (start, kind, end, owners, repositories, live), by
    start, then kind; offsets are code points, ends exclusive. ``live`` is true
    unless ``copied_owners`` owners or ``copied_repositories`` repositories, or more,
    hold the value. Base kinds are
    always listed; opaque strings only where live. NULL texts count as empty,
    a NULL owner or repository as one of its own; an empty table gives no
    rows, and repeated rows each get the same spans. Other columns are ignored.
    """
    as_column = lambda c: F.col(c) if isinstance(c, str) else c
    text = F.col(text_column)
    found = stage(docs.select(
        F.col(id_column).alias("doc_id"), F.xxhash64(text).alias("text_key"),
        as_column(owner).cast("string").alias("owner"), as_column(repository).cast("string").alias("repository"),
        candidate_spans(text).alias("found"),
    ).select("*", F.monotonically_increasing_id().alias("row")).select(
        "row", "doc_id", "text_key", "owner", "repository",
        F.concat("found.base", F.filter("found.more", lambda m: ~F.exists(
            "found.base", lambda b: (b["start"] < m["end"]) & (m["start"] < b["end"])))).alias("found")), "secrets")
    spans = found.where(F.size("found") > 0) \
        .select("row", "owner", "repository", F.explode("found").alias("s")).select("row", "owner", "repository", "s.*")
    # three small steps instead of two distinct counts: a value that a third
    # of all documents copy is counted by many tasks
    held = spans.groupBy("value", "owner", "repository").agg(F.lit(1).alias("n")) \
        .groupBy("value", "owner").agg(F.count(F.lit(1)).alias("repositories")) \
        .groupBy("value").agg(F.count(F.lit(1)).alias("owners"), F.sum("repositories").alias("repositories"))
    names = F.array(*[F.lit(kind) for kind in KIND_ORDER])
    judged = spans.join(held, "value").select(
        "row", F.struct("start", "rank", F.get(names, F.col("rank")).alias("kind"), "end", "owners", "repositories",
                        ((F.col("owners") < copied_owners) & (F.col("repositories") < copied_repositories)).alias("live")).alias("s")) \
        .where(F.col("s.live") | (F.col("s.rank") < len(BASE_KINDS)))
    listed = judged.groupBy("row").agg(F.sort_array(F.collect_list("s")).alias("spans"))
    empty = F.array().cast(listed.schema["spans"].dataType)
    return found.select("row", "doc_id", "text_key").join(listed, "row", "left") \
        .select("doc_id", "text_key", F.coalesce("spans", empty).alias("spans"))


def _masked(text: Column, spans: Column, mask: str) -> Column:
    """``text`` with its spans replaced, overlapping ones together.

    The text is read in blocks first, so that no piece is searched for from the start.
    """
    blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0))
    kept = _in_groups(spans, lambda state, s: F.struct(F.greatest(state["at"], s["end"]).alias("at"), F.when(
        s["start"] >= state["at"], F.concat(state["out"], F.array(F.struct(state["at"].alias("a"), s["start"].alias("b")))))
        .otherwise(state["out"]).alias("out")), "struct<a:int,b:int>")

    def piece(blocks: Column, a: Column, b: Column) -> Column:
        first = F.floor(a / BLOCK).cast("int")
        return F.substring(F.array_join(F.slice(blocks, first + 1, F.floor(b / BLOCK).cast("int") - first + 1), ""), a % BLOCK + 1, b - a)

    # an array of one element, so that its parts are worked out once for all pieces
    once = F.array(F.struct(blocks.alias("blocks"), kept.alias("kept"), F.array_max(F.transform(spans, lambda s: s["end"])).alias("last"),
                            F.length(text).alias("length")))
    return F.transform(once, lambda x: F.array_join(F.concat(
        F.transform(x["kept"], lambda k: piece(x["blocks"], k["a"], k["b"])),
        F.array(piece(x["blocks"], x["last"], x["length"]))), mask))[0]


def redact(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
           mask: str = "[secret]", **options) -> DataFrame:
    """``docs`` with every live credential in its text replaced by ``mask``.

    Rows, columns and all other text stay as they are, NULL and empty texts
    too; columns may have any names. Equal rows are treated alike, overlapping
    spans are replaced together, and an empty table stays empty.
    """
    live = scan(docs, id_column, text_column, **options) \
        .select(F.col("doc_id").alias("id"), F.col("text_key").alias("key"), F.filter("spans", lambda s: s["live"]).alias("spans")) \
        .where(F.size("spans") > 0).dropDuplicates(["id", "key"])
    # the row as one value, so that no name of its columns can clash
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
    text = F.col("doc")[text_column]
    joined = rows.join(live, F.col("doc")[id_column].eqNullSafe(F.col("id")) & (F.xxhash64(text) == F.col("key")), "left")
    return joined.select(*[F.when(F.col("spans").isNull(), text).otherwise(_masked(text, F.col("spans"), mask)).alias(c)
                           if c == text_column else F.col("doc")[c].alias(c) for c in docs.columns])


def run_secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts per kind, the spans and their digest.

    A document is its own repository and its source is the owner.
    """
    judged = scan(read_table(spark, tables_dir, "documents"))
    write = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("spans", lambda s: s["rank"] < len(BASE_KINDS))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return judged.select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(write(base), 256).alias("base_sha256"), write(F.col("spans")).alias("spans"),
        F.size(F.filter("spans", lambda s: s["live"])).cast("long").alias("n_live"),
        F.size(F.filter("spans", lambda s: ~s["live"])).cast("long").alias("n_copied"))
