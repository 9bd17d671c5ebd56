"""Main text of web pages by differences between near URLs, checked against markup.

Text that a site repeats is found by comparing every page with its neighbours in
order of URL path on the same host: lines are aligned by longest common
subsequence, and shared ones are deleted. Where a page marks its article, the
marks correct the outcome: lines of the article return even if shared, as
articles of a site quote the same passages, and lines outside of it go.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.common import read_table, stage
from paddock.llm.url_filter import host_and_path
from paddock.operators.ranking import number_in_order

# Elements whose text is never shown, or is no part of an article.
RAW = frozenset("script style textarea title noscript template iframe svg math".split())
CHROME = frozenset("nav header footer aside form button select menu dialog head fieldset".split())
BLOCKS = frozenset("address article aside blockquote body caption dd details dialog div dl dt fieldset figcaption figure "
                   "footer form h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre section summary table tbody "
                   "td tfoot th thead tr ul".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Words in class, id or role that mark such parts, and those for reader comments.
CHROME_WORDS = frozenset("ad ads advert advertisement adverts banner breadcrumb breadcrumbs complementary consent contentinfo "
                         "cookie cookies footer header masthead menu modal nav navbar navigation newsletter notice notices "
                         "popup promo promoted related search share sharing sidebar social sponsor sponsored subscribe "
                         "toolbar widget".split())
COMMENT_WORDS = frozenset("comment comments commentlist disqus replies responses".split())

# A comment, a tag with its attributes, or other markup. All end with the page at the latest, and quotes count only
# where an attribute's value begins with one, as in browsers; so no part of a page is read twice.
_MARKUP = re.compile(r"""<!--(?:-?>|.*?(?:--!?>|\Z))
    |<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z)|[^\s>]*+))*+)(?:>|\Z)
    |<(?:[!?]|/(?![a-zA-Z]))[^>]*+(?:>|\Z)""", re.S | re.X)
_MARKS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?=[\s=/]|$)|display\s*:\s*none""", re.I)

ARTICLE, OPEN, DROPPED = 2, 1, 0


def blocks(page: str) -> tuple[list[str], list[str]]:
    """Text blocks inside marked articles, and blocks outside any marked part."""
    out: dict[int, list[str]] = {ARTICLE: [], OPEN: [], DROPPED: []}
    stack: list[tuple[str, int, bool]] = [("", OPEN, False)]  # element, zone, within comments
    opened: Counter[str] = Counter()  # elements of the stack by name
    parts: list[str] = []

    def close(depth: int) -> None:
        opened.subtract(element for element, _, _ in stack[depth:])
        del stack[depth:]

    def end_block() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            out[stack[-1][1]].append(text)
        parts.clear()

    at = 0
    while m := _MARKUP.search(page, at):
        parts.append(page[at:m.start()])
        at = m.end()
        name = (m[2] or "").lower()
        if not name:
            continue
        if name in BLOCKS:
            end_block()
        elif name == "br":
            parts.append(" ")
        if m[1]:
            if opened[name]:
                depth = len(stack) - 1
                while stack[depth][0] != name:
                    depth -= 1
                if name not in BLOCKS and stack[depth][1] != stack[depth - 1][1]:
                    end_block()
                close(depth)
            continue
        if name in RAW:
            last = re.compile(rf"</{re.escape(name)}(?=[\s/>])[^>]*+(?:>|\Z)", re.I).search(page, at)
            at = last.end() if last else len(page)
            continue
        if name in VOID or m[3].endswith("/"):
            continue
        if name in BLOCKS:  # it ends an open paragraph
            depth = len(stack) - 1
            while depth and stack[depth][0] not in BLOCKS:
                depth -= 1
            if depth and stack[depth][0] == "p":
                close(depth)
        _, zone, comments = stack[-1]
        words = {w for found in _MARKS.findall(m[3]) for w in re.split(r"[^a-z]+", "".join(found).lower())}
        comments = comments or bool(words & COMMENT_WORDS)
        if comments or name in CHROME or _HIDDEN.search(m[3]):
            inner = DROPPED
        elif name in ("article", "main"):
            inner = ARTICLE  # also within an unclosed advert
        elif name != "body" and words & CHROME_WORDS:
            inner = DROPPED
        else:
            inner = zone
        if inner != zone and name not in BLOCKS:
            end_block()
        stack.append((name, inner, comments))
        opened[name] += 1
    parts.append(page[at:])
    end_block()
    return out[ARTICLE], out[OPEN]


def common_lines(a: Sequence[int], b: Sequence[int]) -> list[int]:
    """Positions in ``a`` of a longest common subsequence with ``b``, in linear memory."""
    shared = set(a) & set(b)
    at = [i for i, x in enumerate(a) if x in shared]
    a, b = [a[i] for i in at], [x for x in b if x in shared]

    def lengths(a: list[int], b: list[int]) -> np.ndarray:
        """Length of the common subsequence of ``a`` and each beginning of ``b``, by bit-parallel rows."""
        places: dict[int, int] = {}
        for j, x in enumerate(b):
            places[x] = places.get(x, 0) | 1 << j
        row, full = (1 << len(b)) - 1, (1 << len(b)) - 1
        for x in a:
            met = row & places.get(x, 0)
            row = (row + met | row - met) & full
        bits = np.unpackbits(np.frombuffer(row.to_bytes(len(b) // 8 + 1, "little"), np.uint8), bitorder="little")
        return np.concatenate([[0], np.cumsum(1 - bits[:len(b)].astype(np.int64))])

    out: list[int] = []
    work = [(0, len(a), 0, len(b))]
    while work:
        a0, a1, b0, b1 = work.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            out.append(at[a0])
            a0, b0 = a0 + 1, b0 + 1
        if a0 == a1 or b0 == b1:
            continue
        if a1 - a0 == 1:
            if a[a0] in b[b0:b1]:
                out.append(at[a0])
            continue
        middle = (a0 + a1) // 2
        left, right = lengths(a[a0:middle], b[b0:b1]), lengths(a[middle:a1][::-1], b[b0:b1][::-1])
        cut = b0 + int((left + right[::-1]).argmax())
        work += [(a0, middle, b0, cut), (middle, a1, cut, b1)]
    return sorted(out)


def own_lines(lines: Sequence[int], neighbours: Sequence[Sequence[int] | None]) -> list[int]:
    """Positions of lines that no neighbour shares; one that has all lines of the page is a copy of it and counts as none."""
    shared: set[int] = set()
    for other in neighbours:
        if other:
            found = common_lines(lines, other)
            if len(found) < len(lines):
                shared.update(found)
    return [i for i in range(len(lines)) if i not in shared]


def extract(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of each row, blocks joined by line ends.

    A NULL or empty page has an empty text. Pages without a URL are neighbours
    of each other; order among equal URLs is by id, then content. Repeated rows
    are compared once and all have the same text. An empty table gives no rows;
    other columns are ignored.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [blocks(page.as_py() or "") for page in batch.column(3)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array([len(a) for a, _ in found], pa.int32()), pa.array([a + o for a, o in found], pa.list_(pa.string()))],
                ["page_id", "url", "version", "marked", "lines"])

    url = F.col(url_column).cast("string")
    read = pages.select(F.col(id_column).cast("long").alias("page_id"), url.alias("url"), F.xxhash64(url, html_column).alias("version"),
                        F.col(html_column).alias("html")) \
        .mapInArrow(parse, "page_id long, url string, version long, marked int, lines array<string>") \
        .withColumn("page", F.struct(F.coalesce("page_id", F.lit(0)).alias("id"), "version"))
    host, path = host_and_path(F.col("url"))
    # only hashes of lines travel to the neighbours
    hashed = stage(read.select("page", host.alias("host"), path.alias("path"), F.transform("lines", lambda x: F.xxhash64(x)).alias("codes"))
                   .dropDuplicates(["page"]), "page-lines")
    hashed = stage(number_in_order(hashed, [F.col(c) for c in ("host", "path", "page.id", "codes", "page.version")], "n")
                   .select("page", "host", "n", "codes"), "page-order")
    beside = lambda step, name: hashed.select((F.col("n") + step).alias("n"), "host", F.col("codes").alias(name))
    trio = hashed.join(beside(1, "before"), ["n", "host"], "left").join(beside(-1, "after"), ["n", "host"], "left")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [own_lines(a.as_py(), (b.as_py(), c.as_py())) for a, b, c in zip(*batch.columns[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(own, pa.list_(pa.int32()))], ["page", "own"])

    own = trio.select("page", "codes", "before", "after").mapInArrow(compare, "page struct<id: long, version: long>, own array<int>")
    kept = F.when(F.col("marked") > 0, F.sequence(F.lit(0), F.col("marked") - 1)).otherwise(F.col("own"))
    return read.join(own, "page").select("page_id", "url", F.array_join(F.transform(kept, lambda i: F.get("lines", i)), "\n").alias("text"))


def run_page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page and its length in code points."""
    return extract(read_table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
