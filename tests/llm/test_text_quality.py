"""Quality counts against plain Python, and verdicts on clear cases."""

import random
import re

from paddock.llm import quality
from paddock.llm.token_ids import vocabulary_path

SCHEMA = "doc_id long, lang string, text string, n_words string, entropy int"
PROSE = ("The old harbour lay quiet under a grey morning sky while fishermen mended nets along the wall. Children ran past with "
         "warm bread, and a dog followed them as far as the bridge. Nobody spoke about the storm, though every roof still showed "
         "where tiles had been lost. By noon the market opened, traders shouted prices for apples, wool and lamp oil, and the "
         "smell of roasted nuts drifted over the square. A letter arrived for the mayor that afternoon; it carried news from the "
         "capital which changed the plans of several families before evening.")


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(inside)


def test_counts(spark):
    pick = random.Random(4)
    pieces = ["a", "b", "été", "😀", "#*$", "|", "\n", "\n\n", " ", "\t", "\u00a0", "word"]
    texts = [None, "", "\n", "x" * 200_000] + ["".join(c + pick.choice(["", " "]) for c in pick.choices(pieces, k=pick.randint(0, 60)))
                                              for _ in range(200)]
    docs = spark.createDataFrame([(i, None if i % 4 == 0 else "en", t, "n", 1) for i, t in enumerate(texts)], SCHEMA)
    rows = quality.judge(docs.select("doc_id", "lang", "text"), vocabulary_path("piece_bpe_32k.model")).collect()
    assert len(rows) == len(texts)
    for r in rows:
        n, *rest = plain_counts(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (n, *rest), repr(texts[r.doc_id])
        assert r.base_failed == (n < 10 or 100 * rest[3] > 20 * n) and not (r.base_failed and r.kept)


def test_verdicts_and_columns(spark):
    pick = random.Random(6)
    noise = " ".join("".join(pick.choices("qxzjkvwQXZJ0123456789~^", k=9)) for _ in range(100))
    docs = spark.createDataFrame([(1, "en", PROSE, "n", 1), (2, "en", noise, "n", 1), (3, None, PROSE, "n", 1), (4, "en", None, "n", 1),
                                  (1, "en", PROSE, "n", 1)], SCHEMA)
    kept = quality.keep_good(docs, vocabulary_path("piece_bpe_32k.model"))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 1, 3]
    assert quality.keep_good(docs.limit(0), vocabulary_path("piece_bpe_32k.model")).count() == 0


def test_limits_follow_the_other_texts(spark):
    # made-up prose of 400 words, and the same with a symbol after every fifth word
    pick = random.Random(8)
    words = sorted({w.strip(".,;") for w in PROSE.split()})
    prose = [" ".join(pick.choices(words, k=400)) for _ in range(120)]
    salad = [" ".join(w + " |" * (i % 5 == 0) for i, w in enumerate(t.split())) for t in prose[:6]]
    docs = spark.createDataFrame([(i, "en", t, "n", 1) for i, t in enumerate(prose + salad)], SCHEMA)
    kept = {r.doc_id for r in quality.keep_good(docs, vocabulary_path("piece_bpe_32k.model")).collect()}
    assert kept == set(range(120))
    # too few texts to learn from: only the fixed bands hold
    assert quality.keep_good(docs.where("doc_id >= 110"), vocabulary_path("piece_bpe_32k.model")).count() == 16


def test_short_texts_are_judged(spark):
    # made-up texts of 10 to 20 words
    pick = random.Random(9)
    good = ["The old harbour lay quiet under a grey morning sky while fishermen mended nets.",
            "I am at my home and it is ok to me if so.",
            "Call +1 (168) 555-5254 before noon if the parcel with the lamps has not come 😀"]
    bad = [" ".join("".join(pick.choices("qxzjkvw~^", k=5)) for _ in range(12)),
           " ".join("".join(chr(pick.randint(0x80, 0x9F)) for _ in range(3)) for _ in range(10)),
           "This This This than than than tin tin tin on on on"]
    docs = spark.createDataFrame([(i, "en", t, "n", 1) for i, t in enumerate(good + bad)], SCHEMA)
    rows = quality.judge(docs.select("doc_id", "lang", "text"), vocabulary_path("piece_bpe_32k.model")).collect()
    assert all(r.n_tokens < 90 and not r.base_failed for r in rows)
    assert {r.doc_id for r in rows if r.kept} == {0, 1, 2}
