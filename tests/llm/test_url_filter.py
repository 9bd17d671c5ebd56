"""URL verdicts against rules applied in plain Python, and the model on URLs no rule covers."""

import random

from paddock.llm import url_filter

SCHEMA = "page_id long, url string, label int, features string, rule string"


def plain(url):
    """Host, path and fitting rule, step by step."""
    if not url or "://" not in url:
        return "", "", None
    rest = url.split("://", 1)[1]
    end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:end])
    path = rest[end:].split("?")[0].split("#")[0]
    fits = [rule for _, rule in url_filter.RULES for name, folder in [rule.split("/", 1)]
            if (host == name or host.endswith("." + name)) and path.startswith("/" + folder)]
    return host, path, max(fits, key=len, default=None)


def test_rules(spark):
    urls = [None, "", "no scheme", "http://", "://COM/", "http://com", "http://Com/x", "http://notcom/", "http://a.example.com/en/1?x=/en/",
            "http://www.example.com/en/1", "http://sub.www.example.com/en/", "http://example.com/en", "x://y://z.net/es/", "http://b.net/es/#a",
            "http://b.net/fr/?q", "http://b.net/en/", "http://É.NET/es/\nline", "http://b.net?/es/", "http://" + "a" * 50_000 + ".com/", "http://com/", "http://com/"]
    pages = spark.createDataFrame([(i, u, 1, "f", "r") for i, u in enumerate(urls)], SCHEMA)
    rows = url_filter.judge(pages).collect()
    assert len(rows) == len(urls)
    verdicts = {rule: verdict for verdict, rule in url_filter.RULES}
    for row in rows:
        host, path, rule = plain(urls[row.page_id])
        assert (row.host, row.path, row.rule) == (host, path, rule), urls[row.page_id]
        assert row.verdict == verdicts[rule] if rule else row.verdict in ("allow", "block")


def test_model_judges_urls_without_rule(spark):
    pick = random.Random(3)
    good = lambda host: f"http://{host}/articles/{pick.choice(['tree', 'river', 'stone'])}"
    bad = lambda host: f"http://{host}/win/{pick.randrange(10**9)}/{pick.randrange(10**9)}?id={pick.randrange(10**9)}&ref=1&x=2"
    urls = [make(host) for _ in range(150) for make, host in ((good, "good.org"), (bad, "bad.org"), (good, "new.info"), (bad, "new.info"))]
    pages = spark.createDataFrame([(i, u, 1, "f", "r") for i, u in enumerate(urls)], SCHEMA)
    judged = url_filter.judge(pages, rules=[("allow", "good.org/"), ("block", "bad.org/")]).where("rule is null").collect()
    right = sum(row.verdict == ("block" if row.path.startswith("/win/") else "allow") for row in judged)
    assert len(judged) == 300 and right >= 285


def test_empty_table(spark):
    assert url_filter.judge(spark.createDataFrame([], SCHEMA)).count() == 0


def test_folders_outside_the_training_sample(spark):
    # hosts of the same letters: only the folder tells what is blocked
    hosts = ["abc.org"] * 10, ["bca.org"] * 10
    urls = [f"http://{host}/{folder:03d}/x" for folder in range(400) for host in hosts[folder % 2] + ["cab.org"]]
    pages = spark.createDataFrame([(i, u, 1, "f", "r") for i, u in enumerate(urls)], SCHEMA)
    rows = url_filter.judge(pages, rules=(("block", "abc.org/"), ("allow", "bca.org/")), training_urls=600) \
        .where("rule is null").collect()
    assert len(rows) == 400
    assert all((r.verdict == "block") == (int(r.path[1:4]) % 2 == 0) for r in rows)
