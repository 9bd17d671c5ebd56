"""The stages in a row over a small table with odd rows. The credential is made up for the test."""

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_stages(spark, tmp_path):
    words = ("harbour morning quiet fishermen mended nets along wall children bread bridge storm roof tiles market traders apples "
             "wool lamp square letter mayor capital family evening garden window river valley winter paper music silver table").split()
    text = lambda i: " ".join(random.Random(i).choices(words, k=60))
    rows = [(i, text(i), "en", "ab"[i % 2], 1) for i in range(40)]
    rows += [(100, text(3), "en", "a", 1), (101, None, None, None, None), (102, "", "en", "a", 0), (103, "short", "de", "b", 5),
             (104, text(50) + " password=inventedvalue99", None, None, 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    kept = {}
    for name, apply in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stage(apply(spark, docs, str(tmp_path)), "test")
        kept[name] = {r.doc_id for r in docs.select("doc_id").distinct().collect()}
        if name != "pack":
            assert docs.columns == SCHEMA.replace(",", "").split()[::2]
        if name == "secrets":
            assert docs.where("text like '%inventedvalue99%'").count() == 0
    assert not kept["quality rules"] & {101, 102, 103} and 104 in kept["quality rules"]
    assert 100 not in kept["near duplicates"] and 3 in kept["near duplicates"]
    assert corpus_pipeline.run(spark, str(tmp_path)).count() > 0
