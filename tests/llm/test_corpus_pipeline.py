"""The stages of the corpus pipeline on odd rows made up for the tests."""

import random

from pyspark.sql import functions as F

import corpus_pipeline as pipeline


def test_stages_keep_columns_and_clean_documents(spark, tmp_path):
    rng = random.Random(1)
    words = [a + b for a in ("ba", "ko", "lu", "mi") for b in ("na", "ro", "ti", "ves", "dan")]

    def text(n):
        return " ".join(rng.choice(words) for _ in range(n))

    item = text(30)
    rows = [(i, text(60) + (" grobzak" * 3 if i < 20 else ""), "xx", "s", 1, "own") for i in range(80)]
    rows += [(100, rows[50][1], None, None, None, None), (101, item + " " + text(40), "xx", "s", 1, "own"), (102, None, "xx", "s", 1, "own"),
             (103, text(40) + " jo.12@mail.example.com", "xx", "s", 1, "own"), (None, text(50), None, None, None, None)]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint, toxicity string").write.parquet(
        f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i < 20)) for i in range(80)], "doc_id bigint, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in pipeline.STAGES[:-1]:
        before, docs = docs, stage(spark, docs, str(tmp_path))
        docs = pipeline.saved(docs, "stage")
        assert docs.columns == before.columns, name
        assert stage(spark, before.where("false"), str(tmp_path)).count() == 0, name
    kept = {r.doc_id: r for r in docs.collect()}
    assert not kept.keys() & {*range(20), 100, 101} and {*range(20, 80), 102, 103, None} <= kept.keys()
    assert "jo.12@" not in kept[103].text and kept[103].n_chars == len(kept[103].text)
    assert docs.where((F.col("doc_id") < 80) & (F.col("toxicity") != "own")).count() == 0
