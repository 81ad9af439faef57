"""The stages run in order on whole and odd tables, and their decisions take effect."""

import os

from pyspark.sql import functions as F

from corpus_pipeline import STAGES, run
from tests.conftest import scale_dir


def test_stages_keep_columns_and_clean_documents(spark):
    docs = spark.read.parquet(os.path.join(scale_dir(), "documents.parquet"))
    odd = docs.limit(1).select(F.expr("explode(array(-5L, -6L, null)) as doc_id"),
                               F.lit(None).cast("string").alias("text"), "lang", "source", "n_chars")
    docs, counts = docs.union(odd), []
    for name, stage in STAGES[:-1]:
        docs = stage(spark, docs, scale_dir())
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[0] > 150 and counts[-1] > 100
    assert docs.where("text is null").count() == 0


def test_documents_stay_without_any_label(spark):
    rows = [(1, "Plain words."), (2, "été"), (3, None), (4, ""), (5, "12 !?")]
    docs = spark.createDataFrame([(i, t, None, "web", 1) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    got = dict(STAGES)["identify_language"](spark, docs, scale_dir()).collect()
    assert sorted((r.doc_id, r.text, r.lang) for r in got) == [(1, "Plain words.", None), (2, "été", None)]


def test_run_and_empty_table(spark):
    packed = run(spark, scale_dir())
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 2048").count() == 0 < packed.count()
    docs = spark.read.parquet(os.path.join(scale_dir(), "documents.parquet")).limit(0)
    for _, stage in STAGES:
        assert stage(spark, docs, scale_dir()).count() == 0
