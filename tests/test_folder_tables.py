"""Tables stored as folders of part files, hot keys and published messages."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import scale_dir
from tidewell.operators import running as rn
from tidewell.operators.scan import plan_buckets
from tidewell.plans import feed_queries as fq
from tidewell.plans import stream_queries as sq
from tidewell.plans import topic_queries as tq
from tidewell.sinks.files import write_batch, write_log


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """The feed as three part files."""
    root = str(tmp_path_factory.mktemp("tables"))
    feed = spark.read.parquet(os.path.join(scale_dir(), "feed_lines.parquet")).where("seq % 3 = 0")
    feed.repartition(3).write.parquet(os.path.join(root, "feed_lines.parquet"))
    return root


def same(a, b):
    b = b.select(a.columns)
    return a.count() == b.count() > 0 and a.exceptAll(b).count() == 0


def test_streams_read_part_files(spark, folder):
    assert same(sq.running_sum_stream(spark, folder), fq.running_sum(spark, folder))
    assert same(sq.count_window_sum_stream(spark, folder), fq.count_window_sum(spark, folder))
    assert same(sq.window_sum_stream_native(spark, folder), fq.window_sum(spark, folder))


def test_custom_sink_gets_every_emission(spark, folder, scratch):
    assert same(sq.custom_sink(spark, folder).drop("batch_id"), fq.window_updates(spark, folder))
    cut = []
    sq.run_with_output(spark, folder, scratch, lambda df, i: cut.append((i, df.count())), max_files_per_trigger=3)
    assert [i for i, _ in cut] == [0, -1] and sum(n for _, n in cut) == fq.window_updates(spark, folder).count()


def test_hot_word_falls_into_several_buckets(spark):
    rows = spark.range(6400).select((F.col("id") * 100).alias("seq"), F.when(F.col("id") % 3 == 0, "hot").otherwise(
        F.concat(F.lit("w"), F.col("id") % 500)).alias("word"), F.col("id").alias("ts_ms"), F.lit(1).alias("cnt"))
    plan = plan_buckets(rows, "seq")
    assert plan.rows == 100 < rows.where("word = 'hot'").count()
    assert plan.assign(rows.where("word = 'hot'"), F.col("seq"), "b").select("b").distinct().count() > 50
    totals = rn.running_sum(rows, plan=plan).where("word = 'hot'").orderBy("seq").collect()
    assert [r.total for r in totals] == list(range(1, len(totals) + 1))


def test_published_messages(spark):
    rows = tq.write_topic(spark, scale_dir()).orderBy("message_no").collect()
    assert [bytes(r["value"]).decode() for r in rows] == [f"你好，这是第{i}条数据" for i in range(1, 31)]
    assert {(bytes(r["key"]), r["topic"]) for r in rows} == {(b"Message", "test01")}
    job = tq.producer_job(spark, scale_dir()).orderBy("message_no").collect()
    assert [r["message_no"] for r in job if r["noted"]] == [5, 10, 15, 20, 25, 30]


def test_log_lines_are_packed(spark, scratch):
    """Log lines repeat the same words, so they are stored compressed, and read back as they were."""
    log, batches = os.path.join(scratch, "log"), os.path.join(scratch, "batches")
    rows = fq.log_sink(spark, scale_dir())
    write_log(rows, log)
    write_batch(rows, batches, 0, fmt="text", column="line")
    for path in (log, os.path.join(batches, "batch_id=0")):
        assert same(spark.read.text(path), rows.select(F.col("line").alias("value")))
        assert sum(os.path.getsize(os.path.join(path, f)) for f in os.listdir(path)) * 3 < rows.selectExpr("sum(length(line) + 1)").first()[0]
