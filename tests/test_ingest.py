"""The topic ingest reads every record from its start once, typed or rejected."""

from __future__ import annotations

from pyspark.sql import functions as F

from tidewell.sinks.files import read_batches
from tidewell.streaming.ingest import TYPED_SCHEMA, ingest_progress, run_topic_ingest
from tidewell.streaming.topics import RECORD_SCHEMA, stream_records


def _store(spark, folder, rows):
    values = [(None, v if v is None else bytearray(v), "t", p, o, None, 0) for p, o, v in rows]
    spark.createDataFrame(values, RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_ingest_counts_and_resumes(spark, tmp_path):
    folder, work = str(tmp_path / "topic"), str(tmp_path / "work")
    positions = spark.createDataFrame([(0, 1, "committed"), (1, 9, "reset")], "partition int, start_offset long, source string")
    committed = spark.createDataFrame([(0, 1)], "partition int, committed long")
    # Made-up values: one before the start, one with a carriage return, one malformed and one missing.
    _store(spark, folder, [(0, 0, b"a,1,1"), (0, 1, b"a,2,2\r"), (0, 2, b"broken"), (0, 3, None), (1, 8, b"b,1,1")])
    paths = run_topic_ingest(stream_records(spark, folder), positions, "t", "g", work)
    rows = ingest_progress(spark, paths, positions, committed).orderBy("partition").collect()
    assert [tuple(r) for r in rows] == [(0, 1, "committed", 3, 1, 2, 4), (1, 9, "reset", 0, 0, 0, None)]

    # A later run reads new records only, and a copy of an old one adds nothing.
    _store(spark, folder, [(0, 1, b"a,2,2\r"), (0, 4, b"c,3,3")])
    run_topic_ingest(stream_records(spark, folder), positions, "t", "g", work)
    typed = read_batches(spark, paths.records, schema=TYPED_SCHEMA + ", batch_id long")
    assert [tuple(r) for r in typed.select("offset", "word", F.col("cnt")).orderBy("offset").collect()] == [(1, "a", 2), (4, "c", 3)]
