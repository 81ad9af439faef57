"""Offsets, start positions, decoding and message generation on small topic logs (made up for the tests)."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import scale_dir
from tidewell.operators import offsets as of
from tidewell.plans import topic_queries as tq
from tidewell.sources import messages as msg
from tidewell.sources.topics import decoded, distinct_records

RECORD_SCHEMA = ("key binary, value binary, topic string, partition int, offset long, "
                 "timestamp timestamp, timestampType int")
COMMIT_SCHEMA = ("commit_id long, group_id string, topic string, partition int, next_offset long, "
                 "committed_at timestamp, metadata string")
T0 = dt.datetime(2026, 1, 1)


def log(spark):
    rows = [(None, f"v{p}-{o}".encode(), "test1", p, o, T0, 0) for p, n in ((0, 6), (1, 3)) for o in range(n)]
    return spark.createDataFrame(rows + rows[:1], RECORD_SCHEMA)


def commits(spark, p0=None, p1=None):
    rows = []
    if p0 is not None:
        rows.append((1, "group_1", "test1", 0, p0, T0, None))
    if p1 is not None:
        rows.append((2, "group_1", "test1", 1, p1, T0, None))
    return spark.createDataFrame(rows, COMMIT_SCHEMA)


def explicit(spark, p0=None):
    rows = [("test1", 0, p0)] if p0 is not None else []
    return spark.createDataFrame(rows, "topic string, partition int, start_offset long")


@pytest.mark.parametrize("committed, seek, policy, want0, want1", [
    ((None, None), None, "earliest", range(0, 6), range(0, 3)),
    ((None, None), None, "latest", [], []),
    ((4, 1), None, "earliest", range(4, 6), range(1, 3)),
    ((4, 1), None, "latest", range(4, 6), range(1, 3)),
    ((4, 1), 3, "latest", range(3, 6), range(1, 3)),
    ((None, None), 3, "earliest", range(3, 6), range(0, 3)),
])
def test_start_positions(spark, committed, seek, policy, want0, want1):
    positions = of.start_positions(log(spark), commits(spark, *committed), "test1", "group_1", policy, explicit(spark, seek))
    read = of.read_from(log(spark), "test1", positions).collect()
    got0 = sorted(r["offset"] for r in read if r["partition"] == 0)
    got1 = sorted(r["offset"] for r in read if r["partition"] == 1)
    assert (got0, got1) == (list(want0), list(want1))


def test_full_read_commits_next_offsets(spark):
    positions = of.start_positions(log(spark), commits(spark), "test1", "group_1", "earliest")
    progress = of.new_commits(of.read_from(log(spark), "test1", positions), "group_1")
    merged = {r["partition"]: r["next_offset"] for r in of.merge_commits(commits(spark, 2, 1), progress).collect()}
    assert merged == {0: 6, 1: 3}


def test_latest_commit_wins_even_when_it_rewinds(spark):
    rows = [(1, "g", "t", 0, 10, T0, None), (2, "g", "t", 0, 4, T0 + dt.timedelta(seconds=1), None),
            (3, "g", "t", 0, 99, T0, "")]
    latest = of.latest_commits(spark.createDataFrame(rows, COMMIT_SCHEMA)).first()
    assert (latest["commit_id"], latest["next_offset"]) == (2, 4)


def test_invalid_utf8_becomes_replacement_character(spark):
    df = spark.createDataFrame([(bytes([0x61, 0xFF]),), (None,)], "value binary")
    got = [r["value_text"] for r in decoded(df.withColumn("key", F.lit(None).cast("binary"))).collect()]
    assert got == ["a�", None]


def test_copies_are_one_record(spark):
    assert distinct_records(log(spark), "test1").count() == 9


def test_numbering_and_every_fifth(spark):
    numbered = of.number_in_log_order(distinct_records(log(spark), "test1"))
    assert [(r["partition"], r["offset"]) for r in numbered.orderBy("message_no").collect()][5:7] == [(0, 5), (1, 0)]
    assert [r["message_no"] for r in of.every_nth(distinct_records(log(spark), "test1"), 3).collect()] == [3, 6, 9]
    assert [r["message_no"] for r in of.first_n(distinct_records(log(spark), "test1"), 4).collect()] == [1, 2, 3, 4]


def test_generated_messages(spark):
    rows = msg.generate_messages(spark, 30).orderBy("message_no").collect()
    assert len(rows) == 30 and {r["key"] for r in rows} == {"Message"}
    assert rows[4]["value"] == "你好，这是第5条数据"
    assert [r["message_no"] for r in rows if r["message_no"] % 5 == 0] == [5, 10, 15, 20, 25, 30]


def test_published_records_follow_the_log(spark):
    new = msg.as_topic_records(msg.generate_messages(spark, 3), "test1")
    appended = msg.append_to_log(log(spark), new, "test1").orderBy("message_no").collect()
    ends = {0: 6, 1: 3}
    part = appended[0]["partition"]
    assert [r["offset"] for r in appended] == [ends[part], ends[part] + 1, ends[part] + 2]


def test_kafka_options(spark):
    from tidewell.sources.topics import kafka_reader_options, kafka_writer_options, starting_offsets_json
    positions = spark.createDataFrame([(0, 3), (1, -2)], "partition int, start_offset long")
    assert starting_offsets_json("test1", positions) == '{"test1": {"0": 3, "1": -2}}'
    writer = kafka_writer_options("broker:9092", "test01")
    assert (writer["kafka.acks"], writer["kafka.retries"], writer["kafka.batch.size"]) == ("all", "0", "16384")
    reader = kafka_reader_options("broker:9092", "test1", '{"test1": {"0": 3}}', "group_1")
    assert reader["subscribe"] == "test1" and reader["kafka.group.id"] == "group_1"


def test_topic_stream_commits_after_each_batch(spark, scratch):
    import os
    from tidewell.streaming import topics as ts
    source = os.path.join(scratch, "records")
    work = os.path.join(scratch, "work")
    records = log(spark).dropDuplicates(["topic", "partition", "offset"])
    records.filter("offset < 2").write.mode("append").parquet(source)
    ts.run_topic_stream(spark, ts.stream_records(spark, source), commits(spark, p0=1), "test1", "group_1", work, "latest")
    records.filter("offset >= 2").write.mode("append").parquet(source)
    paths = ts.run_topic_stream(spark, ts.stream_records(spark, source), commits(spark, p0=1), "test1", "group_1",
                                work, "latest")
    got = sorted((r["partition"], r["offset"]) for r in ts.topic_output(spark, paths).collect())
    # Partition 0 resumes at its commit; partition 1 joins at the end of what it showed in batch one.
    assert got == [(0, 1), (0, 2), (0, 3), (0, 4), (0, 5), (1, 2)]
    held = {r["partition"]: r["next_offset"] for r in ts.current_offsets(spark, paths).collect()}
    assert held == {0: 6, 1: 3}


def test_publishing_goes_on_after_earlier_messages(spark, scratch):
    log = os.path.join(scratch, "log")
    places = []
    for _ in range(2):
        new = tq.publish(spark, scale_dir(), msg.generate_messages(spark), "test01", log)
        places += [(r.partition, r.offset) for r in new.collect()]
    stored = {(r.partition, r.offset) for r in tq.table(spark, scale_dir(), "topic_records").where("topic = 'test01'").collect()}
    assert len(set(places)) == 60 and not stored & set(places)


def test_first_records_from_the_commits(spark):
    """Numbered from the group's commits on, or from the start of partitions without one."""
    root, topic = scale_dir(), "test1"
    ends = {r.partition: r.next_offset for r in of.latest_commits(tq.table(spark, root, "offset_commits")).filter(
        "topic = 'test1' and group_id = 'group_1'").collect()}
    want = sorted((r.partition, r.offset, r.value_text) for r in tq.read_topic(spark, root).collect() if r.offset >= ends.get(r.partition, 0))
    got = sorted((r.message_no, r.partition, r.offset, r.value_text) for r in tq.consumer_job(spark, root, topic, "group_1").collect())
    assert got == [(i, *row) for i, row in enumerate(want[:30], 1)]


def test_topic_totals_follow_arrival(spark):
    """Running totals and window emissions take records by time, then partition, then offset."""
    root = scale_dir()
    times = {(r.partition, r.offset): r.timestamp for r in tq.table(spark, root, "topic_records").filter("topic = 'test1'").collect()}
    records = sorted(tq.typed_records(spark, root).collect(), key=lambda r: (times[r.partition, r.offset], r.partition, r.offset))
    totals, want = {}, []
    for seq, r in enumerate(records, 1):
        totals[r.word] = totals.get(r.word, 0) + r.cnt
        want.append((seq, r.word, totals[r.word]))
    running = tq.topic_running_sum(spark, root)
    assert sorted((r.seq, r.word, r.total) for r in running.collect()) == want
    watermark, on_time, late = None, set(), 0
    for r in records:
        last = r.ts_ms // 3000 * 3000 + 2999
        if watermark is None or watermark < last:
            on_time.add((r.word, last))
        elif watermark < last + 1000:
            late += 1
        watermark = max(r.ts_ms, r.ts_ms if watermark is None else watermark)
    assert tq.topic_window_updates(spark, root).count() == len(on_time) + late
