"""User code over records: one-to-one transforms, stateful maps and functions over closed windows."""

from __future__ import annotations

import os
from collections import defaultdict

import pandas as pd

from tests.conftest import scale_dir
from tidewell.operators import lateness as lt
from tidewell.plans import feed_queries as fq
from tidewell.plans import stream_queries as sq


def running(key, rows, state):
    """Totals so far and the size of the largest chunk handed over."""
    total, largest = state or (0, 0)
    totals = total + rows["cnt"].astype("int64").cumsum()
    return rows.assign(total=totals)[["seq", "word", "total"]], (int(totals.iloc[-1]), max(largest, len(rows)))


def window_totals(key, rows):
    return pd.DataFrame({"word": [key[0]], "start": [key[1]], "total": [int(rows["cnt"].sum())], "order": [",".join(map(str, rows["seq"]))]})


def accepted_windows(spark, records, spec):
    """What the function gives for every window's accepted records on the whole table."""
    held = defaultdict(list)
    for r in lt.classify_lateness(records, spec).where("status != 'dropped'").orderBy("seq").collect():
        held[r.word, r.window_start_ms].append(r)
    return {(*key, sum(r.cnt for r in rows), ",".join(str(r.seq) for r in rows)) for key, rows in held.items()}


def test_many_small_windows_make_no_frames(spark):
    assert "InPandas" not in sq.apply_window(spark, scale_dir())._jdf.queryExecution().toString()


def test_count_outliers(spark):
    expected, windows = set(), defaultdict(list)
    for r in lt.classify_lateness(fq.feed_records(spark, scale_dir()), lt.LatenessSpec(size_ms=60_000)).where("status != 'dropped'").collect():
        windows[r.word, r.window_start_ms].append(r)
    for (word, start), rows in windows.items():
        counts = sorted(r.cnt for r in rows)
        median = counts[(len(rows) - 1) // 2]
        usual = sorted(abs(c - median) for c in counts)[(len(rows) - 1) // 2]
        expected |= {(r.seq, word, start, r.cnt, median, len(rows)) for r in rows if len(rows) >= 10 and abs(r.cnt - median) > 20 * usual}
    assert {tuple(r) for r in sq.count_outlier_job(spark, scale_dir()).collect()} == expected and expected
