"""Plan shape: built-in operators stay in the JVM and no step orders the whole input in one task."""

from __future__ import annotations

from tests.conftest import scale_dir
from tidewell.plans import feed_queries as fq


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_and_no_single_partition_window(spark):
    for query in (fq.window_sum, fq.running_sum, fq.track_watermark, fq.count_window_sum):
        plan = plan_text(query(spark, scale_dir()))
        assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan
        windows = [l for l in plan.splitlines() if "Window [" in l]
        assert all("windowspecdefinition(" in w and "_b" in w for w in windows), windows


def test_scan_reads_only_needed_columns(spark):
    plan = plan_text(fq.window_sum(spark, scale_dir()))
    assert "ReadSchema: struct<seq:bigint,value:string>" in plan
