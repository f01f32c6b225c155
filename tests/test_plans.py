"""Plan shape: no single-task exchange over message rows, Python only at
the model call, and scans that read only the needed columns."""

import os

import pytest
from chatguard.plans import reports as R

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def funnels(plan: str) -> list[str]:
    """Single-partition exchanges whose input is not already reduced to a
    bounded number of rows per task (an aggregate or a per-task top-k)."""
    lines = plan.splitlines()
    bad = []
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            child = lines[i + 1] if i + 1 < len(lines) else ""
            if not any(op in child for op in ("HashAggregate", "ObjectHashAggregate", "SortAggregate",
                                               "TakeOrderedAndProject", "LocalLimit")):
                bad.append(child.strip())
    return bad


@pytest.mark.parametrize("report", [R.labelled_messages, R.user_stats, R.word_counts, R.top_words,
                                    R.final_snapshot, R.verdict_coverage, R.hateful_word_counts,
                                    R.message_quality_report, R.file_inventory])
def test_reports_stay_in_the_jvm_and_never_funnel(spark, data_root, report):
    df = report(spark, os.path.join(data_root, "sf0.001"))
    df.collect()
    plan = plan_text(df)
    assert not any(node in plan for node in PYTHON_NODES)
    assert funnels(plan) == []


def test_scoring_is_the_only_python(spark, data_root):
    df = R.classify_messages(spark, os.path.join(data_root, "sf0.001"))
    df.collect()
    plan = plan_text(df)
    assert "MapInArrow" in plan and "BatchEvalPython" not in plan


def test_user_stats_scan_reads_only_needed_columns(spark, data_root):
    df = R.user_stats(spark, os.path.join(data_root, "sf0.001"))
    df.collect()
    plan = plan_text(df)
    assert "ReadSchema: struct<id:string,text:string,user:string,is_hateful:int,source_file:string," in plan


def test_the_snapshot_reads_the_messages_twice(spark, data_root):
    snapshot = R.final_snapshot(spark, os.path.join(data_root, "sf0.001"))
    snapshot.collect()
    final_plan = plan_text(snapshot).split("== Initial Plan ==")[0]
    scans = [line for line in final_plan.splitlines() if "Scan parquet" in line and "feed_frames" in line]
    assert len(scans) == 2
