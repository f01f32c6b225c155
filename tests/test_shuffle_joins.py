"""The labelling reports with broadcast joins turned off, as on large tables
where both sides are shuffled: same answers, through sort-merge joins."""

import os

import pytest

from chatguard.plans import duckdb_sql as Q
from chatguard.plans import reports as R
from tests.compare import assert_same_multiset, duckdb_rows, spark_rows


@pytest.fixture()
def no_broadcast(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        yield spark
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize("report,sql", [(R.labelled_messages, Q.LABELLED_MESSAGES_SQL),
                                        (R.user_stats, Q.USER_STATS_SQL),
                                        (R.erased_labels, Q.ERASED_LABELS_SQL),
                                        (R.message_file_rows, Q.MESSAGE_FILE_ROWS_SQL)])
def test_sort_merge_path_gives_the_same_answer(no_broadcast, data_root, report, sql):
    data_dir = os.path.join(data_root, "odd")
    df = report(no_broadcast, data_dir)
    rows = spark_rows(df)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
    assert_same_multiset(rows, duckdb_rows(sql, data_dir))
