"""Labels, statistics, leaderboards and the snapshot on built rows."""

import json

import pytest
from pyspark.sql import functions as F

from chatguard.operators import stats as S
from chatguard.operators.labelling import (fallback_verdicts, label_messages, resolve_label,
                                           verdict_per_id)
from chatguard.schemas import MESSAGE_SCHEMA, USER_STATS_SCHEMA, conform_messages

REPLY = "group_no bigint, reply_status int, id string, is_hateful int"


def msgs(spark, rows):
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def test_verdict_overrides_and_missing_verdict_keeps_label(spark):
    m = msgs(spark, [("inbound", "1", "x", "a", 1), ("inbound", "2", "y", "b", None),
                     ("inbound", None, "z", "c", 1), ("inbound", "3", None, "d", 1)])
    v = verdict_per_id(spark.createDataFrame([(0, 200, "1", 0), (0, 200, "3", 0), (0, 200, "9", 1)], REPLY))
    got = {r.user: r.is_hateful for r in label_messages(m, v).collect()}
    # 1 -> 0 by verdict; no verdict stays null; null id and null text are not scored.
    assert got == {"a": 0, "b": None, "c": 1, "d": 1}


def test_repeated_ids_do_not_multiply_rows(spark):
    m = msgs(spark, [("inbound", "7", "x", "a", 0), ("inbound", "7", "y", "a", 0)])
    v = verdict_per_id(spark.createDataFrame([(0, 200, "7", 0), (1, 200, "7", 1)], REPLY))
    assert [r.is_hateful for r in label_messages(m, v).collect()] == [1, 1]


def test_failed_request_policies(spark):
    m = msgs(spark, [("inbound", "1", "x", "a", 1)])
    replies = spark.createDataFrame([(4, 500, "1", None)], REPLY)
    zero = label_messages(m, verdict_per_id(replies, "zero"), extra=("fallback",)).first()
    assert (zero.is_hateful, zero.fallback) == (0, True)
    keep = label_messages(m, verdict_per_id(replies, "keep")).first()
    assert keep.is_hateful == 1
    with pytest.raises(Exception):
        label_messages(m, verdict_per_id(replies, "fail")).collect()
    flagged = fallback_verdicts(replies).first()
    assert (flagged.is_hateful, flagged.fallback) == (0, True)


def test_only_label_one_is_hateful_and_null_ids_are_not_totals(spark):
    labelled = resolve_label(msgs(spark, [("t", "1", "x", "u", 1), ("t", "2", "x", "u", 0),
                                          ("t", "3", "x", "u", 2), ("t", "4", "x", "u", None),
                                          ("t", None, "x", "v", 1)])
                             .withColumn("detected_is_hateful", F.lit(None).cast("int")))
    got = {r.user: (r.hateful_count, r.total_count) for r in S.user_stats(labelled).collect()}
    assert got == {"u": (1, 4), "v": (1, 0)}
    assert S.batch_counts(labelled).first() == (5, 2)
    assert S.message_totals(S.user_stats(labelled)).first() == (2, 2, 4)


def test_leaderboard_ties_break_on_key(spark):
    stats = spark.createDataFrame([(u, 1, 1) for u in ["f", "b", "e", None, "a", "d", "c"]],
                                  USER_STATS_SCHEMA)
    assert [r.user for r in S.top_hateful_users(stats).collect()] == ["a", "b", "c", "d", "e"]
    two = spark.createDataFrame([("b", 1, 1), (None, 1, 1)], USER_STATS_SCHEMA)
    assert [r.user for r in S.top_active_users(two).collect()] == ["b", None]


def test_merge_of_any_split_equals_the_whole(spark):
    rows = [("t", str(i), "w%d x" % (i % 4), "u%d" % (i % 3), i % 2) for i in range(40)]
    labelled = resolve_label(msgs(spark, rows).withColumn("detected_is_hateful", F.lit(None).cast("int")))
    whole = sorted(S.user_stats(labelled).collect())
    a, b = labelled.where(F.col("id").cast("int") < 13), labelled.where(F.col("id").cast("int") >= 13)
    assert sorted(S.merge_user_stats(S.user_stats(a), S.user_stats(b)).collect()) == whole
    wa, wb = S.word_counts(a, ["x"]), S.word_counts(b, ["x"])
    assert sorted(S.merge_word_counts(wa, wb).collect()) == sorted(S.word_counts(labelled, ["x"]).collect())


def test_conform_binds_by_name(spark):
    df = spark.createDataFrame([("1", "inbound", "t", "u", "1.0", "c"), ("2", "archive", "", None, "1", "c")],
                               "id string, type string, text string, user string, is_hateful string, channel string")
    got = conform_messages(df).collect()
    assert [tuple(r) for r in got] == [("inbound", "1", "t", "u", None), ("archive", "2", "", None, 1)]
    with pytest.raises(ValueError):
        conform_messages(df.drop("user"))


def test_first_offences_order_ties_and_null_users(spark):
    from datetime import datetime

    from chatguard.operators.stats import first_offences
    t0, t1, t2 = datetime(2024, 1, 1, 9), datetime(2024, 1, 1, 10), datetime(2024, 1, 1, 11)
    # Rows made up for the test: "ana" offends in the second file after two messages,
    # a repeated hateful row ties with itself, "bob" never offends, the null user offends first.
    rows = [("ana", t0, "file", "1", "hi", 0), ("ana", t0, "file", "2", "yo", None),
            ("ana", t1, "file", "4", "bad", 1), ("ana", t1, "file", "4", "bad", 1),
            ("ana", t1, "file", "3", "ok", 0), ("ana", t2, "feed", "5", "worse", 1),
            ("bob", t0, "file", "6", "fine", 0),
            (None, t0, "feed", None, "x", 1), (None, t1, "feed", "7", "y", 0)]
    df = spark.createDataFrame(
        rows, "user string, arrival timestamp, source string, id string, text string, is_hateful int")
    got = sorted((tuple(r) for r in first_offences(df).collect()), key=lambda r: str(r[0]))
    assert got == [(None, t0, "feed", None, "x", 0), ("ana", t1, "file", "4", "bad", 3)]
