"""Raids, phrases and context on small chats made up for the test."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from chatguard.operators import context
from chatguard.operators.phrases import hateful_phrases
from chatguard.operators.raids import copied_message_raids

START = dt.datetime(2026, 3, 1, 12, 5, tzinfo=dt.timezone.utc)


def raids(spark, rows):
    said = [(text, user, START + dt.timedelta(minutes=m)) for text, user, m in rows]
    found = copied_message_raids(spark.createDataFrame(said, "text string, user string, arrival timestamp"))
    return sorted((r.text, r.ended_at - r.started_at, r.n_messages, r.users) for r in found.collect())


def test_waves_end_after_a_longer_pause(spark):
    rows = [("Go  AWAY", "a", 0), ("go away ", "b", 10), ("\tgo away\x07", "c", 20), ("go away", "a", 20),
            ("go away", "d", 31), ("go away", "e", 32), ("go away", None, 33), ("go away", "e", 33)]
    assert raids(spark, rows) == [("go away", dt.timedelta(minutes=20), 4, ["a", "b", "c"])]


def test_repeats_by_few_users_and_texts_without_words_are_no_raid(spark):
    assert raids(spark, [("spam", "a", i) for i in range(9)] + [("spam", "b", 1)]
                 + [(text, user, 0) for text in (None, "", " \n") for user in "abc"]) == []
    assert raids(spark, []) == []


def test_phrases_count_messages_not_occurrences(spark):
    rows = [("you fool fool fool", 1), ("the fool", 0), ("of the day", None), ("of the", 1), (None, 1), (" ", 1), ("You", 2)]
    stop = spark.createDataFrame([("the",), ("OF",), ("the",), (None,)], "word string")
    found = {r.phrase: (r.n_hateful, r.n_other, r.score) for r in
             hateful_phrases(spark.createDataFrame(rows, "text string, is_hateful int"), stop).collect()}
    assert {p: v[:2] for p, v in found.items()} == {"you": (1, 0), "fool": (1, 1), "you fool": (1, 0), "fool fool": (1, 0)}
    assert found["fool"][2] == pytest.approx(0) and found["you"][2] > 0


@pytest.mark.parametrize("rows_per_block", [1, 3, 10_000])
def test_context_crosses_blocks(spark, monkeypatch, rows_per_block):
    monkeypatch.setattr(context, "ROWS_PER_BLOCK", rows_per_block)
    rows = [(i, START + dt.timedelta(minutes=i // 2), None if i == 4 else f"u{i}", f"t{i}", i % 3 == 0 or None) for i in range(20)]
    chat = spark.createDataFrame(rows[::-1], "frame_id bigint, received_at timestamp, user string, text string, bad boolean")
    found = {r.frame_id: ([x.frame_id for x in r.before], [x.frame_id for x in r.after])
             for r in context.with_context(chat, F.col("bad"), n=2).collect()}
    assert found == {i: ([j for j in (i - 2, i - 1) if j >= 0], [j for j in (i + 1, i + 2) if j < 20]) for i in range(0, 20, 3)}
    assert context.with_context(chat.limit(0), F.col("bad")).collect() == []
