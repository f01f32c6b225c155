"""Sessions in any order and batching against walking through a user's messages."""

import datetime as dt
import os
import random

import pytest
from chatguard.operators.sessions import user_sessions
from chatguard.sources.tables import read_table

START = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def test_a_late_message_joins_two_sessions(spark):
    gap = 1800
    seconds = [0, gap, 2 * gap + 1, 10 * gap, 11 * gap + 1, 11 * gap]
    rows = [("u", START + dt.timedelta(seconds=s), s % 2, None) for s in seconds] + [(None, START, 1, "x"), ("v", START, 2, "x"), ("w", None, 1, "x")]
    random.Random(1).shuffle(rows)
    messages = spark.createDataFrame(rows, "user string, received_at timestamp, is_hateful int, id string")
    found = {(r.user, r.n_messages, r.n_hateful, (r.ended_at - r.started_at).total_seconds()) for r in user_sessions(messages).collect()}
    assert found == {("u", 2, 0, gap), ("u", 1, 1, 0), ("u", 3, 1, gap + 1), ("v", 1, 0, 0)}
