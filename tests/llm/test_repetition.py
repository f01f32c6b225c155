"""Periodic runs of words against trying every lag at every place."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from chatguard.llm.repetition import SHORTEST_RUN, find_runs, periodic_runs


def plain_runs(words, shortest=SHORTEST_RUN):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        at = period
        while at < len(words):
            end = at
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - at + period >= max(shortest, 2 * period):
                found.setdefault((at - period, end - at + period), period)
            at = end + 1
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda r: (r[0], r[2]))


def collapsed(words, runs):
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


@settings(max_examples=400, deadline=None)
@given(st.lists(st.integers(0, 2), max_size=60), st.integers(1, 30), st.integers(0, 90), st.lists(st.integers(0, 2), max_size=9))
def test_runs_equal_trying_every_lag(before, period, repeated, after):
    words = before + [(before or [0])[i % period % len(before or [0])] for i in range(repeated)] + after
    hashes = np.array([hash(f"word {w}") for w in words], np.int64).view(np.uint64)
    assert [tuple(run) for run in periodic_runs(hashes).tolist()] == plain_runs(words)


def test_texts_are_searched_on_their_own(spark):
    line = "a b c d e f g h i j k l m"
    texts = [None, "", " \n\t ", line, line, f"{line}\x0b{line}", "ha " * 30_000, "x y " * 6 + "x", "é é " * 12, "one two",
             " ".join(f"w{i % 40}" for i in range(100)) + " end"]
    rows = spark.createDataFrame([(None if i == 2 else i % 9, t, "own") for i, t in enumerate(texts)], "doc_id int, text string, runs string")
    found = find_runs(rows).collect()
    assert len(found) == len(texts) and found[0].runs == "own"
    for text, row in zip(texts, found):
        words = (text or "").replace("\n", " ").replace("\t", " ").replace("\x0b", " ").split(" ")
        words = [w for w in words if w]
        want = plain_runs(words) if len(words) < 1_000 else [(0, len(words), 1)]
        assert [tuple(run) for run in row.repetition.runs] == want
        assert row.repetition.n_words == len(words) and row.repetition.collapsed == collapsed(words, want)
    assert find_runs(rows.where("false")).collect() == []
