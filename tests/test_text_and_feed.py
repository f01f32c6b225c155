"""Text cleaning, tokenising, stop words and feed decoding on built rows."""

import pytest
from pyspark.sql import functions as F

from chatguard.functions.text import clean_text, tokens
from chatguard.operators.sketches import approx_top_users
from chatguard.operators.stats import drop_stop_words, tokenize
from chatguard.schemas import digits_to_int
from chatguard.sources.feed import decode_frames, inbound_only, quarantine_frames


def one_col(spark, values, ddl="t string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_clean_removes_controls_and_nbsp(spark):
    raw = "a\u0000b\u007f\tc d\u0085"
    got = one_col(spark, [raw, None, "", "\r\n​"]).select(clean_text(F.col("t")).alias("c")).collect()
    assert [r.c for r in got] == ["ab\tc d\u0085", None, "", "\r\n​"]


def test_clean_is_idempotent_and_never_longer(spark):
    df = one_col(spark, ["\u0007x ", "plain", "\u000b\u000c"]).select(
        "t", clean_text(F.col("t")).alias("c"))
    df = df.select("t", "c", clean_text(F.col("c")).alias("cc"))
    for r in df.collect():
        assert r.c == r.cc and len(r.c) <= len(r.t)


def test_tokens_follow_the_split_rules(spark):
    texts = [" a", "a ", "", "  ", "a\u000bb", None, "a b c\u0085", "x\r\n y\t"]
    got = [r.w for r in one_col(spark, texts).select(tokens(F.col("t")).alias("w")).collect()]
    assert got == [["", "a"], ["a"], [""], [], ["a", "b"], [], ["a b", "c\u0085"], ["x", "y"]]


def test_stop_words_match_any_case_and_keep_case(spark):
    df = spark.createDataFrame([("1", "Le le, LE « » ? ! Bonjour ÇA")], "id string, text string")
    kept = drop_stop_words(tokenize(df), ["le", "«", "?", "ça"])
    assert [r.word for r in kept.orderBy("position").collect()] == ["le,", "»", "!", "Bonjour"]
    assert [r.position for r in kept.orderBy("position").collect()] == [2, 5, 7, 8]


def test_feed_frames_decode_or_go_to_quarantine(spark):
    # Frames made up for the test: valid, escaped, bad label, not JSON, arrays.
    values = ['{"type":"inbound","id":"1","text":"caf\\u00e9","user":"a","is_hateful":1}',
              '{"user":"b","channel":"x","text":"café","id":"2","type":"inbound"}',
              '{"type":"inbound","id":"3","is_hateful":"yes"}',
              'oops', '', '[{"type":"inbound"}]', '42',
              '{"type":"Inbound","id":"4","text":"t","user":"c","is_hateful":null}',
              '{"type":"inbound","id":"5","text":"t"']
    frames = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "frame_id bigint, value string")
    good = {r.frame_id: r for r in decode_frames(frames).collect()}
    assert sorted(good) == [0, 1, 7]
    assert good[0].text == good[1].text == "café" and good[0].is_hateful == 1
    assert good[1].is_hateful is None and good[7].type == "Inbound"
    bad = {r.frame_id: r.reason for r in quarantine_frames(frames).collect()}
    assert bad == {2: "bad_label", 3: "not_json", 4: "not_json", 5: "not_object", 6: "not_object",
                   8: "not_json"}
    assert [r.frame_id for r in inbound_only(decode_frames(frames)).collect()] == [0, 1]


def test_stop_words_match_letter_by_letter(spark):
    words = one_col(spark, ["İl", "ΟΔΟΣ", "Le", "kept"], "word string")
    listed = one_col(spark, ["il", "οδοσ", None, "LE", "le"], "word string")
    assert [r.word for r in drop_stop_words(words, listed).collect()] == ["kept"]
    assert drop_stop_words(words, []).count() == 4


def test_a_frame_holds_exactly_one_value(spark):
    # Frames made up for the test.
    values = ['{"id":"1"} junk', '{"id":"1"}{"id":"2"}', '{"id":"1"},{"id":"2"}', '{"id":"1"}],[1', ' {"id":"1"}\n', None,
              '{"id":"7","text":"\\",\\"]} end-of-frame-5f1c"}']
    frames = spark.createDataFrame(list(enumerate(values)), "frame_id int, value string")
    assert {r.frame_id: r.reason for r in quarantine_frames(frames).collect()} == dict.fromkeys([0, 1, 2, 3, 5], "not_json")
    assert [r.id for r in decode_frames(frames).collect()] == ["1", "7"]


def test_a_frame_is_parsed_once(spark):
    frames = one_col(spark, ["{}"], "value string").repartition(2)
    plan = inbound_only(decode_frames(frames))._jdf.queryExecution().executedPlan().toString()
    assert plan.lower().count("parse_json") + plan.count("parseJson") == 1


def test_labels_are_digits_only(spark):
    found = one_col(spark, ["1", "1\n", " 1", "١", "", None]).select(digits_to_int(F.col("t")).alias("n"))
    assert [r.n for r in found.collect()] == [1, None, None, None, None, None]


def test_sketch_counts_every_user_once(spark):
    rows = [("1", None)] * 5 + [("1", "a")] * 4 + [(None, "a")] * 9 + [("1", "b")]
    found = approx_top_users(spark.createDataFrame(rows, "id string, user string"), 5)
    assert [(r.user, r.total_count) for r in found.orderBy("rank").collect()] == [(None, 5), ("a", 4), ("b", 1)]
