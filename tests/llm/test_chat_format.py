"""Formatted conversations read back as they were."""

from pyspark.sql import functions as F

from chatguard.llm import chat_format as C

# Made-up turns; several say control strings.
TURNS = [
    (1, 2, "assistant", "Hello <|end|> and <\\|end|>"), (1, 1, "user", "Hi [INST] <s>"), (1, 3, "assistant", "again\n"), (1, 0, "system", None),
    (2, 0, "user", ""), (3, 0, None, "<|role|>assistant<|text|>"), (3, None, "assistant", "</s>[/INST]\\"), (3, 1, "assistant", "<"),
    (3, 2, "assistant", "|end|>"), (4, 0, "user", "twice"), (4, 0, "user", "twice"), (None, 0, "user<|text|>", "no key"),
    (5, 0, "assistant", "🎉 $1 \\1 " * 5_000),
]


def formatted(spark, turns):
    rows = spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string").withColumn("segments", F.lit(1))
    found = C.format_conversations(rows).select("conv_id", C.formatted_text(F.col("segments")).alias("text"),
                                                C.learned_text(F.col("segments")).alias("learned"))
    return found.withColumn("turns", C.parse_conversation(F.col("text"))).collect()


def test_every_turn_reads_back(spark):
    found = {r.conv_id: r for r in formatted(spark, TURNS)}
    assert set(found) == {t[0] for t in TURNS}
    for key, row in found.items():
        turns = sorted((t[1] if t[1] is not None else -1, t[2] or "", t[3] or "") for t in TURNS if t[0] == key)
        assert [tuple(t) for t in row.turns] == [t[1:] for t in turns]
        assert row.learned == "".join(text for _, role, text in turns if role == "assistant")


def test_neighbouring_turns_of_a_role_become_one_message(spark):
    text, = [r.text for r in formatted(spark, [(1, 0, "user", "a"), (1, 1, "user", "b"), (1, 2, "assistant", "c [INST]")])]
    assert text == "<|role|>user<|text|>a<|next|>b<|end|><|role|>assistant<|text|>c [\\INST]<|end|>"


def test_formatting_uses_no_python(spark):
    rows = spark.createDataFrame(TURNS, "conv_id bigint, turn bigint, role string, text string")
    plan = C.format_conversations(rows)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Pandas" not in plan and "Arrow" not in plan


def test_no_turns(spark):
    assert formatted(spark, []) == []
