"""Conversations as training text, in Spark expressions only.

A message is ``<|role|>`` role ``<|text|>`` text ``<|end|>``.  Neighbouring turns
of one role become one message whose texts ``<|next|>`` separates.  Control
strings inside roles and texts get a backslash after their first character, so
they never act as controls and the original can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROLE, TEXT, NEXT, END = "<|role|>", "<|text|>", "<|next|>", "<|end|>"
LEARNED_ROLE = "assistant"

# What follows the first character of a control string: of this template, and
# of templates that mark turns with <s>, </s>, [INST] and [/INST].
_AFTER_FIRST = r"(?=\||/?s>|/?INST\])"


def escape(text: Column) -> Column:
    """Put one more backslash after the first character of control strings."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _AFTER_FIRST, r"$1\\$2")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _AFTER_FIRST, "$1$2")


def format_conversations(turns: DataFrame, key: str = "conv_id", order: str = "turn", role: str = "role",
                         text: str = "text", learned_role: str = LEARNED_ROLE) -> DataFrame:
    """One row per conversation: ``key`` and ``segments``.

    ``segments`` is an array of ``text`` and ``learned``; the texts joined are
    the formatted conversation, and ``learned`` marks what a model learns to
    produce: the texts of ``learned_role``.  Turns are sorted by ``order``
    (null first), then role and text; repeated rows are turns of their own.
    Null roles and texts count as empty.  Rows with a null key form one
    conversation.
    """
    collected = turns.select(
        F.col(key).alias("_key"),
        F.struct(F.col(order).alias("order"), F.coalesce(F.col(role), F.lit("")).alias("role"),
                 F.coalesce(F.col(text), F.lit("")).alias("text")).alias("t"),
    ).groupBy("_key").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    # A message starts where the role differs from the turn before.
    starts = F.filter(F.sequence(F.lit(0), F.size("turns") - 1),
                      lambda i: (i == 0) | (F.get("turns", i)["role"] != F.get("turns", i - 1)["role"]))
    merged = collected.withColumn("starts", starts).select("_key", F.transform("starts", lambda start, n: F.struct(
        F.get("turns", start)["role"].alias("role"),
        F.transform(F.slice("turns", start + 1, F.coalesce(F.get("starts", n + 1), F.size("turns")) - start),
                    lambda t: t["text"]).alias("texts"))).alias("messages"))

    def segment(value: Column, learned: Column) -> Column:
        return F.struct(value.alias("text"), learned.alias("learned"))

    def written(message: Column) -> Column:
        learned = message["role"] == learned_role
        texts = F.flatten(F.transform(message["texts"], lambda t, i: F.array(
            segment(F.when(i == 0, F.lit("")).otherwise(NEXT), F.lit(False)), segment(escape(t), learned))))
        opening = segment(F.concat(F.lit(ROLE), escape(message["role"]), F.lit(TEXT)), F.lit(False))
        return F.concat(F.array(opening), texts, F.array(segment(F.lit(END), F.lit(False))))

    return merged.select(F.col("_key").alias(key), F.flatten(F.transform("messages", written)).alias("segments"))


def formatted_text(segments: Column) -> Column:
    """The whole formatted conversation."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def learned_text(segments: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing in between."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["learned"]), lambda s: unescape(s["text"])), "")


def parse_conversation(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of ``role``, ``text``."""
    def quoted(marker: str) -> str:
        return marker.replace("|", r"\|")

    messages = F.filter(F.split(formatted, quoted(END)), lambda m: m != "")

    def turns(message: Column) -> Column:
        parts = F.split(F.substring(message, F.lit(len(ROLE) + 1), F.length(message)), quoted(TEXT))
        return F.transform(F.split(F.get(parts, F.lit(1)), quoted(NEXT)), lambda t: F.struct(
            unescape(F.get(parts, F.lit(0))).alias("role"), unescape(t).alias("text")))

    return F.flatten(F.transform(messages, turns))
