"""Raids: the same text posted by several users within minutes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatguard.functions.text import ASCII_SPACE_CLASS, clean_text
from chatguard.operators.stats import lower_letters

GAP_SECONDS = 10 * 60
MIN_USERS = 3


def folded_text(text: Column) -> Column:
    """Cleaned text in lower case with single spaces and none at its ends."""
    return lower_letters(F.trim(F.regexp_replace(clean_text(text), ASCII_SPACE_CLASS + "+", " ")))


def copied_message_raids(messages: DataFrame, at: str = "arrival", gap_seconds: int = GAP_SECONDS,
                         min_users: int = MIN_USERS) -> DataFrame:
    """Waves of one text by at least ``min_users`` users: ``text`` (folded),
    ``started_at, ended_at, n_messages`` and ``users``, sorted.

    Messages of a wave follow each other by at most ``gap_seconds``.  Messages
    without user, or whose folded text is null or empty, are left out.

    Messages are first gathered per text and stretch of ``gap_seconds``, which
    always belong together.  So a text that makes up a third of all messages is
    one row per stretch when its waves are told apart.
    """
    gap = gap_seconds * 1_000_000
    stretches = (messages.select(folded_text(F.col("text")).alias("text"), "user", F.col(at).alias("_at"))
                 .where(F.col("user").isNotNull() & (F.col("text") != ""))
                 .groupBy("text", F.floor(F.unix_micros("_at") / F.lit(gap)).alias("_stretch"))
                 .agg(F.min("_at").alias("started_at"), F.max("_at").alias("ended_at"),
                      F.count(F.lit(1)).alias("n_messages"), F.collect_set("user").alias("users")))
    in_order = Window.partitionBy("text").orderBy("_stretch")
    pause = F.unix_micros("started_at") - F.unix_micros(F.lag("ended_at").over(in_order))
    return (stretches.withColumn("_starts", F.coalesce(pause > gap, F.lit(True)).cast("int"))
            .withColumn("_wave", F.sum("_starts").over(in_order))
            .groupBy("text", "_wave")
            .agg(F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
                 F.sum("n_messages").alias("n_messages"),
                 F.array_sort(F.array_distinct(F.flatten(F.collect_list("users")))).alias("users"))
            .where(F.size("users") >= min_users).drop("_wave"))
