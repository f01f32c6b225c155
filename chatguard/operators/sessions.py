"""Sessions: messages of a user that follow each other without a long pause.

Sessions are found in two steps that add up in any order.  Messages are first
counted per stretch of time no longer than the pause, since messages that
close always belong together; a user who writes a third of all messages is
thereby at most one row per stretch.  Overlapping or close rows are then merged,
whether they come from messages or from sessions found before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

GAP_SECONDS = 30 * 60

SESSION_SCHEMA = StructType([
    StructField("user", StringType()),
    StructField("started_at", TimestampType()),
    StructField("ended_at", TimestampType()),
    StructField("n_messages", LongType()),
    StructField("n_hateful", LongType()),
])


def partial_sessions(labelled: DataFrame, at: str = "received_at", gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Messages of each user counted per stretch of ``gap_seconds``, as rows of
    :data:`SESSION_SCHEMA`.  Messages without user or time are left out."""
    stretch = F.floor(F.unix_micros(at) / F.lit(gap_seconds * 1_000_000))
    return (labelled.where(F.col("user").isNotNull() & F.col(at).isNotNull())
            .groupBy("user", stretch.alias("_stretch"))
            .agg(F.min(at).alias("started_at"), F.max(at).alias("ended_at"), F.count(F.lit(1)).alias("n_messages"),
                 F.count_if(F.col("is_hateful") == 1).alias("n_hateful"))
            .drop("_stretch"))


def merge_sessions(*parts: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Join sessions of a user that overlap or lie at most ``gap_seconds`` apart."""
    merged = parts[0]
    for part in parts[1:]:
        merged = merged.unionByName(part)
    in_order = Window.partitionBy("user").orderBy("started_at", "ended_at")
    reach = F.max("ended_at").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.unix_micros("started_at") - F.unix_micros(reach) > gap_seconds * 1_000_000
    numbered = (merged.withColumn("_starts", F.coalesce(starts, F.lit(True)).cast("int"))
                .withColumn("_session", F.sum("_starts").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    return (numbered.groupBy("user", "_session")
            .agg(F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
                 F.sum("n_messages").alias("n_messages"), F.sum("n_hateful").alias("n_hateful"))
            .drop("_session"))


def user_sessions(labelled: DataFrame, at: str = "received_at", gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """All sessions of a table of labelled messages."""
    return merge_sessions(partial_sessions(labelled, at, gap_seconds), gap_seconds=gap_seconds)
