"""Data-quality reports over the message routes and the delivered files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatguard.functions.text import has_control_chars, is_blank


def file_inventory(rows: DataFrame) -> DataFrame:
    """Per delivered file: first arrival, number of deliveries, rows of the
    first delivery, and the partition folder under ``incoming/``."""
    per_delivery = rows.groupBy("source_file", "arrived_at").agg(F.count(F.lit(1)).alias("n"))
    return per_delivery.groupBy("source_file").agg(
        F.min("arrived_at").alias("first_arrived_at"),
        F.count(F.lit(1)).alias("deliveries"),
        F.min_by("n", "arrived_at").alias("n_rows")).select(
        "source_file",
        F.regexp_extract("source_file", r"incoming/([^/]*)/", 1).alias("partition"),
        "first_arrived_at", "deliveries", "n_rows")


def message_quality(messages: DataFrame) -> DataFrame:
    """Per route: counts of null ids, null/empty/blank texts, texts with
    control characters or no-break spaces, null users, and labels that are
    not 0 or 1 (null counted apart)."""
    text, label = F.col("text"), F.col("is_hateful")
    return messages.groupBy("source").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("id").isNull()).alias("null_id"),
        F.count_if(text.isNull()).alias("null_text"),
        F.count_if(text == "").alias("empty_text"),
        F.count_if(is_blank(text)).alias("blank_text"),
        F.count_if(has_control_chars(text)).alias("control_text"),
        F.count_if(F.col("user").isNull()).alias("null_user"),
        F.count_if(label.isNotNull() & ~label.isin(0, 1)).alias("bad_label"),
        F.count_if(label.isNull()).alias("null_label"))


def repeated_ids(rows: DataFrame) -> DataFrame:
    """Ids carried by two or more rows, with the number of distinct
    ``(type, text, user, is_hateful)`` versions among them (null equals
    null)."""
    version = F.struct("type", "text", "user", "is_hateful")
    return (rows.where(F.col("id").isNotNull())
            .groupBy("id").agg(F.count(F.lit(1)).alias("n_rows"),
                               F.count_distinct(version).alias("n_variants"))
            .where(F.col("n_rows") >= 2))
