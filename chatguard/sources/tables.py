"""Reading the moderation tables of a data folder.

A data folder holds one Parquet table per name (``chat_messages``,
``model_verdicts``, ``feed_frames``, ``corpus_rows``, ``stop_list``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
