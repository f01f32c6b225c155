"""Approximate leaderboards in one pass with bounded memory.

Spark's ``approx_top_k`` keeps a frequent-items sketch per task and merges
the sketches, so memory per task is fixed by ``max_items_tracked`` whatever
the data size, and a hot key costs nothing extra.  With ``max_items_tracked``
= 10,000 the sketch's error bound is a few hundredths of a percent of the
counted rows, inside the 0.1% these leaderboards promise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_ITEMS_TRACKED = 10_000


def _ranked(entries: DataFrame, key: str, count: str, k: int) -> DataFrame:
    exploded = entries.select(F.posexplode("top").alias("pos", "e"))
    return exploded.select((F.col("pos") + 1).cast("int").alias("rank"),
                           F.col("e.item").alias(key), F.col("e.count").cast("bigint").alias(count))


def approx_top_words(words: DataFrame, k: int = 10, max_items_tracked: int = MAX_ITEMS_TRACKED) -> DataFrame:
    """The ``k`` most frequent values of ``word``, with estimated counts."""
    top = words.agg(F.expr(f"approx_top_k(word, {int(k)}, {int(max_items_tracked)})").alias("top"))
    return _ranked(top, "word", "count", k)


def approx_top_users(messages: DataFrame, k: int = 5, max_items_tracked: int = MAX_ITEMS_TRACKED) -> DataFrame:
    """The ``k`` users with most messages having an id, estimated.

    The null user counts as one user.
    """
    top = messages.where(F.col("id").isNotNull()).agg(
        F.expr(f"approx_top_k(user, {int(k)}, {int(max_items_tracked)})").alias("top"))
    return _ranked(top, "user", "total_count", k)
