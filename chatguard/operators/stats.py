"""Per-user and per-word statistics, totals and leaderboards.

All counts are plain groupBy aggregates: Spark combines them map-side, so a
user or word that carries a large share of rows costs one partial row per
task in the shuffle, not its whole volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatguard.functions.text import ASCII_SPACE_CLASS, tokens

def user_stats(labelled: DataFrame, by: tuple[str, ...] = (), with_rows: bool = False) -> DataFrame:
    """Per user, and per value of the columns ``by``: rows labelled exactly 1
    and rows with a non-null id, ``with_rows`` also all rows as ``row_count``.

    Null users form one group.  A row without id counts in
    ``hateful_count`` when labelled 1 but not in ``total_count``, so
    ``hateful_count`` can exceed ``total_count``.
    """
    return labelled.groupBy(*by, "user").agg(
        F.count_if(F.col("is_hateful") == 1).alias("hateful_count"),
        F.count("id").alias("total_count"),
        *[F.count(F.lit(1)).alias("row_count")] * with_rows)


def tokenize(messages: DataFrame, keep: tuple[str, ...] = ("id",)) -> DataFrame:
    """One row per word occurrence of the raw text, with its 1-based position."""
    return (messages.select(*keep, F.posexplode(tokens(F.col("text"))).alias("pos", "word"))
            .select(*keep, (F.col("pos") + 1).cast("int").alias("position"), "word"))


def lower_letters(word: Column) -> Column:
    """Lower case letter by letter.  Java lowers these two by their context."""
    return F.lower(F.translate(word, "\u0130\u03a3", "i\u03c3"))


def drop_stop_words(words: DataFrame, stop_words) -> DataFrame:
    """Drop words whose lower case is a stop word; kept words keep their case.

    ``stop_words`` is a list of words or a frame with a ``word`` column; a
    null in it matches nothing.
    """
    if not isinstance(stop_words, DataFrame):
        stop_words = words.sparkSession.createDataFrame([(w,) for w in stop_words], "word string")
    listed = stop_words.select(lower_letters(F.col("word")).alias("_lw")).distinct()
    return words.withColumn("_lw", lower_letters(F.col("word"))).join(listed, "_lw", "left_anti").drop("_lw")


def word_counts(messages: DataFrame, stop_words, by: tuple[str, ...] = ()) -> DataFrame:
    """Case-sensitive count of every word, also per value of the columns
    ``by``, stop words dropped.  Words are counted first, so the stop list meets
    one row per word."""
    counted = tokenize(messages, keep=by).groupBy(*by, "word").agg(F.count(F.lit(1)).alias("count"))
    return drop_stop_words(counted, stop_words)


def merge_user_stats(*parts: DataFrame) -> DataFrame:
    """Add partial per-user tables by user (a missing side counts 0)."""
    merged = parts[0]
    for part in parts[1:]:
        merged = merged.unionByName(part)
    return merged.groupBy("user").agg(
        F.sum("hateful_count").cast("bigint").alias("hateful_count"),
        F.sum("total_count").cast("bigint").alias("total_count"))


def merge_word_counts(*parts: DataFrame) -> DataFrame:
    """Add partial word-count tables by word."""
    merged = parts[0]
    for part in parts[1:]:
        merged = merged.unionByName(part)
    return merged.groupBy("word").agg(F.sum("count").cast("bigint").alias("count"))


def batch_counts(labelled: DataFrame) -> DataFrame:
    """All rows and rows labelled exactly 1, as one row (0 and 0 when empty)."""
    return labelled.agg(F.count(F.lit(1)).alias("batch_size"),
                        F.count_if(F.col("is_hateful") == 1).alias("hateful_batch_size"))


def message_totals(stats: DataFrame) -> DataFrame:
    """Hateful, regular and all messages from per-user statistics.

    Regular is all minus hateful and can be negative, since rows without id
    count as hateful but not in the totals.
    """
    sums = stats.agg(F.coalesce(F.sum("hateful_count"), F.lit(0)).cast("bigint").alias("total_hateful"),
                     F.coalesce(F.sum("total_count"), F.lit(0)).cast("bigint").alias("total_messages"))
    return sums.select("total_hateful",
                       (F.col("total_messages") - F.col("total_hateful")).alias("total_regular"),
                       "total_messages")


def hate_ratio(stats: DataFrame) -> DataFrame:
    """Hateful over all messages as an unrounded fraction; null when no
    messages.  It can exceed 1 (see :func:`user_stats`)."""
    return stats.agg(F.try_divide(F.sum("hateful_count").cast("double"),
                                  F.sum("total_count").cast("double")).alias("ratio"))


def _best_first(by: str, key: str) -> list[Column]:
    return [F.col(by).desc(), F.col(key).asc_nulls_last()]


def best_rows(df: DataFrame, by: str, key: str, k: int) -> DataFrame:
    """The ``k`` rows with the largest ``by``, ties by ``key`` ascending with
    null last.  Planned as a per-task top-k and a final merge of k rows per
    task, not a full sort."""
    return df.orderBy(*_best_first(by, key)).limit(k)


def top_k(df: DataFrame, by: str, key: str, k: int, columns: list[str]) -> DataFrame:
    """The :func:`best_rows`, numbered 1..k in ``rank``."""
    rank = F.row_number().over(Window.orderBy(*_best_first(by, key)))
    return best_rows(df, by, key, k).select(rank.cast("int").alias("rank"), *columns)


def top_hateful_users(stats: DataFrame, k: int = 5) -> DataFrame:
    """Users with the most hateful messages, by count not rate; users with
    zero can appear."""
    return top_k(stats, "hateful_count", "user", k, ["user", "hateful_count", "total_count"])


def top_active_users(stats: DataFrame, k: int = 5) -> DataFrame:
    """Users with the most messages (rows with an id)."""
    return top_k(stats, "total_count", "user", k, ["user", "total_count"])


def top_words(counts: DataFrame, k: int = 10) -> DataFrame:
    """The most frequent words."""
    return top_k(counts, "count", "word", k, ["word", "count"])


def first_offences(labelled: DataFrame, order: tuple[str, ...] = ("arrival", "source", "id", "text")) -> DataFrame:
    """Per user with a hateful message: the first one and how many of the
    user's messages came before it.

    Messages of a user are ordered by ``order`` ascending, nulls first in
    each column; rows equal on all of ``order`` are one place, so none of
    them counts as before another.  The first offence is a ``min`` over the
    ordering struct, combined map-side, and the count is a join on one row
    per user followed by a partial count, so a user with a large share of
    all messages is never gathered into one task.  Null users form one
    group.
    """
    key = F.struct(*[F.col(c) for c in order])
    keyed = labelled.select("user", key.alias("_key"), (F.col("is_hateful") == 1).alias("_hate"))
    firsts = (labelled.where(F.col("is_hateful") == 1)
              .groupBy("user").agg(F.min(key).alias("_first")))
    before = (keyed.join(firsts.withColumnRenamed("user", "_user"),
                         keyed["user"].eqNullSafe(F.col("_user")))
              .groupBy("_user", "_first")
              .agg(F.count_if(F.col("_key") < F.col("_first")).alias("messages_before")))
    return before.select(F.col("_user").alias("user"),
                         *[F.col("_first")[c].alias("first_offence_at" if c == "arrival" else c)
                           for c in order],
                         "messages_before")


def folded_name(user: Column) -> Column:
    """A user name without ASCII white space around it and in lower case."""
    return lower_letters(F.regexp_replace(user, rf"\A{ASCII_SPACE_CLASS}+|{ASCII_SPACE_CLASS}+\z", ""))


def name_variants(stats: DataFrame) -> DataFrame:
    """Folded names that several users share: ``name``, ``spellings`` (the
    users as written, sorted) and the sums of their counts.  The null user has
    no name and is left out."""
    return (stats.where(F.col("user").isNotNull())
            .groupBy(folded_name(F.col("user")).alias("name"))
            .agg(F.array_sort(F.collect_set("user")).alias("spellings"),
                 F.sum("hateful_count").alias("hateful_count"), F.sum("total_count").alias("total_count"))
            .where(F.size("spellings") > 1))
