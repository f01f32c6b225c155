"""Words and word pairs that set hateful messages apart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatguard.functions.text import tokens
from chatguard.operators.stats import lower_letters


def distinct_phrases(words: Column) -> Column:
    """Every word and every two neighbouring words joined by a space, each once."""
    pairs = F.zip_with(words, F.slice(words, F.lit(2), F.size(words)), lambda a, b: F.concat(a, F.lit(" "), b))
    return F.array_distinct(F.concat(words, F.array_compact(pairs)))


def _log_odds(hateful: Column, other: Column, all_hateful: Column, all_other: Column) -> Column:
    a, b, c, d = (n + F.lit(0.5) for n in (hateful, other, all_hateful - hateful, all_other - other))
    return F.log(a * d / (b * c)) / F.sqrt(1 / a + 1 / b + 1 / c + 1 / d)


def hateful_phrases(labelled: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Phrases of hateful messages: ``phrase, n_hateful, n_other, score``.

    The counts are messages that hold the phrase, labelled exactly 1 or
    otherwise.  ``score`` is the log odds ratio over its standard error, with
    0.5 added to each count: far above 0 the phrase marks hateful messages, far
    below 0 others, and rare phrases stay near 0.  Words are those of the word
    counts without empty ones; phrases made only of stop words are left out.
    """
    said = labelled.where(F.col("text").isNotNull()).select(
        F.filter(tokens(F.col("text")), lambda w: w != "").alias("words"),
        F.coalesce(F.col("is_hateful") == 1, F.lit(False)).alias("hateful"))
    totals = said.agg(F.struct(F.count_if("hateful").alias("hateful"), F.count_if(~F.col("hateful")).alias("other"))).scalar()
    counts = (said.select("hateful", F.explode(distinct_phrases(F.col("words"))).alias("phrase"))
              .groupBy("phrase").agg(F.count_if("hateful").alias("n_hateful"), F.count_if(~F.col("hateful")).alias("n_other"))
              .where(F.col("n_hateful") > 0))
    # A phrase is made only of stop words if its first and its last word are such.
    parts = F.split(lower_letters(F.col("phrase")), " ")
    listed = stop_words.select(lower_letters(F.col("word")).alias("_word")).distinct()
    marked = counts.withColumn("_first", F.element_at(parts, 1)).withColumn("_last", F.element_at(parts, -1))
    for end in ("_first", "_last"):
        marked = marked.join(listed.select(F.col("_word").alias(end), F.lit(True).alias(f"{end}_stops")), end, "left")
    return (marked.where(F.col("_first_stops").isNull() | F.col("_last_stops").isNull())
            .select("phrase", "n_hateful", "n_other",
                    _log_odds(F.col("n_hateful"), F.col("n_other"), totals["hateful"], totals["other"]).alias("score")))
