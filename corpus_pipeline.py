"""From raw documents to packed training sequences.

Each stage takes the documents its predecessor kept.  All but the last return
the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatguard.llm import language_id, packing, toxicity
from chatguard.llm.common import stored
from chatguard.llm.near_duplicates import find_near_duplicates
from chatguard.llm.word_tokens import token_pieces
from chatguard.sources.tables import read_table

LEAST_CONFIDENCE = 0.5   # of the language found, for a document to stay


def _whole(docs: DataFrame) -> DataFrame:
    """Documents as ``document`` beside their text, so that columns added by an
    operator never meet columns of the same name."""
    return docs.select(F.struct("*").alias("document"), "text")


def identified_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told: those without a letter,
    and those for which no language is more likely than all others."""
    found = language_id.identify_languages(_whole(docs), language_id.fit_languages(docs))
    return found.where((F.col("lang_pred") != language_id.UNDETERMINED)
                       & (F.col("lang_score") >= LEAST_CONFIDENCE)).select("document.*")


def not_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the toxicity model scores as toxic."""
    model = toxicity.fit_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return toxicity.score_toxicity(_whole(docs), model).where(F.col("toxicity") < toxicity.DECISION).select("document.*")


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near duplicates."""
    dropped = find_near_duplicates(docs).where(~F.col("kept")).select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document's tokens in training sequences."""
    return packing.pack(stored(token_pieces(docs, packing.CAPACITY), "pieces"))


STAGES = [
    ("language ID", identified_language),
    ("toxicity", not_toxic),
    ("near duplicates", one_of_each),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each result stored before the
    next stage reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
