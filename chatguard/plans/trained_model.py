"""Scoring messages with a classifier trained on the labelled corpus."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from chatguard.operators.hate_model import labelled_texts, score_messages, train
from chatguard.plans.messages import MessageTables
from chatguard.session import scratch_path


def train_hate_classifier(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Train on the corpus, save the model to ``model_dir`` and score all
    messages with the model as loaded from there."""
    t = MessageTables(spark, data_dir)
    path = model_dir or scratch_path(spark, "hate-model")
    train(labelled_texts(t.table("corpus_rows"))).write().overwrite().save(path)
    scored = score_messages(t.messages(), PipelineModel.load(path))
    return scored.select("id", "text", "source", "score", "is_hateful")
