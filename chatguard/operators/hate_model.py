"""A hate-speech classifier trained on a labelled corpus, with Spark ML.

For installations without the scoring service.  The trained pipeline is saved
and loaded like any Spark ML model, and :class:`TrainedScorer` lets the
moderation job label with it.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatguard.functions.text import clean_text
from chatguard.operators.labelling import label_messages, sendable

FEATURES = 1 << 18       # numbers that words are hashed to
FALSE_ALARMS = 0.05      # share of harmless training texts that may score above the threshold
SEED = 7
_TEXT, _LABEL = "_clean_text", "_label"


def labelled_texts(corpus: DataFrame) -> DataFrame:
    """Corpus rows whose label is exactly '1' or '0', as ``text`` and ``label``."""
    return (corpus.where(F.col("is_hateful").isin("0", "1") & F.col("text").isNotNull())
            .select("text", F.col("is_hateful").cast("double").alias("label")))


def _prepared(messages: DataFrame, text: str = "text") -> DataFrame:
    return messages.withColumn(_TEXT, F.coalesce(clean_text(F.col(text)), F.lit("")))


def train(examples: DataFrame, false_alarms: float = FALSE_ALARMS) -> PipelineModel:
    """Fit words to ``label`` (1 hateful, 0 not) by logistic
    regression.

    The threshold is part of the model.  It is the score that a share of
    ``false_alarms`` of the harmless texts exceed in a tenth of the examples that
    was left out of a first fit; the model returned is fitted to all of them.
    """
    if examples.where("label = 1").isEmpty() or examples.where("label = 0").isEmpty():
        raise ValueError("training needs texts of both labels")
    words = RegexTokenizer(inputCol=_TEXT, outputCol="_words", pattern=r"[^\p{L}\p{N}]+")
    features = HashingTF(inputCol="_words", outputCol="_features", numFeatures=FEATURES, binary=True)
    regression = LogisticRegression(featuresCol="_features", labelCol=_LABEL, probabilityCol="_probability",
                                    rawPredictionCol="_raw", predictionCol="_prediction", regParam=0.1, maxIter=20)
    pipeline = Pipeline(stages=[words, features, regression])
    rows = _prepared(examples).withColumnRenamed("label", _LABEL)
    # Equal texts fall on the same side, so the left out texts are new to the first fit.
    left_out = F.pmod(F.xxhash64(_TEXT, F.lit(SEED)), F.lit(10)) == 0
    first = pipeline.fit(rows.where(~left_out))
    harmless = hateful_share(first, rows.where(left_out & (F.col(_LABEL) == 0)))
    threshold = harmless.agg(F.percentile_approx("_score", 1 - false_alarms, 10_000)).first()[0]
    model = pipeline.fit(rows)
    model.stages[-1].setThreshold(min(max(threshold if threshold is not None else 0.5, 1e-6), 1 - 1e-6))
    return model


def hateful_share(model: PipelineModel, prepared: DataFrame) -> DataFrame:
    """Add ``_score``, the model's probability that a prepared text is hateful."""
    columns = prepared.columns
    return model.transform(prepared).select(*columns, vector_to_array("_probability")[1].alias("_score"))


def score_messages(messages: DataFrame, model: PipelineModel) -> DataFrame:
    """Add ``score`` (0 to 1) and ``is_hateful`` (1 from the model's threshold
    on) to messages, by their text alone.  Null text gives null for both."""
    kept = [c for c in messages.columns if c not in ("score", "is_hateful")]
    scored = hateful_share(model, _prepared(messages.select(*kept)))
    score = F.when(F.col("text").isNotNull(), F.col("_score"))
    return scored.select(*kept, score.alias("score"), (score >= model.stages[-1].getThreshold()).cast("int").alias("is_hateful"))


class TrainedScorer:
    """Labels messages of the moderation job with a trained model.  Verdicts are
    reduced to one per id (1 if any row of the id scores 1), as for the service."""

    def __init__(self, model: PipelineModel):
        self.model = model

    def prepare(self, path: str) -> None:
        return None

    def label(self, messages: DataFrame) -> DataFrame:
        scored = score_messages(messages.where(sendable()).select("id", "text"), self.model)
        verdicts = scored.groupBy("id").agg(F.max("is_hateful").alias("verdict")).withColumn("fallback", F.lit(False))
        return label_messages(messages, verdicts, extra=("fallback",))
