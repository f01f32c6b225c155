"""The trained classifier: quality on recorded verdicts, saving and use in the job."""

import os

import pytest
from pyspark.ml import PipelineModel

from chatguard.operators.hate_model import TrainedScorer, labelled_texts, score_messages, train
from chatguard.plans.messages import MessageTables
from chatguard.plans.trained_model import train_hate_classifier


def test_model_tells_hateful_messages_apart(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    scored = train_hate_classifier(spark, data_dir)
    verdicts = MessageTables(spark, data_dir).table("model_verdicts").where("reply_status = 200").groupBy("id").agg({"is_hateful": "max"})
    rows = scored.join(verdicts, "id").where("score IS NOT NULL").toPandas()
    hateful = rows["max(is_hateful)"] == 1
    ranks, n = rows["score"].rank(), int(hateful.sum())
    assert (ranks[hateful].sum() - n * (n + 1) / 2) / (n * (len(rows) - n)) >= 0.8
    assert rows["is_hateful"][hateful].mean() >= 0.5 and rows["is_hateful"][~hateful].mean() <= 0.1


def test_saved_model_scores_alike_and_labels_batches(spark, scratch):
    # Texts made up for the test.
    corpus = spark.createDataFrame([(f"{'idiot' if i % 3 == 0 else 'bonjour'} numéro {i}", "1" if i % 3 == 0 else "0") for i in range(90)]
                                   + [("idiot", "1.0"), ("idiot", None), (None, "1")], "text string, is_hateful string")
    assert labelled_texts(corpus).count() == 90
    model = train(labelled_texts(corpus))
    model.write().save(f"{scratch}/model")
    texts = ["Idiot !", "Idiot !", "bonjour", "", None]
    messages = spark.createDataFrame([(str(i), t, "u", 0, 0.5) for i, t in enumerate(texts)], "id string, text string, user string, is_hateful int, score double")
    loaded = PipelineModel.load(f"{scratch}/model")
    found = [(r.score, r.is_hateful) for r in score_messages(messages, loaded).orderBy("id").collect()]
    assert found == [(r.score, r.is_hateful) for r in score_messages(messages, model).orderBy("id").collect()]
    assert found[0] == found[1] and found[4] == (None, None) and [label for _, label in found[:3]] == [1, 1, 0] and found[3][0] is not None
    labelled = {r.id: r.is_hateful for r in TrainedScorer(loaded).label(messages).collect()}
    assert labelled == {"0": 1, "1": 1, "2": 0, "3": found[3][1], "4": 0}
    with pytest.raises(ValueError, match="both labels"):
        train(labelled_texts(corpus).where("label = 1"))
