"""Language and toxicity on held-out texts, and the whole pipeline."""

import numpy as np
import pytest

import corpus_pipeline
from chatguard.llm import language_id, toxicity

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint, toxicity string, lang_pred string"
LETTERS = {"xa": "aeioubdg", "xb": "aeioukpt", "xc": "абвгдежз"}
# Made-up insults that mark toxic documents.
INSULTS = ["grobnik", "splurgo", "vexnard", "dumzel"]


def made_up(n, seed=8):
    """Documents in three invented languages; every sixth is toxic."""
    random = np.random.default_rng(seed)
    words = {lang: ["".join(random.choice(list(letters), random.integers(2, 8))) for _ in range(400)] for lang, letters in LETTERS.items()}
    documents, labels = [], []
    for i in range(n):
        lang = list(LETTERS)[i % 3]
        text = random.choice(words[lang], random.integers(20, 120)).tolist()
        toxic = int(i % 6 == 0)
        if toxic:
            text[3:3] = random.choice(INSULTS, 3).tolist()
        documents.append((i, " ".join(text), lang, "s", 0, "own", "own"))
        labels.append((i, 1, toxic))
    return documents, labels


@pytest.fixture(scope="module")
def corpus(spark):
    documents, labels = made_up(900)
    return spark.createDataFrame(documents, COLUMNS), spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int")


def odd(spark):
    return spark.createDataFrame([(-1, None), (-2, ""), (-3, "12 _ !?"), (None, None), (-5, "gedoba " * 50_000), (-5, "gedoba " * 50_000)],
                                 "doc_id bigint, text string")


def test_languages_of_held_out_texts(spark, corpus):
    documents, _ = corpus
    model = language_id.fit_languages(documents.where("doc_id % 5 <> 0"))
    found = language_id.identify_languages(documents.where("doc_id % 5 = 0"), model).collect()
    assert np.mean([r.lang == r.lang_pred for r in found]) > 0.98
    rows = language_id.identify_languages(odd(spark), model).collect()
    assert sorted(r.lang_pred for r in rows) == ["und"] * 4 + ["xa"] * 2
    assert all(0 <= r.lang_score <= 1 for r in rows)
    assert {r.lang_pred for r in language_id.identify_languages(odd(spark), language_id.fit_languages(documents.where("false"))).collect()} == {"und"}


def test_toxicity_of_held_out_texts(spark, corpus):
    documents, labels = corpus
    model = toxicity.fit_toxicity(documents, labels.where("doc_id % 4 <> 2").unionByName(labels.where("doc_id = 1")))
    found = toxicity.score_toxicity(documents.where("doc_id % 4 = 2"), model).collect()
    assert np.mean([(r.toxicity >= toxicity.DECISION) == (r.doc_id % 6 == 0) for r in found]) > 0.97
    assert all(r.toxicity < toxicity.DECISION for r in toxicity.score_toxicity(odd(spark), model).collect())
    for missing in (labels.where("toxic = 0"), labels.where("toxic = 1"), labels.selectExpr("doc_id", "quality", "CAST(NULL AS INT) AS toxic")):
        nothing = toxicity.fit_toxicity(documents, missing)
        assert toxicity.score_toxicity(odd(spark), nothing).where("toxicity > 0").count() == 0


def test_toxic_phrases_of_ordinary_words(spark):
    random = np.random.default_rng(5)
    words = ["".join(random.choice(list("aeioubdg"), random.integers(3, 8))) for _ in range(300)]
    # Made up: the insults are these words in this order; each word alone is as common in all documents.
    insults = [" ".join(words[:3]), " ".join(words[3:5])]
    rows = []
    for i in range(900):
        text = random.choice(words, 60).tolist()
        if i % 6 < 2:
            text[random.integers(60)] = insults[i % 2]
        else:
            for word in insults[i % 2].split():
                text[random.integers(60)] = word
        rows.append((i, " ".join(text), int(i % 6 < 2)))
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    model = toxicity.fit_toxicity(documents.select("doc_id", "text"), documents.where("doc_id % 5 <> 0").select("doc_id", "toxic"))
    found = toxicity.score_toxicity(documents.where("doc_id % 5 = 0"), model).collect()
    assert np.mean([r.toxicity >= toxicity.DECISION for r in found if r.toxic]) > 0.9
    assert np.mean([r.toxicity >= toxicity.DECISION for r in found if not r.toxic]) < 0.1


def test_pipeline_stages(spark, corpus, scratch):
    documents, labels = corpus
    added = spark.createDataFrame([(2_000, None), (2_001, "12 !"), (None, None)], "doc_id bigint, text string")
    copies = documents.where("doc_id IN (1, 2)").selectExpr(
        "doc_id + 1000 AS doc_id", "text || ' end' AS text", "CAST(NULL AS STRING) AS lang", "source", "n_chars", "toxicity", "lang_pred")
    docs = documents.unionByName(copies).unionByName(added, allowMissingColumns=True)
    docs.write.parquet(f"{scratch}/documents.parquet")
    labels.write.parquet(f"{scratch}/labels.parquet")
    kept = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, scratch)
        assert result.columns == docs.columns
        docs = spark.createDataFrame(result.collect(), docs.schema)
        kept.append({r.doc_id for r in docs.collect()})
    assert {1, 2, 1_001, 1_002} <= kept[0] and not {2_000, 2_001, None} & kept[0]
    assert len(kept[0] & set(range(900))) > 890
    assert len(kept[1] & set(range(0, 900, 6))) < 5 and len(kept[1]) > 740
    assert kept[1] - kept[2] == {1_001, 1_002}
    assert docs.where("toxicity <> 'own' OR lang_pred <> 'own'").count() == 0
    packed = corpus_pipeline.run(spark, scratch)
    assert {r.doc_id for r in packed.collect()} == kept[2]


def test_pipeline_without_documents(spark, corpus, scratch):
    documents, labels = corpus
    documents.where("false").write.parquet(f"{scratch}/documents.parquet")
    labels.write.parquet(f"{scratch}/labels.parquet")
    assert corpus_pipeline.run(spark, scratch).collect() == []
