"""Language identification, word first, with back-off to character n-grams.

Training counts words per language over labelled documents.  A document is
scored word by word: a known word adds its log frequency in each language; an
unseen word is judged by its longest character n-grams that training has
seen, five characters down to one.

The model holds every word of a bounded sample of documents, so it is
collected, turned into scores once and shipped to the tasks; documents are
scored where they lie.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatguard.llm.common import limit_batches, sampled

UNDETERMINED = "und"
MAX_DOCUMENTS = 5_000    # labelled documents the model is fitted on, at most about
LONGEST_GRAM = 5
REMEMBERED_WORDS = 400_000   # scored words a task keeps at hand

WORD = regex.compile(r"\p{L}+")


@dataclass
class LanguageModel:
    """Word counts per language: ``counts[language][word]``."""

    counts: dict[str, dict[str, int]]


def fit_languages(documents: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id",
                  max_documents: int = MAX_DOCUMENTS) -> LanguageModel:
    """Fit on documents whose ``lang`` is not null.

    At most about ``max_documents`` of them are used, chosen by a hash of
    ``key``.  An empty training set gives a model that knows no language.
    """
    labelled = documents.select(key, text, lang).where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    share = max_documents / max(1, labelled.select(lang).count())
    words = sampled(labelled, key, share).select(
        F.col(lang).alias("lang"), F.explode(F.regexp_extract_all(F.lower(text), F.lit(r"(\p{L}+)"))).alias("word"))
    found: dict[str, dict[str, int]] = defaultdict(dict)
    for row in words.groupBy("lang", "word").agg(F.count(F.lit(1)).alias("n")).toLocalIterator():
        found[row["lang"]][row["word"]] = row["n"]
    return LanguageModel({name: found[name] for name in sorted(found)})


class WordScorer:
    """Log likelihoods of words, one column per language.

    ``rows`` says where in ``scores`` a word is.  Words of the model are always
    there; unseen ones are added when they turn up, and forgotten when there
    are too many.
    """

    def __init__(self, model: LanguageModel):
        self.languages = list(model.counts)
        words = sorted(set().union(*model.counts.values()))
        self.known = {word: i for i, word in enumerate(words)}
        self.rows = self.known.copy()
        self.scores = self._log_shares(np.array(
            [[counts.get(word, 0) for counts in model.counts.values()] for word in words], dtype=float))
        # Row 0 is for words of which training has not even seen a letter.
        self.grams: dict[str, int] = {}
        tables = [np.zeros((1, len(self.languages)))]
        for n in range(1, LONGEST_GRAM + 1):
            counts = [Counter(gram for word in counts for gram in self._pieces(word, n)) for counts in model.counts.values()]
            grams = sorted(set().union(*counts))
            self.grams |= {gram: i for i, gram in enumerate(grams, len(self.grams) + 1)}
            tables.append(self._log_shares(np.array([[c[gram] for c in counts] for gram in grams], dtype=float)))
        self.gram_scores = np.concatenate(tables)

    @staticmethod
    def _log_shares(counts: np.ndarray) -> np.ndarray:
        return np.log((counts + 0.1) / (counts.sum(axis=0) + 0.1 * len(counts)))

    @staticmethod
    def _pieces(word: str, n: int) -> list[str]:
        framed = f"<{word}>" if n > 1 else word
        return [framed[i:i + n] for i in range(len(framed) - n + 1)]

    def _longest_seen(self, word: str) -> list[int]:
        """Rows of the word's longest n-grams that training has seen."""
        for n in range(LONGEST_GRAM, 0, -1):
            if seen := [self.grams[gram] for gram in self._pieces(word, n) if gram in self.grams]:
                return seen
        return [0]

    def _add(self, words: list[str]) -> None:
        """Score unseen words by the mean of their n-grams."""
        grams = [self._longest_seen(word) for word in words]
        sizes = np.array([len(g) for g in grams])
        sums = np.add.reduceat(self.gram_scores[list(chain.from_iterable(grams))], np.cumsum(sizes) - sizes)
        first = len(self.rows)
        if first + len(words) > len(self.scores):
            self.scores = np.concatenate([self.scores, np.zeros((first + len(words), len(self.languages)))])
        self.scores[first:first + len(words)] = sums / sizes[:, None]
        self.rows.update(zip(words, range(first, first + len(words))))

    def score(self, words: list[str]) -> np.ndarray:
        """Log likelihood of all ``words`` together, per language."""
        rows = list(map(self.rows.get, words))
        if None in rows:
            if len(self.rows) > len(self.known) + REMEMBERED_WORDS:
                self.rows = self.known.copy()
            self._add(list({word for word in words if word not in self.rows}))
            rows = list(map(self.rows.__getitem__, words))
        return self.scores[rows].sum(axis=0)


def identify_languages(documents: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``lang_score`` (the probability of that language
    among those learned, all equally likely beforehand).

    Null texts and texts without a letter get ``und`` and 0, and so does
    every text when the model knows no language.  Equal likelihoods go to the
    alphabetically first language.
    """
    if not model.counts:
        return documents.withColumns({"lang_pred": F.lit(UNDETERMINED), "lang_score": F.lit(0.0)})

    limit_batches(documents.sparkSession)
    scorer = WordScorer(model)

    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            found = []
            for value in texts:
                words = WORD.findall(value.lower()) if value else []
                if not words:
                    found.append((UNDETERMINED, 0.0))
                    continue
                total = scorer.score(words)
                best = int(np.argmax(total))
                found.append((scorer.languages[best], float(1 / np.exp(np.maximum(total - total[best], -700)).sum())))
            yield pd.DataFrame(found, columns=["lang", "score"])

    scored = F.pandas_udf(predict, "lang string, score double")
    return (documents.withColumn("_language", scored(F.col(text)))
            .withColumns({"lang_pred": F.col("_language.lang"), "lang_score": F.col("_language.score")})
            .drop("_language"))
