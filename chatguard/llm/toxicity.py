"""Toxicity by compression distance.

Two zstandard dictionaries are made from labelled documents: one of text
typical of toxic documents, one of ordinary text.  A document is read in
windows of one to three words.  A window that the toxic dictionary compresses to fewer
bytes than the ordinary one speaks for toxicity; the number of bytes saved
beyond a threshold, added over the document, is its evidence.  Threshold and
probabilities are calibrated on the labelled documents.

Text counts as typical of toxic documents when its words follow many different
words there and hardly any elsewhere.  Counting the different preceding words
rather than the documents keeps a passage that was copied a thousand times
from looking typical.  The same holds for phrases, whose words may all be
ordinary ones.  zstandard does not shrink inputs of a few bytes, so each
window stands between marks that both dictionaries contain.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatguard.llm.common import limit_batches, sampled

MAX_DOCUMENTS = 8_000     # labelled documents per class that training reads, at most about
ORDINARY_WORDS = 2_000    # size of the dictionary of ordinary text, most common words first
RARER_ELSEWHERE = 8       # how much rarer a toxic word must be in ordinary text
DECISION = 0.3            # scores from here on count as toxic
THRESHOLDS = range(2, 9)  # bytes saved by a window, tried in calibration
REMEMBERED_WORDS = 400_000

WORD = re.compile(r"[^\W\d_]+")
OPENING, CLOSING = b"\x01\x02\x03\x04", b"\x05\x06\x07\x08"


@dataclass
class ToxicityModel:
    """Dictionary contents, the window threshold, and the probability for
    evidence of 0, 1, 2-3, 4-7 and so on."""

    toxic: bytes
    ordinary: bytes
    threshold: int = 4
    probabilities: list[float] = field(default_factory=lambda: [0.0])

    def probability(self, evidence: int) -> float:
        return self.probabilities[min(int(evidence).bit_length(), len(self.probabilities) - 1)]


def _window(words: str) -> bytes:
    return OPENING + words.encode("utf-8", "replace") + CLOSING


def _dictionary(passages: list[str]) -> bytes:
    # The most telling passages go last, where zstandard reaches them most cheaply.
    return b"".join(_window(p) for p in reversed(passages))


def _neighbours(dictionary: bytes) -> set[tuple[str, str]]:
    """Words that stand side by side in a passage of a dictionary."""
    found = set()
    for window in dictionary.split(CLOSING):
        words = window.removeprefix(OPENING).decode("utf-8").split(" ")
        found.update(zip(words, words[1:]))
    return found


class WindowComparison:
    """Bytes that the toxic dictionary saves on a window."""

    def __init__(self, model: ToxicityModel):
        settings = zstandard.ZstdCompressionParameters.from_level(
            19, window_log=16, hash_log=12, chain_log=12, write_content_size=0, write_checksum=0,
            write_dict_id=0, format=zstandard.FORMAT_ZSTD1_MAGICLESS)
        self.toxic, self.ordinary = (
            zstandard.ZstdCompressor(compression_params=settings, dict_data=zstandard.ZstdCompressionDict(
                content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)) if len(content) >= 8 else None
            for content in (model.toxic, model.ordinary))
        self.neighbours = _neighbours(model.toxic)
        self.remembered: dict[str, int] = {}

    def windows(self, text: str) -> Counter[str]:
        """Every word, and two and three words in a row where the toxic
        dictionary has each two of them side by side.  For others it has no more
        than for their single words."""
        words = WORD.findall(text.lower())
        found = Counter(words)
        if self.neighbours:
            known = [pair in self.neighbours for pair in zip(words, words[1:])] + [False]
            for i, here in enumerate(known):
                if here:
                    found[" ".join(words[i:i + 2])] += 1
                    if known[i + 1]:
                        found[" ".join(words[i:i + 3])] += 1
        return found

    def saved(self, words: str) -> int:
        found = self.remembered.get(words)
        if found is None:
            if len(self.remembered) >= REMEMBERED_WORDS:
                self.remembered.clear()
            window = _window(words)
            found = len(self.ordinary.compress(window)) - len(self.toxic.compress(window))
            self.remembered[words] = found
        return found

    def evidence(self, text: str | None, thresholds) -> list[int]:
        """Bytes saved from each threshold on, over all windows of a text."""
        if not text or not self.toxic or not self.ordinary:
            return [0 for _ in thresholds]
        gains = Counter()
        for words, n in self.windows(text).items():
            gain = self.saved(words)
            if gain > 0:
                gains[gain] += n
        return [sum(n * (g - t + 1) for g, n in gains.items() if g >= t) for t in thresholds]


def _likelihood_ratio(a: int, b: int, total_a: int, total_b: int) -> float:
    """G statistic of a word seen ``a`` and ``b`` times in the two classes."""
    total, seen = total_a + total_b, a + b
    cells = [(a, seen * total_a / total), (b, seen * total_b / total),
             (total_a - a, total_a - seen * total_a / total), (total_b - b, total_b - seen * total_b / total)]
    return 2 * sum(o * math.log(o / e) for o, e in cells if o > 0 and e > 0)


def _contexts(documents: DataFrame, text: str) -> DataFrame:
    """Per word: how many different words precede it in each class."""
    words = F.regexp_extract_all(F.lower(text), F.lit(r"(\p{L}+)"))
    pairs = documents.select("toxic", words.alias("w")).select(
        "toxic", F.explode(F.arrays_zip(F.concat(F.array(F.lit("")), F.col("w")).alias("before"),
                                        F.col("w").alias("word"))).alias("p"))
    distinct = pairs.where(F.col("p.word").isNotNull()).select(
        "toxic", F.col("p.word").alias("word"), F.xxhash64("p.before").alias("before")).distinct()
    return distinct.groupBy("word").agg(F.count_if(F.col("toxic") == 1).alias("a"),
                                        F.count_if(F.col("toxic") == 0).alias("b"))


def _telling(rows: list, total_a: int, total_b: int, tried: int) -> list[str]:
    """Passages that stand out further than the luckiest of all that were
    ``tried`` would by chance, the most telling first."""
    found = sorted(((_likelihood_ratio(r["a"], r["b"], total_a, total_b), r["word"]) for r in rows), reverse=True)
    return [word for g, word in found if g > 2 * math.log(max(2, tried))]


def _toxic_phrases(documents: DataFrame, text: str, words: list[str], total_a: int, total_b: int) -> list[str]:
    """Phrases of two and three words typical of toxic documents, without those
    that hold one of ``words``, which speak for themselves."""
    w = F.col("w")
    places = documents.select("toxic", F.regexp_extract_all(F.lower(text), F.lit(r"(\p{L}+)")).alias("w")).select(
        "toxic", F.explode(F.arrays_zip(
            F.concat(F.array(F.lit("")), w).alias("before"), w.alias("one"), F.slice(w, 2, F.greatest(F.size(w), F.lit(0))).alias("two"),
            F.slice(w, 3, F.greatest(F.size(w), F.lit(0))).alias("three"))).alias("p")).where("p.two IS NOT NULL")
    pair = F.concat_ws(" ", "p.one", "p.two")
    phrases = places.select("toxic", F.xxhash64("p.before").alias("before"), F.explode(F.array(
        pair, F.when(F.col("p.three").isNotNull(), F.concat_ws(" ", pair, "p.three")))).alias("word")).where("word IS NOT NULL")
    often = (phrases.where("toxic = 1").groupBy("word").agg(F.count_distinct("before").alias("a")).where("a >= 3"))
    if words:
        often = often.where(~F.arrays_overlap(F.split("word", " "), F.array(*map(F.lit, words))))
    counted = (phrases.join(F.broadcast(often.select("word")), "word", "left_semi").distinct().groupBy("word")
               .agg(F.count_if(F.col("toxic") == 1).alias("a"), F.count_if(F.col("toxic") == 0).alias("b")))
    rare = F.col("a") / total_a > RARER_ELSEWHERE * (F.col("b") + 0.5) / total_b
    suspects = counted.where(rare).collect()
    # There are no more different phrases of either length than places where one begins.
    return _telling(suspects, total_a, total_b, 2 * (total_a + total_b))


def fit_toxicity(documents: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id",
                 label: str = "toxic", max_documents: int = MAX_DOCUMENTS) -> ToxicityModel:
    """Make the dictionaries and calibrate them on labelled documents.

    ``labels`` holds ``key`` and a 0/1 ``label``; a key labelled both ways
    counts as toxic.  At most about ``max_documents`` per class are read,
    chosen by a hash of the key, so the labels joined to the documents have a
    bounded size.  Without toxic examples nothing is ever scored toxic.
    """
    limit_batches(documents.sparkSession)
    marked = (labels.where(F.col(key).isNotNull() & F.col(label).isin(0, 1))
              .groupBy(key).agg(F.max(label).cast("int").alias("toxic")))
    sizes = {r["toxic"]: r["n"] for r in marked.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    shares = {c: min(1.0, max_documents / n) for c, n in sizes.items()}
    if not sizes.get(1) or not sizes.get(0):
        return ToxicityModel(b"", b"")
    chosen = None
    for c, share in shares.items():
        part = sampled(marked.where(F.col("toxic") == c), key, share)
        chosen = part if chosen is None else chosen.unionByName(part)
    examples = documents.select(key, text).join(F.broadcast(chosen), key)

    contexts = _contexts(examples, text).checkpoint()
    totals = contexts.agg(F.sum("a").alias("a"), F.sum("b").alias("b")).first()
    if not totals["a"] or not totals["b"]:
        return ToxicityModel(b"", b"")
    rare = F.col("a") / totals["a"] > RARER_ELSEWHERE * (F.col("b") + 0.5) / totals["b"]
    suspects = contexts.where((F.col("a") >= 3) & rare).collect()
    toxic = _telling(suspects, totals["a"], totals["b"], contexts.count())
    phrases = _toxic_phrases(examples, text, toxic, totals["a"], totals["b"])
    common = contexts.orderBy(F.col("b").desc(), "word").limit(ORDINARY_WORDS + len(toxic)).collect()
    listed = set(toxic)
    ordinary = [r["word"] for r in common if r["word"] not in listed][:ORDINARY_WORDS]
    return _calibrated(ToxicityModel(_dictionary(toxic + phrases), _dictionary(ordinary)), examples, text, shares)


def _calibrated(model: ToxicityModel, examples: DataFrame, text: str, shares: dict[int, float]) -> ToxicityModel:
    """Pick the window threshold that separates the examples best, then the
    share of toxic documents per level of evidence, never falling."""
    def measure(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        comparison = WindowComparison(model)
        for texts in batches:
            yield pd.Series([comparison.evidence(t, THRESHOLDS) for t in texts])

    evidence = F.pandas_udf(measure, "array<bigint>")
    rows = examples.select("toxic", evidence(F.col(text)).alias("e")).toPandas()
    if rows.empty:
        return model
    found, toxic = np.array(rows["e"].tolist()), rows["toxic"].to_numpy() == 1
    separation = [(found[toxic, i] > 0).mean() - (found[~toxic, i] > 0).mean() for i in range(found.shape[1])]
    best = int(np.argmax(separation))
    weight = np.where(toxic, 1 / shares[1], 1 / shares[0])
    level = np.array([int(e).bit_length() for e in found[:, best]])
    base = weight[toxic].sum() / weight.sum()
    rates: list[list[float]] = []   # [weighted toxic, weight, levels], merged while they fall
    for i in range(level.max() + 1):
        here = level == i
        rates.append([weight[here & toxic].sum() + base, weight[here].sum() + 1, 1])
        while len(rates) > 1 and rates[-2][0] / rates[-2][1] >= rates[-1][0] / rates[-1][1]:
            last = rates.pop()
            rates[-1] = [x + y for x, y in zip(rates[-1], last)]
    probabilities = [float(k / n) for k, n, levels in rates for _ in range(levels)]
    return ToxicityModel(model.toxic, model.ordinary, THRESHOLDS[best], probabilities)


def score_toxicity(documents: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add ``toxicity`` from 0 to 1.  Null and empty texts have no evidence
    and get the lowest score."""
    limit_batches(documents.sparkSession)

    def measure(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        comparison = WindowComparison(model)
        for texts in batches:
            yield pd.Series([model.probability(comparison.evidence(t, [model.threshold])[0]) for t in texts],
                            dtype="float64")

    return documents.withColumn("toxicity", F.pandas_udf(
        measure, "double")(F.col(text)))
