"""Periodic runs of words: stretches in which a text repeats itself back to back.

A run with period q is a stretch whose words equal those q places earlier.
Seen as a table of word against lag, it is a diagonal of matches.  Each stretch
of words looks up its earlier occurrences, each of which carries the match
length of its lag on; a diagonal that ends long enough is a run.

Single frequent words have so many earlier occurrences that this would take
time quadratic in the text.  A diagonal is therefore followed in blocks: one
of lag q is at least q words long, so it covers an aligned block of about q/2
words, and only occurrences of whole blocks within reach start or continue
a diagonal.  Each block size serves the lags that suit it, so even a text of
one repeated word takes time in proportion to its length times its logarithm.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatguard.llm.common import limit_batches

SHORTEST_RUN = 12     # words
FIRST_BLOCK = 3       # words; a run of 12 words has at least 6 matches, which cover such a block

RUNS = "array<struct<start bigint, length bigint, period bigint>>"


def _mixed(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """One 64-bit hash for each pair of hashes."""
    h = left * np.uint64(0x9E3779B97F4A7C15) + (right ^ np.uint64(0xD1B54A32D192ED03))
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


def _joined(left: np.ndarray, right: np.ndarray, step: int) -> np.ndarray:
    """Hashes of stretches that go on with another one ``step`` words later.
    A stretch that reaches over the end equals no other."""
    whole = max(len(left) - step, 0)
    return np.concatenate([_mixed(left[:whole], right[step:]),
                           _mixed(np.arange(len(left) - whole, dtype=np.uint64), np.full(len(left) - whole, step, np.uint64))])


def _repeated(hashes: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Those ``places`` whose hash occurs more than once, sorted by hash and
    place, and the number of their group of equal hashes."""
    order = np.argsort(hashes[places], kind="stable")
    places = places[order]
    values = hashes[places]
    same = np.zeros(len(values) + 1, bool)
    same[1:-1] = values[1:] == values[:-1]
    repeated = same[:-1] | same[1:]
    return places[repeated], np.cumsum(~same[:-1])[repeated]


def _earlier_occurrences(places: np.ndarray, groups: np.ndarray, block: int, nearest: int,
                         farthest: int) -> tuple[np.ndarray, np.ndarray]:
    """Aligned blocks and the lags, from ``nearest`` to ``farthest``, at which
    they occurred before, sorted by lag and place."""
    width = int(places.max()) + farthest + 2
    keys = groups * width + places + farthest
    aligned = np.flatnonzero(places % block == 0)
    first = np.searchsorted(keys, keys[aligned] - farthest)
    found = np.searchsorted(keys, keys[aligned] - nearest, side="right") - first
    at = np.repeat(places[aligned], found)
    rank = np.arange(len(at)) - np.repeat(np.cumsum(found) - found, found) + np.repeat(first, found)
    lag = at - places[rank]
    order = np.lexsort((at, lag))
    return at[order], lag[order]


def periodic_runs(hashes: np.ndarray, shortest: int = SHORTEST_RUN) -> np.ndarray:
    """All runs among words given by their hashes: rows of start, length and
    smallest period, sorted by start and period.

    A run holds its period at least twice, has ``shortest`` words or more and
    cannot be extended on either side.
    """
    if shortest < 4 * FIRST_BLOCK - 2:
        raise ValueError(f"runs of fewer than {4 * FIRST_BLOCK - 2} words cannot be found")
    sizes = {1: hashes, 2: _joined(hashes, hashes, 1)}
    sizes[FIRST_BLOCK] = _joined(sizes[2], hashes, 2)
    block, places, runs = FIRST_BLOCK, np.arange(len(hashes)), [np.empty((0, 3), np.int64)]
    while True:
        places, groups = _repeated(sizes[block], np.sort(places))
        if not len(places):
            break
        at, lag = _earlier_occurrences(places, groups, block, 1 if block == FIRST_BLOCK else 2 * block - 1, 4 * block - 2)
        # Blocks that follow each other on a diagonal carry its match length on.
        begins = np.concatenate([[True], (lag[1:] != lag[:-1]) | (at[1:] != at[:-1] + block)])[:len(at)]
        start, lag = at[begins], lag[begins]
        end = at[np.concatenate([begins[1:], [True]])[:len(at)]] + block
        least = np.maximum(lag, shortest - lag)
        hopeful = end - start + 2 * (block - 1) >= least
        start, end, lag, least = start[hopeful], end[hopeful], lag[hopeful], least[hopeful]
        # What is left on either side is shorter than a block.
        for size in sorted((s for s in sizes if s < block), reverse=True):
            h = sizes[size]
            back = start - size
            start = np.where((back >= lag) & (h[back] == h[np.maximum(back - lag, 0)]), back, start)
            on = np.minimum(end, len(h) - 1)
            end = np.where((end + size <= len(h)) & (h[on] == h[on - lag]), end + size, end)
        long = end - start >= least
        runs.append(np.stack([start - lag, end - start + lag, lag], axis=1)[long])
        sizes[2 * block] = _joined(sizes[block], sizes[block], block)
        block *= 2
    found = np.concatenate(runs)
    # A run also shows at multiples of its period; the smallest one counts.
    found = found[np.lexsort((found[:, 2], found[:, 1], found[:, 0]))]
    found = found[np.concatenate([[True], (found[1:, :2] != found[:-1, :2]).any(axis=1)])[:len(found)]]
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def _described(texts: pd.Series, shortest: int) -> pd.DataFrame:
    """Runs and collapsed text of each text.  All texts are searched at once:
    their number goes into the hashes, so none matches another."""
    words = [text.encode().split() if text else [] for text in texts]
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    starts = np.cumsum(sizes) - sizes
    hashes = np.fromiter((hash(word) for text in words for word in text), np.int64, int(sizes.sum())).view(np.uint64)
    found = periodic_runs(_mixed(hashes, np.repeat(np.arange(len(words), dtype=np.uint64), sizes)), shortest)
    owner = np.searchsorted(starts + sizes, found[:, 0], side="right")
    runs: list[list] = [[] for _ in words]
    for text, start, length, period in zip(owner.tolist(), *(found - np.stack(
            [starts[owner], np.zeros_like(owner), np.zeros_like(owner)], axis=1)).T.tolist()):
        runs[text].append({"start": start, "length": length, "period": period})
    for text, inside in enumerate(runs):
        if inside:
            change = np.zeros(len(words[text]) + 1, np.int64)
            for run in inside:
                change[run["start"] + run["period"]] += 1
                change[run["start"] + run["length"]] -= 1
            words[text] = [words[text][i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]
    return pd.DataFrame({"n_words": sizes, "runs": runs, "collapsed": [b" ".join(w).decode() for w in words]})


def find_runs(documents: DataFrame, text: str = "text", shortest: int = SHORTEST_RUN) -> DataFrame:
    """Add ``repetition`` to documents: a struct of ``n_words``, ``runs``
    (``start``, ``length`` and ``period`` in words, sorted by start and period)
    and ``collapsed``, the words that repeat nothing, joined by blanks.

    Words are separated by ASCII white space.  A word is dropped from the
    collapsed text if some run holds it behind its first period.  Null texts
    count as empty and have no runs.  Rows are handled one by one, so repeated
    and null keys need no care; a column named ``repetition`` is replaced.
    """
    limit_batches(documents.sparkSession)

    def describe(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield _described(texts, shortest)

    described = F.pandas_udf(describe, f"struct<n_words bigint, runs {RUNS}, collapsed string>")
    return documents.withColumn("repetition", described(F.col(text)))
