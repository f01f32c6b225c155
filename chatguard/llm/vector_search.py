"""Nearest vectors by inner product, with an inverted multi-index.

Each half of the vectors is quantised on its own, so ``centroids`` per half
give ``centroids`` squared cells.  A query ranks the centroids of each half by
distance (the inner product, negated) and walks centroid pairs from the
smallest sum of distances up, with a heap, until the cells seen hold enough
vectors.  These are compared with the query in full.

Cells are gathered into blocks of bounded size; a cell larger than a block is
spread over several.  Queries visit only blocks with a cell they have seen.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatguard.llm.common import sampled, stored

CENTROIDS = 64            # per half
TRAINING_VECTORS = 20_000   # the centroids are fitted on about as many, at most
VISITED_SHARE = 0.45      # of all vectors, seen by each query
LEAST_VISITED = 2_000     # vectors seen by each query, at least
BLOCK_VECTORS = 8_192
BLOCK_QUERIES = 1_024


@dataclass
class MultiIndex:
    """Centroids of both halves, and how many vectors each cell holds."""

    first: np.ndarray
    second: np.ndarray
    sizes: np.ndarray | None = None

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        middle = len(self.first[0])
        return _nearest(vectors[:, :middle], self.first) * len(self.second) + _nearest(vectors[:, middle:], self.second)

    def walk(self, query: np.ndarray, wanted: float) -> list[int]:
        """Cells from the smallest summed distance up, until they hold
        ``wanted`` vectors."""
        middle = len(self.first[0])
        one, two = -self.first @ query[:middle], -self.second @ query[middle:]
        order_one, order_two = np.argsort(one, kind="stable").tolist(), np.argsort(two, kind="stable").tolist()
        one, two = np.sort(one).tolist(), np.sort(two).tolist()
        heap, seen, held = [(one[0] + two[0], 0, 0)], [], 0
        while heap and held < wanted:
            _, i, j = heapq.heappop(heap)
            cell = order_one[i] * len(two) + order_two[j]
            if self.sizes[cell]:
                seen.append(cell)
                held += int(self.sizes[cell])
            if j + 1 < len(two):
                heapq.heappush(heap, (one[i] + two[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(one):
                heapq.heappush(heap, (one[i + 1] + two[0], i + 1, 0))
        return seen


def _nearest(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.argmax(points @ centroids.T - (centroids ** 2).sum(1) / 2, axis=1)


def _fit_centroids(points: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Plain k-means from a fixed seed."""
    points = np.unique(points, axis=0)
    random = np.random.Generator(np.random.PCG64(5))
    centroids = points[random.permutation(len(points))[:k]]
    for _ in range(rounds):
        nearest = _nearest(points, centroids)
        for i in range(len(centroids)):
            if (nearest == i).any():
                centroids[i] = points[nearest == i].mean(axis=0)
    return centroids


def usable_vectors(rows: DataFrame, key: str, vector: str) -> DataFrame:
    """``id`` and ``vector`` of the rows that take part: those with
    a key and a vector that is not null, not zero, free of null or non-finite
    components and as long as most of them.  Rows that share a key count as one,
    with the greatest of their vectors."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    rows = rows.where(F.col(key).isNotNull() & finite & F.exists(vector, lambda x: x != 0)).select(
        F.col(key).alias("id"), F.col(vector).alias("vector"))
    sizes = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    rows = rows.where(F.size("vector") == (sizes["n"] if sizes else 0))
    return stored(rows.groupBy("id").agg(F.max("vector").alias("vector")), "vectors")


def _array(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_list()).astype(np.float64) if len(column) else np.empty((0, 0))


def build_index(rows: DataFrame, centroids: int = CENTROIDS,
                training_vectors: int = TRAINING_VECTORS) -> tuple[MultiIndex, DataFrame] | None:
    """Fit the index and put every row in its cell; None without rows."""
    total = rows.count()
    if not total:
        return None
    sample = _array(sampled(rows, "id", training_vectors / total).select("vector").toPandas()["vector"])
    if not len(sample):
        sample = _array(rows.select("vector").limit(training_vectors).toPandas()["vector"])
    middle = max(1, sample.shape[1] // 2)
    index = MultiIndex(_fit_centroids(sample[:, :middle], centroids), _fit_centroids(sample[:, middle:], centroids))

    def assign(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(index.cells(_array(batch)) if len(batch) else [], dtype="int32")

    entries = rows.withColumn("cell", F.pandas_udf(assign, "int")("vector"))
    index.sizes = np.zeros(len(index.first) * len(index.second), np.int64)
    for row in entries.groupBy("cell").count().collect():
        index.sizes[row["cell"]] = row["count"]
    return index, entries


def search(queries: DataFrame, entries: DataFrame, index: MultiIndex, k: int = 20,
           visited_share: float = VISITED_SHARE) -> DataFrame:
    """The ``k`` nearest entries found for every query, apart from itself.

    ``queries`` and ``entries`` hold ``id`` and ``vector``.  Returns
    ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the inner
    product; equal scores go to the smaller ``vec_id``.
    """
    wanted = max(visited_share * index.sizes.sum(), LEAST_VISITED)
    # A cell occupies blocks first[cell] to first[cell] + spread[cell] - 1.
    spread = np.maximum(1, -(-index.sizes // BLOCK_VECTORS))
    begun = np.cumsum(np.where(spread > 1, BLOCK_VECTORS * spread, index.sizes)) - np.where(spread > 1, BLOCK_VECTORS * spread, index.sizes)
    first = begun // BLOCK_VECTORS
    parts = max(1, -(-queries.count() // BLOCK_QUERIES))

    def blocks_of_entries(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for cells, draws in batches:
            yield pd.Series(first[cells] + draws.to_numpy() % spread[cells], dtype="int32")

    def blocks_of_queries(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for vectors in batches:
            rows = []
            for vector in _array(vectors):
                seen = np.array(index.walk(vector, wanted), dtype=np.int64)
                blocks = np.unique(np.concatenate([first[seen] + i for i in range(spread[seen].max())]))
                flags = np.zeros(len(index.sizes), bool)
                flags[seen] = True
                rows.append((np.packbits(flags).tobytes(), blocks.astype(np.int32)))
            yield pd.DataFrame(rows, columns=["seen", "blocks"])

    draw = F.pmod(F.xxhash64("id"), F.lit(1 << 20)).cast("int")
    placed = (entries.withColumn("block", F.pandas_udf(blocks_of_entries, "int")("cell", draw))
              .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))))
    asked = (queries.withColumn("_b", F.pandas_udf(blocks_of_queries, "seen binary, blocks array<int>")("vector"))
             .select("id", "vector", F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int").alias("part"),
                     F.col("_b.seen").alias("seen"), F.explode("_b.blocks").alias("block")))

    def compare(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asked) and len(held):
            held = held.sort_values(["cell", "id"])
            cells, ids = held["cell"].to_numpy(), held["id"].to_numpy()
            vectors, questions = _array(held["vector"]), _array(asked["vector"])
            seen = np.unpackbits(np.stack([np.frombuffer(s, np.uint8) for s in asked["seen"]]), axis=1).astype(bool)
            scores = np.where(seen[:, cells], questions @ vectors.T, -np.inf)
            asked_ids = asked["id"].to_numpy()
            scores[asked_ids[:, None] == ids[None, :]] = -np.inf
            least = np.partition(scores, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(asked), -np.inf)
            for i, query in enumerate(asked_ids.tolist()):
                # Matrix products may differ in the last bit between equal
                # vectors, so the closest are measured again one by one.
                near = np.flatnonzero((scores[i] >= least[i] - 1e-9 * (1 + abs(least[i]))) & (scores[i] > -np.inf)
                                      if np.isfinite(least[i]) else scores[i] > -np.inf)
                exact = (vectors[near] * questions[i]).sum(axis=1)
                best = np.lexsort((ids[near], -exact))[:k]
                found += zip([query] * len(best), ids[near][best].tolist(), exact[best].tolist())
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"]).astype(
            {"query_id": "int64", "vec_id": "int64", "score": "float64"})

    pairs = (asked.groupBy("block", "part").cogroup(placed.groupBy("block", "part"))
             .applyInPandas(compare, "query_id bigint, vec_id bigint, score double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id"))
    return pairs.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
