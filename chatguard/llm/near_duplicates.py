"""Near-duplicate documents by one-permutation MinHash.

1. A text becomes its set of word shingles.  One hash splits the set into bins
   and keeps the smallest value of each; empty bins borrow from a random
   filled bin (optimal densification).  Eight neighbouring bins form a band.
   Texts with equal sets are one candidate from here on.
2. Sets that agree on a band share a bucket.  Every bucket names one hub, the
   member that shares most buckets overall, and candidate pairs run from the
   hub to the others: their number grows with the group, not its square.
3. Candidates are confirmed on the full shingle sets.  Members that their hub
   does not link are compared, also on full sets, with the rest of its group
   in blocks, so a document that is only close to another copy is found too.
4. Linked documents form components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatguard.llm.common import limit_batches, stored
from chatguard.llm.components import connected_components

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
BANDS, BAND_BINS = 28, 8        # two sets at 85 % similarity miss each other once in 7,000 times
BINS = BANDS * BAND_BINS
BLOCK_MEMBERS = 2_000           # members of a group compared in one task, on either side
BROADCAST_ROWS = 2_000_000      # document ids (8 bytes each) that are sent to all tasks at most

# Odd multipliers that mix the words of a shingle, and the order in which each
# empty bin asks all others, as the place of every bin in it, from fixed seeds.
_MIX = np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_DONOR_PLACES = np.random.Generator(np.random.PCG64(11)).permuted(np.tile(np.arange(BINS, dtype=np.uint8), (BINS, 1)), axis=1)
_BIN_STARTS = (np.arange(BINS, dtype=object) * ((1 << 64) // BINS)).astype(np.uint64)


def _scrambled(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(33))) * _MIX[62]
    return (h ^ (h >> np.uint64(29))) * _MIX[63]


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the ``words``-word shingles.

    A-Z are lower-cased and words are runs without ASCII white space.  A text
    with fewer words is one shingle; without words the set is empty.
    """
    found = (text or "").encode("utf-8", "replace").lower().split()
    if not found:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    size = min(words, len(found))
    mixed = np.full(len(found) - size + 1, size, np.uint64)
    for i in range(size):
        mixed = (mixed + hashes[i:i + len(mixed)]) * _MIX[i % 62]
    return np.unique(_scrambled(mixed))


def signature(shingles: np.ndarray) -> bytes:
    """One byte per bin: the low byte of the bin's smallest hash."""
    at = np.searchsorted(shingles, _BIN_STARTS)
    first = np.append(shingles, np.uint64(0))[at]
    filled = np.append(at[1:], len(shingles)) > at
    source = np.arange(BINS)
    empty, donors = np.flatnonzero(~filled), np.flatnonzero(filled)
    if len(empty):
        source[empty] = donors[_DONOR_PLACES[empty[:, None], donors].argmin(axis=1)]
    return _scrambled(first[source]).astype(np.uint8).tobytes()


def _signatures(documents: DataFrame, words: int) -> DataFrame:
    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingle_set(t, words) for t in batch["text"]]
            yield pd.DataFrame({
                "id": batch["id"], "n_shingles": [len(s) for s in sets],
                "digest": [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets],
                "signature": [signature(s) if len(s) else None for s in sets]})

    return documents.mapInPandas(sign, "id bigint, n_shingles bigint, digest binary, signature binary")


def _sets_of(documents: DataFrame, ids: DataFrame, words: int) -> DataFrame:
    """Shingle sets of the documents in ``ids``.  A short list of ids is sent
    to the tasks, so that texts stay where they are; a long one is joined."""
    if ids.count() <= BROADCAST_ROWS:
        ids = F.broadcast(ids)

    def shingles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"],
                                "shingles": [shingle_set(t, words).view(np.int64) for t in batch["text"]]})

    return documents.join(ids, "id", "left_semi").mapInPandas(shingles, "id bigint, shingles array<bigint>")


def _candidates(signed: DataFrame) -> DataFrame:
    """Distinct pairs of ``hub`` and ``member`` that share a bucket."""
    sets = signed.where("n_shingles > 0 AND id IS NOT NULL").groupBy("digest").agg(
        F.min("id").alias("id"), F.first("signature").alias("signature"))
    bands = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda i: F.xxhash64(
        i, F.substring(F.col("signature"), i * BAND_BINS + 1, F.lit(BAND_BINS))))
    entries = sets.select("id", F.explode(bands).alias("bucket"))
    sizes = entries.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    shared = stored(entries.join(sizes, "bucket"), "shared-buckets")
    popular = shared.groupBy("id").agg(F.sum("size").alias("popularity"))
    hubs = (shared.join(popular, "id").groupBy("bucket")
            .agg(F.max_by("id", F.struct("popularity", -F.col("id"))).alias("hub")))
    return (shared.join(hubs, "bucket").where("id <> hub")
            .select("hub", F.col("id").alias("member")).distinct())


def _links_within_groups(groups: DataFrame, percent: int) -> DataFrame:
    """Links of members that their hub does not link to others of its group.

    Both sides are dealt into blocks, so no task sees a whole large group.  All
    members linked to the hub belong together already; of those, one link per
    block is enough.  Of the others, a link is left out when earlier links of
    the task connect its ends, so links grow with the group, not with its square.
    """
    sizes = (groups.groupBy("hub").agg(F.count(F.lit(1)).alias("all"), F.count_if(~F.col("linked")).alias("open"))
             .where("open > 0 AND all > 1")
             .select("hub", F.ceil(F.col("all") / BLOCK_MEMBERS).cast("int").alias("blocks"),
                     F.ceil(F.col("open") / BLOCK_MEMBERS).cast("int").alias("open_blocks")))
    members = groups.join(sizes, "hub")
    own = lambda blocks: F.pmod(F.xxhash64("member"), F.col(blocks)).cast("int")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.col(blocks) - 1))
    rows = members.withColumn("x", own("blocks")).select("hub", "member", "linked", "shingles", "x", every("open_blocks").alias("y"))
    queries = (members.where(~F.col("linked")).withColumn("y", own("open_blocks"))
               .select(F.col("hub").alias("hub_"), F.col("member").alias("one"), F.col("shingles").alias("own"),
                       every("blocks").alias("x_"), F.col("y").alias("y_")))

    def compare(asked: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asked) and len(others):
            sizes = others["shingles"].map(len).to_numpy()
            vocabulary, codes = np.unique(np.concatenate(others["shingles"].to_list()), return_inverse=True)
            starts = np.append(0, np.cumsum(sizes)[:-1])
            ids, linked = others["member"].to_numpy(), others["linked"].to_numpy(dtype=bool)
            present = np.zeros(len(vocabulary), np.int64)
            cluster = np.arange(len(ids))       # of members that links of this task connect
            for one, shingles in zip(asked["one"], asked["own"]):
                at = np.searchsorted(vocabulary, shingles)
                at = at[(at < len(vocabulary)) & (vocabulary[np.minimum(at, len(vocabulary) - 1)] == shingles)]
                present[at] = 1
                common = np.add.reduceat(present[codes], starts)
                present[at] = 0
                near = (100 * common >= percent * (len(shingles) + sizes - common)) & (ids != one)
                own = cluster[ids == one]
                apart = near & ~linked & (ids < one) & ~np.isin(cluster, own)
                joined, first = np.unique(cluster[apart], return_index=True)
                partners = ids[apart][first].tolist() + ids[near & linked][:1].tolist()
                found += [(one, partner) for partner in partners]
                if len(joined):
                    cluster[np.isin(cluster, np.append(joined, own))] = joined[0]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return (queries.groupBy("hub_", "x_", "y_").cogroup(rows.groupBy("hub", "x", "y"))
            .applyInPandas(compare, "a bigint, b bigint"))


def find_near_duplicates(documents: DataFrame, text: str = "text", key: str = "doc_id",
                         shingle_words: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """One row per document: ``key``, ``n_shingles``, ``component_id`` and
    ``kept``.

    Documents are linked when their shingle sets have at least ``percent``
    per cent in common (intersection over union); the bands are made for 80 and
    more, below that links are missed.  ``component_id`` is the
    smallest key that links reach, and the document with that key is kept.
    Null and blank texts have no shingles and are linked with nothing.  Rows
    that share a key are one document of the graph, linked by each of their
    texts.  A row without key has no component and is kept.
    """
    limit_batches(documents.sparkSession)
    rows = documents.select(F.col(key).cast("bigint").alias("id"), F.col(text).alias("text"))
    signed = stored(_signatures(rows, shingle_words), "signatures")
    pairs = stored(_candidates(signed), "candidates")
    involved = pairs.select(F.col("hub").alias("id")).unionByName(pairs.select(F.col("member").alias("id"))).distinct()
    sets = stored(_sets_of(rows, involved, shingle_words), "shingle-sets")

    hub_sets = sets.select(F.col("id").alias("hub"), F.col("shingles").alias("hub_shingles"))
    common = F.size(F.array_intersect("shingles", "hub_shingles"))
    near = 100 * common >= percent * (F.size("shingles") + F.size("hub_shingles") - common)
    verdicts = stored(pairs.join(sets.withColumnRenamed("id", "member"), "member").join(hub_sets, "hub")
                      .select("hub", "member", near.alias("linked")), "verdicts")
    groups = verdicts.join(sets.withColumnRenamed("id", "member"), "member")
    links = (verdicts.where("linked").select(F.col("hub").alias("a"), F.col("member").alias("b"))
             .unionByName(_links_within_groups(groups, percent)))

    # Equal texts meet in their set's smallest key, which stands for them in the graph.
    firsts = signed.where("n_shingles > 0 AND id IS NOT NULL").groupBy("digest").agg(F.min("id").alias("first"))
    components = connected_components(links).withColumnRenamed("vertex", "first")
    classes = firsts.join(components, "first", "left").select(
        "digest", F.coalesce("component", "first").alias("component_id"))
    found = (signed.select("id", "n_shingles", "digest").join(classes, "digest", "left")
             .withColumn("component_id", F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id"))))
    return found.select(F.col("id").alias(key), "n_shingles", "component_id",
                        F.coalesce(F.col("component_id") == F.col("id"), F.lit(True)).alias("kept"))
