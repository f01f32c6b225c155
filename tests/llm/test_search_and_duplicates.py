"""Vector search and near duplicates against brute force."""

import re

import numpy as np

from chatguard.llm import near_duplicates, vector_search
from chatguard.llm.components import connected_components
from chatguard.llm.near_duplicates import BAND_BINS, find_near_duplicates, signature


def nearest(spark, rows, k=20, every=20):
    usable = vector_search.usable_vectors(spark.createDataFrame(rows, "vec_id bigint, v array<float>, rank string"), "vec_id", "v")
    built = vector_search.build_index(usable)
    if built is None:
        return None
    found = vector_search.search(usable.where(f"id % {every} = 0"), built[1], built[0], k)
    return sorted(tuple(r) for r in found.collect())


def test_search_finds_most_of_the_nearest(spark):
    random = np.random.default_rng(1)
    vectors = random.normal(size=(6_000, 16)).astype(np.float32)
    found = nearest(spark, [(i, v.tolist(), "x") for i, v in enumerate(vectors)], every=100)
    exact = vectors.astype(float) @ vectors[::100].astype(float).T
    hits = 0
    for query in range(0, 6_000, 100):
        scores = exact[:, query // 100].copy()
        scores[query] = -np.inf
        own = [r for r in found if r[0] == query]
        assert [r[1] for r in own] == list(range(1, 21))
        assert np.allclose([r[3] for r in own], [scores[r[2]] for r in own])
        hits += len({r[2] for r in own} & set(np.argsort(-scores)[:20].tolist()))
    assert hits >= 0.9 * 60 * 20


def test_search_leaves_out_unusable_vectors_and_breaks_ties_by_key(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (3, [2.0, 5.0]), (2, [2.0, 1.0]), (2, [2.0, 1.0]), (1, [0.0, 0.0]), (4, None), (5, [nan, 1.0]),
            (6, [inf, 1.0]), (7, [None, 1.0]), (8, [9.0]), (None, [9.0, 9.0]), (9, [-1.0, 0.0])]
    found = nearest(spark, [(*r, "x") for r in rows])
    assert found == [(0, 1, 2, 2.0), (0, 2, 3, 2.0), (0, 3, 9, -1.0)]


def test_search_over_nothing(spark):
    assert nearest(spark, []) is None


def shingles(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def smallest_linked(rows, n, percent):
    """Smallest id reachable from every id, by comparing all pairs."""
    sets = {i: shingles(t, n) for i, t in rows}
    found = {i: i for i in sets}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in links:
            found[a] = found[b] = min(found[a], found[b])
    return {i: (len(sets[i]), found[i]) for i in sets}


def edited(words, random, share):
    return [f"new{random.integers(10**6)}" if random.random() < share else w for w in words]


def test_near_duplicates_match_all_pairs(spark):
    random = np.random.default_rng(3)
    rows = []
    for size in (40, 200, 900):
        for _ in range(8):
            words = [f"w{i}" for i in random.integers(0, 5_000, size)]
            rows += [" ".join(edited(words, random, share)) for share in (0, 0, 0.01, 0.02, 0.03, 0.05)]
    # A chain whose ends differ, and texts of fewer words than a shingle has.
    chain = [f"c{i}" for i in range(200)]
    rows += [" ".join(chain[start:start + 100]) for start in range(0, 60, 6)]
    rows += [None, "", " \t\n", "one", "One", "one two", "É a b", "é a b", "x " * 30_000]
    # Short texts, each also with one more word.
    for size in range(8, 13):
        for _ in range(40):
            words = [f"w{i}" for i in random.integers(0, 5_000, size)]
            rows += [" ".join(words), " ".join([*words, "more"])]
    order = random.permutation(len(rows)).tolist()
    documents = list(zip(order, rows))
    found = find_near_duplicates(spark.createDataFrame(documents, "doc_id bigint, text string")
                                 .selectExpr("*", "1 AS id", "2 AS component_id"), shingle_words=3, percent=85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == smallest_linked(documents, 3, 85)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_sets_of_few_shingles_rarely_miss_each_other():
    random = np.random.default_rng(6)
    for size, most in ((5, 0.015), (6, 0.005), (7, 0.002)):
        missed = 0
        for _ in range(4_000):
            shingles = random.integers(0, 1 << 64, size, dtype=np.uint64)
            one, other = (np.frombuffer(signature(np.sort(s)), np.uint8).reshape(-1, BAND_BINS) for s in (shingles, shingles[1:]))
            missed += not (one == other).all(axis=1).any()
        assert missed <= most * 4_000


def test_members_of_a_group_too_large_for_one_block_are_all_linked(spark, monkeypatch):
    monkeypatch.setattr("chatguard.llm.near_duplicates.BLOCK_MEMBERS", 7)
    random = np.random.default_rng(4)
    words = [f"w{i}" for i in range(150)]
    documents = [(i, " ".join(edited(words, random, 0.02))) for i in range(120)]
    found = find_near_duplicates(spark.createDataFrame(documents, "doc_id bigint, text string"), shingle_words=3, percent=85)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == smallest_linked(documents, 3, 85)


def test_links_grow_with_a_group_and_not_with_its_square(spark):
    # A group whose hub is like none of its members, which are all alike.
    for size in (50, 400):
        rows = [(0, i, i % 7 == 0, [1, 2, 3] if i % 7 else [8, 9, i + 10]) for i in range(1, size)]
        groups = spark.createDataFrame(rows, "hub bigint, member bigint, linked boolean, shingles array<bigint>")
        links = near_duplicates._links_within_groups(groups, 85)
        assert size / 2 < links.count() < size
        assert connected_components(links).select("component").distinct().count() == 1


def test_near_duplicates_without_keys_or_rows(spark):
    rows = spark.createDataFrame([(None, "a b c d"), (None, "a b c d"), (4, "a b c d"), (4, "a b c d")], "doc_id bigint, text string")
    found = sorted(map(tuple, find_near_duplicates(rows).collect()), key=str)
    assert found == [(4, 1, 4, True)] * 2 + [(None, 1, None, True)] * 2
    assert find_near_duplicates(rows.where("false")).collect() == []
