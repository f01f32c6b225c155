"""Byte-level BPE, word tokens, packing and fingerprints."""

import bisect
import functools
import zlib

import numpy as np
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from chatguard.llm import byte_bpe, fingerprints, packing
from chatguard.llm.common import stored, tokenizer_file
from chatguard.llm.word_tokens import WORD_TOKENIZER, WordEncoder, token_pieces

TEXTS = ["", None, " ", "It's  fine.\n\n  Été 2024, naïve 漢字 🎉\u200b\x00", "<|endoftext|> <|startoftext|>", "a\u2028b\x1fc\x85d\xa0e",
         "İstanbul ẞ ﬁn", "x" * 5_000, "word " * 20_000, "it's", "it's", "\r\n\t mixed \x0b\x0c"]


def documents(spark, texts=TEXTS):
    return spark.createDataFrame([(None if i == 3 else i, t, "own") for i, t in enumerate(texts)], "doc_id bigint, text string, ids string")


def test_byte_bpe_equals_encoding_whole_texts(spark):
    ranks = byte_bpe.read_ranks(tokenizer_file(byte_bpe.BYTE_RANKS))
    whole = tiktoken.Encoding("whole", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    want = sorted((whole.encode_ordinary(t or ""), (t or "").encode()) for t in TEXTS)
    for block in (byte_bpe.BLOCK_CHARACTERS, 50):
        found = byte_bpe.decode(byte_bpe.encode(documents(spark), block_characters=block, shards=3)).collect()
        assert sorted((np.frombuffer(r.ids, "<u4").tolist(), bytes(r.decoded)) for r in found) == want
        assert all(r.n_tokens == len(r.ids) // 4 for r in found)
    assert byte_bpe.encode(documents(spark).where("false")).collect() == []


def test_more_text_is_dealt_to_more_tasks(spark, monkeypatch):
    assert byte_bpe.shards_for(0) == byte_bpe.LEAST_SHARDS < byte_bpe.shards_for(10**11) < byte_bpe.shards_for(10**13)
    few = sorted(map(str, byte_bpe.encode(documents(spark)).collect()))
    monkeypatch.setattr(byte_bpe, "WORDS_PER_SHARD", 100)
    monkeypatch.setattr(byte_bpe, "REMEMBERED_WORDS", 2)
    assert byte_bpe.shards_for(sum(len(t or "") for t in TEXTS)) > byte_bpe.LEAST_SHARDS
    assert sorted(map(str, byte_bpe.encode(documents(spark)).collect())) == few


def test_word_tokens_equal_encoding_whole_texts(spark):
    tokenizer = Tokenizer.from_file(tokenizer_file(WORD_TOKENIZER))
    want = []
    for i, text in enumerate(TEXTS):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        want += [(str(None if i == 3 else i), n, at, len(ids[at:at + 100]), zlib.crc32(ids[at:at + 100].tobytes()))
                 for n, at in enumerate(range(0, len(ids), 100))]
    found = token_pieces(documents(spark), 100).collect()
    assert sorted((str(r[0]), *r[1:]) for r in found) == sorted(want)


@functools.cache
def word_encoder():
    with open(tokenizer_file(WORD_TOKENIZER), encoding="utf-8") as definition:
        return WordEncoder(definition.read())


@settings(max_examples=500, deadline=None)
@given(st.text(st.one_of(st.sampled_from("theandions' \n"), st.characters(max_codepoint=0x2ff), st.characters(exclude_categories=["Cs"]))))
def test_any_text_gets_the_ids_of_the_tokenizer(text):
    encoder = word_encoder()
    ids = encoder.tokenizer.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(encoder.encode(text), "<u4").tolist() == ids


def best_fit(lengths, capacity):
    """Sequences that placing one by one takes, longest first, each in the smallest gap."""
    gaps, sequences = [], 0
    for length in sorted(lengths, reverse=True):
        at = bisect.bisect_left(gaps, length)
        sequences += at == len(gaps)
        bisect.insort(gaps, (gaps.pop(at) if at < len(gaps) else capacity) - length)
    return sequences


@settings(max_examples=60, deadline=None)
@given(st.dictionaries(st.integers(1, 64), st.integers(1, 300), max_size=20))
def test_plans_place_every_rank_without_overlap(histogram):
    plan = packing.plan_packing(histogram, capacity=64, rounds=20)
    taken = np.zeros((plan.sequences, 64), int)
    for length, n in histogram.items():
        runs = plan.runs[length]
        for (first, sequence, offset), following in zip(runs, [r[0] for r in runs[1:]] + [n]):
            for i in range(following - first):
                taken[sequence + i, offset:offset + length] += 1
    assert taken.sum() == sum(k * n for k, n in histogram.items()) and taken.max(initial=0) <= 1
    assert (np.diff(taken, axis=1) <= 0).all()
    assert plan.sequences <= 1.05 * best_fit([k for k, n in histogram.items() for _ in range(n)], 64) + 1


def test_packed_rows_fill_sequences_without_gaps(spark):
    lengths = np.random.default_rng(2).integers(1, 4_097, 3_000).tolist() + [700] * 2_000
    pieces = stored(spark.createDataFrame([(i // 2, n, 9) for i, n in enumerate(lengths)], "doc_id int, length int, offset int"), "pieces")
    rows = sorted((r.sequence_id, r.offset, r.length) for r in packing.pack(pieces).collect())
    assert sorted(r[2] for r in rows) == sorted(lengths)
    ends = {}
    for sequence, offset, length in rows:
        assert offset == ends.get(sequence, 0)
        ends[sequence] = offset + length
    assert max(ends.values()) <= packing.CAPACITY and len(ends) <= best_fit(lengths, packing.CAPACITY)
    assert packing.pack(pieces.where("false")).collect() == []


def test_fingerprints_survive_shifts_and_tell_texts_apart(spark):
    random = np.random.default_rng(6)
    text, other = (" ".join(f"w{i}" for i in random.integers(0, 10**6, 2_000)) for _ in range(2))
    rows = [(text, "inserted " + text, text, other), ("", "", text, None), (None, "", text, other), ("short", "short", "", "Short")]
    found = fingerprints.compare_texts(spark.createDataFrame(rows, "a string, b string, c string, likeness string"), "a",
                                       ["b", "c", "likeness"]).collect()
    assert found[0].likeness[0] > 0.95 and found[0].likeness[1] == 1 and found[0].likeness[2] < 0.05
    assert found[1].likeness == [1, 0, 1] and found[1].fingerprint == "" and found[2].likeness == [1, 0, 0]
    assert found[3].likeness == [1, 0, 0] and found[3].fingerprint == found[3].other_fingerprints[0]


@settings(max_examples=100, deadline=None)
@given(st.binary(max_size=3_000))
def test_chunks_cover_the_text_and_are_bounded(data):
    ends = fingerprints.chunk_ends(data)
    sizes = np.diff([0, *ends])
    assert sum(sizes) == len(data) and all(sizes <= fingerprints.LONGEST) and all(sizes[:-1] >= fingerprints.SHORTEST)


@given(st.text())
def test_fingerprint_text_reads_back(text):
    chunks = fingerprints.fingerprint(text)
    assert fingerprints.read(fingerprints.written(chunks)) == chunks
