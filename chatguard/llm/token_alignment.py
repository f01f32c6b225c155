"""Which tokens of one tokenizer stand where tokens of another do.

Both tokenizers cut the same bytes, so a token is an interval of byte offsets.
Intervals of both are sorted by start; a group ends where a start reaches the
furthest end so far, which is where both tokenizers cut.  Within a group,
tokens that share a byte are linked.

How often two token ids are linked in the whole corpus is counted per block of
documents first, so a frequent pair travels once per block.  The totals go back
to the blocks in the same way and are added up there for each document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatguard.llm.byte_bpe import BYTE_RANKS, SPLIT_PATTERN, read_ranks
from chatguard.llm.common import limit_batches, packed_numbers, stored, tokenizer_file, unpacked_numbers

PIECE_MODEL = "piece_bpe_32k.model"
LINKS_PER_BLOCK = 3_000_000     # unless a single batch of documents has more
PAIRS_PER_ROW = 50_000
SEPARATORS = ",|;"              # between tokens, between the two sides of a group, between groups

FIGURES = "n_a bigint, n_b bigint, n_groups bigint, n_links bigint"


def aligned_groups(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group number of every token of both sides, from the byte offsets at
    which tokens end.  Both sides start at 0 and end at the same offset."""
    ends = np.concatenate([a_ends, b_ends])
    starts = np.concatenate([[0], a_ends[:-1], [0], b_ends[:-1]])[:len(ends)] if len(ends) else ends
    order = np.lexsort((ends, starts))
    reach = np.maximum.accumulate(ends[order])
    groups = np.empty(len(ends), np.int64)
    groups[order] = np.concatenate([[0], np.cumsum(starts[order][1:] >= reach[:-1])])[:len(ends)]
    return groups[:len(a_ends)], groups[len(a_ends):]


def linked_tokens(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all A and B tokens that share a byte, in order."""
    a_starts, b_starts = np.concatenate([[0], a_ends])[:-1], np.concatenate([[0], b_ends])[:-1]
    first = np.searchsorted(b_ends, a_starts, side="right")
    found = np.searchsorted(b_starts, a_ends) - first
    a = np.repeat(np.arange(len(a_ends)), found)
    return a, np.arange(len(a)) - np.repeat(np.cumsum(found) - found, found) + np.repeat(first, found)


class TokenizerPair:
    """A byte-level BPE and a piece tokenizer, both reading a blank before each text."""

    def __init__(self, ranks: dict[bytes, int], model: bytes):
        self.a = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(p[3:-1], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(pieces)]
        self.a_lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        self.a_lengths[list(ranks.values())] = list(map(len, ranks))
        self.b_lengths = np.array(list(map(len, self.b_bytes)), np.int64)
        self.written = [f"{i}{s}" for i in range(max(len(self.a_lengths), len(pieces))) for s in SEPARATORS]

    def encode(self, texts: list[str | None]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Ids of both tokenizers.  Texts that are null or empty, or that the
        second tokenizer does not give back byte by byte, have none."""
        none = np.empty(0, np.int64)
        a, b = [none] * len(texts), [none] * len(texts)
        filled = [i for i, text in enumerate(texts) if text]
        for i, ids in zip(filled, self.b.encode([texts[i] for i in filled], num_threads=1)):
            text = " " + texts[i]
            if b"".join(map(self.b_bytes.__getitem__, ids)) == text.encode():
                a[i] = self.a.encode_to_numpy(text, disallowed_special=()).astype(np.int64)
                b[i] = np.array(ids, np.int64)
        return a, b

    def align(self, texts: list[str | None], kept: Callable[[str], object]) -> tuple[pd.DataFrame, np.ndarray]:
        """Figures and groups of each text, and its links as numbers of pairs
        of ids, text after text."""
        a, b = self.encode(texts)
        n_a, n_b = (np.fromiter(map(len, side), np.int64, len(texts)) for side in (a, b))
        a, b = np.concatenate(a), np.concatenate(b)
        a_ends, b_ends = np.cumsum(self.a_lengths[a]), np.cumsum(self.b_lengths[b])
        a_groups, b_groups = aligned_groups(a_ends, b_ends)
        left, right = linked_tokens(a_ends, b_ends)
        a_after = np.cumsum(n_a)
        before = np.searchsorted(left, np.concatenate([[0], a_after]))
        groups_before = np.concatenate([a_groups, a_groups[-1:] + 1, [0]])[np.concatenate([[0], a_after])]
        # Written group by group, with the separator that follows each token.
        group, side = np.concatenate([a_groups, b_groups]), np.repeat([0, 1], [len(a), len(b)])
        order = np.lexsort((side, group))
        group, side = group[order], side[order]
        follows = np.concatenate([np.where(group[1:] != group[:-1], 2, side[1:] - side[:-1]), [2]])[:len(order)]
        tokens = list(map(self.written.__getitem__, (np.concatenate([a, b])[order] * len(SEPARATORS) + follows).tolist()))
        ends = np.cumsum(n_a + n_b).tolist()
        figures = pd.DataFrame({
            "n_a": n_a, "n_b": n_b, "n_groups": np.diff(groups_before), "n_links": np.diff(before),
            "groups": [kept("".join(tokens[start:end])[:-1]) for start, end in zip([0, *ends], ends)]})
        return figures, a[left] * len(self.b_lengths) + b[right]


def _aligned_blocks(documents: DataFrame, text: str, key: str, folder: str | None,
                    kept: Callable[[str], object]) -> tuple[DataFrame, int]:
    """Blocks of documents in a stored table: rows of documents with their links
    as places in the block's list of id pairs, and rows of that list.  Also how
    many ids the second tokenizer has."""
    limit_batches(documents.sparkSession)
    ranks = read_ranks(tokenizer_file(BYTE_RANKS, folder))
    with open(tokenizer_file(PIECE_MODEL, folder), "rb") as source:
        model = source.read()

    def written(number: int, parts: list[tuple[pd.DataFrame, np.ndarray]]) -> Iterator[pd.DataFrame]:
        pairs, places, counts = np.unique(np.concatenate([p for _, p in parts]), return_inverse=True, return_counts=True)
        order = np.argsort(-counts, kind="stable")      # small numbers for frequent pairs
        ranked = np.empty(len(order), np.int64)
        ranked[order] = np.arange(len(order))
        places, pairs, counts = ranked[places], pairs[order], counts[order]
        frame = {"block": number, "documents": None, "links": None, "first": None, "pairs": None, "counts": None}
        for at in range(0, len(pairs), PAIRS_PER_ROW):
            yield pd.DataFrame([frame | {"first": at, "pairs": pairs[at:at + PAIRS_PER_ROW], "counts": counts[at:at + PAIRS_PER_ROW]}])
        at = 0
        for figures, own in parts:
            yield pd.DataFrame([frame | {"documents": figures.to_dict("records"), "links": packed_numbers(places[at:at + len(own)])}])
            at += len(own)

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizers = TokenizerPair(ranks, model)
        number, parts, links = TaskContext.get().partitionId() << 32, [], 0
        for batch in batches:
            if not len(batch):
                continue
            figures, pairs = tokenizers.align(batch["text"].tolist(), kept)
            parts.append((figures.assign(key=batch["key"]), pairs))
            links += len(pairs)
            if links >= LINKS_PER_BLOCK:
                yield from written(number, parts)
                number, parts, links = number + 1, [], 0
        if parts:
            yield from written(number, parts)

    # Keys travel as text, since pandas turns integers into floats next to a null.
    rows = documents.select(F.col(key).cast("string").alias("key"), F.col(text).alias("text"))
    blocks = rows.mapInPandas(align, f"block bigint, documents array<struct<key string, {FIGURES}, groups string>>, "
                                     "links binary, first int, pairs array<bigint>, counts array<bigint>")
    return stored(blocks, "aligned-blocks"), sentencepiece.SentencePieceProcessor(model_proto=model).get_piece_size()


def _block_pairs(blocks: DataFrame) -> DataFrame:
    """Every block's list of id pairs, one row each."""
    return (blocks.where("pairs IS NOT NULL").select("block", "first", F.posexplode(F.arrays_zip("pairs", "counts")))
            .select("block", (F.col("first") + F.col("pos")).alias("place"), F.col("col.pairs").alias("pair"),
                    F.col("col.counts").alias("links")))


def _pair_totals(pairs: DataFrame, b_ids: int) -> DataFrame:
    """Links of each pair in all blocks, and whether no other pair of its B id
    has more.  A B id has at most as many pairs as there are A ids."""
    totals = pairs.groupBy("pair").agg(F.sum("links").alias("total"))
    of_b = Window.partitionBy(F.col("pair") % b_ids)
    return totals.withColumn("best", F.col("total") == F.max("total").over(of_b))


def token_translations(documents: DataFrame, text: str = "text", folder: str | None = None) -> DataFrame:
    """How often each pair of token ids is linked: ``a_id``, ``b_id``,
    ``links`` and ``best``, which marks the most frequent A ids of a B id."""
    blocks, b_ids = _aligned_blocks(documents.select(text, F.lit(0).alias("_key")), text, "_key", folder, lambda groups: None)
    return _pair_totals(_block_pairs(blocks), b_ids).select(
        F.expr(f"pair div {b_ids}").alias("a_id"), (F.col("pair") % b_ids).alias("b_id"), F.col("total").alias("links"), "best")


def align_tokenizers(documents: DataFrame, text: str = "text", key: str = "doc_id", folder: str | None = None,
                     kept: Callable[[str], object] = str) -> DataFrame:
    """Align the tokens of two tokenizers in every text.

    Columns: ``key``; ``n_a``, ``n_b``, ``n_groups`` and ``n_links``, numbers of
    tokens, groups and links; ``n_best``, links whose pair of ids is the most
    frequent of its B id in the whole corpus (also with others); ``count_sum``,
    the sum over links of how many links hold the same pair; and ``groups``,
    which lists ids as ``a1,a2|b1;a3|b2,b3``.  That text is several times as
    long as the document: ``kept`` may reduce it where it is made.

    Null and empty texts, and texts that the second tokenizer does not give back
    exactly, have no tokens: zeros and an empty list, which ``kept`` also gets.
    One row comes back per input row, also for repeated or null keys.
    """
    blocks, b_ids = _aligned_blocks(documents, text, key, folder, kept)

    def add_up(texts: pd.DataFrame, totals: pd.DataFrame) -> pd.DataFrame:
        totals = totals.sort_values("place")
        sums = np.stack([totals["best"].to_numpy(np.int64), totals["total"].to_numpy(np.int64)])
        rows = []
        for documents, links in zip(texts["documents"], texts["links"]):
            found = pd.DataFrame(list(documents))
            upto = np.concatenate([np.zeros((2, 1), np.int64), np.cumsum(sums[:, unpacked_numbers(links)], axis=1)], axis=1)
            found["n_best"], found["count_sum"] = np.diff(upto[:, np.concatenate([[0], np.cumsum(found["n_links"])])], axis=1)
            rows.append(found)
        return pd.concat(rows)

    pairs = _block_pairs(blocks)
    totals = pairs.join(_pair_totals(pairs, b_ids), "pair").select("block", "place", "total", "best")
    texts = blocks.where("documents IS NOT NULL").select(F.col("block").alias("number"), "documents", "links")
    return (texts.groupBy("number").cogroup(totals.groupBy("block"))
            .applyInPandas(add_up, f"key string, {FIGURES}, groups string, n_best bigint, count_sum bigint")
            .select(F.col("key").cast(documents.schema[key].dataType).alias(key), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"))
