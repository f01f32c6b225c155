"""Byte-level BPE over a corpus, encoding each distinct word once.

Texts are split into pre-tokens.  Their distinct words meet in one shuffle, are
encoded there, and the ids go back to the texts:

1. Documents of a task form blocks.  A block keeps its distinct words, and each
   document as positions into that list, so a word that occurs a million
   times in a block travels once.
2. The words of all blocks are dealt out by hash in lists.  The task that gets a
   word encodes it the first time it sees it.
3. Ids return to their block, and the documents are reassembled by position.

Decoding looks every id up in the table of token bytes.
"""

from __future__ import annotations

import base64
import math
from array import array
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
import regex
import tiktoken
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatguard.llm.common import limit_batches, packed_numbers, stored, tokenizer_file, unpacked_numbers

BYTE_RANKS = "byte_bpe_50k.tiktoken"
# The split pattern these ranks belong to.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BLOCK_CHARACTERS = 12_000_000   # text of one block, unless a single document is longer
LEAST_SHARDS = 16               # lists that the words of a block are dealt into, at least
WORDS_PER_SHARD = 500_000       # distinct words of all blocks that one list number should get
REMEMBERED_WORDS = 250_000      # encoded words that a task keeps; beyond them it starts afresh
PACKET_CODES = 500_000        # words in one row of documents, unless a single document has more
BETWEEN_WORDS = b"\xff"         # never part of UTF-8


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a rank file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class _Block:
    """Documents as numbers of words, and the words in the order first seen."""

    def __init__(self, number: int):
        self.number = number
        self.words: dict[str, int] = defaultdict(count().__next__)
        self.rows: list = []
        self.documents: list[np.ndarray] = []
        self.characters = 0

    def add(self, row, words: list[str], characters: int) -> None:
        self.rows.append(row)
        self.documents.append(np.fromiter(map(self.words.__getitem__, words), np.uint32, len(words)))
        self.characters += characters

    def written(self, shards: int) -> Iterator[pd.DataFrame]:
        """One row per list of words, then rows of documents.

        A word is numbered by its list and its place there.  Frequent words
        come first, so most numbers are small; equally frequent ones are in
        alphabetical order, which compresses well.
        """
        words = list(self.words)
        codes = np.zeros(len(words), np.uint32)
        lists: list[list[bytes]] = [[] for _ in range(shards)]
        often = np.bincount(np.concatenate(self.documents), minlength=len(words)).tolist() if words else []
        order = sorted(range(len(words)), key=words.__getitem__)
        order.sort(key=often.__getitem__, reverse=True)
        for i in order:
            word = words[i].encode()
            shard = xxhash.xxh32_intdigest(word) % shards
            codes[i] = len(lists[shard]) * shards + shard
            lists[shard].append(word)
        compress = zstandard.ZstdCompressor(level=9).compress
        yield self._frame(shard=range(shards), words=[compress(BETWEEN_WORDS.join(w)) for w in lists])
        start, held = 0, 0
        for end, document in enumerate(self.documents, 1):
            held += len(document)
            if held >= PACKET_CODES or end == len(self.documents):
                part = self.documents[start:end]
                yield self._frame(rows=[self.rows[start:end]], sizes=[packed_numbers(np.array([len(d) for d in part]))],
                                  codes=[packed_numbers(codes[np.concatenate(part)])])
                start, held = end, 0

    def _frame(self, **columns) -> pd.DataFrame:
        return pd.DataFrame({"block": self.number, "shard": None, "words": None, "rows": None, "sizes": None,
                             "codes": None} | columns, index=range(len(next(iter(columns.values())))))


def shards_for(characters: int) -> int:
    """Lists per block for a corpus of so many characters.  The number of
    distinct words grows about with the 0.7th power of the text."""
    return max(LEAST_SHARDS, math.ceil(characters ** 0.7 / WORDS_PER_SHARD))


def _split_into_blocks(batches: Iterator[pd.DataFrame], block_characters: int, shards: int) -> Iterator[pd.DataFrame]:
    split = regex.compile(SPLIT_PATTERN).findall
    first = TaskContext.get().partitionId() << 32
    block = _Block(first)
    for batch in batches:
        for row, text in zip(batch["row"].astype(object), batch["text"]):
            text = text or ""
            if block.characters and block.characters + len(text) > block_characters:
                yield from block.written(shards)
                block = _Block(block.number + 1)
            block.add(row, split(text), len(text))
    if block.rows:
        yield from block.written(shards)


def encode(documents: DataFrame, text: str = "text", key: str = "doc_id", folder: str | None = None,
           block_characters: int = BLOCK_CHARACTERS, shards: int | None = None) -> DataFrame:
    """Token ids of every text: ``key``, ``n_tokens`` and ``ids`` (packed as
    little-endian unsigned 32-bit integers).

    Null texts count as empty and have no ids.  Text that looks like a special
    token is ordinary text.  One row comes back per input row, also for
    repeated or null keys.  ``shards``, by default :func:`shards_for` the
    corpus, is how many tasks encode words.
    """
    limit_batches(documents.sparkSession)
    shards = shards or shards_for(documents.agg(F.sum(F.length(text).cast("bigint"))).first()[0] or 0)
    ranks = read_ranks(tokenizer_file(BYTE_RANKS, folder))

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return _split_into_blocks(batches, block_characters, shards)

    def encode_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        unpack = zstandard.ZstdDecompressor().decompress
        encoded: dict[bytes, bytes] = {}
        for batch in batches:
            ids, sizes = [], []
            for words in map(unpack, batch["words"]):
                found = []
                for word in words.split(BETWEEN_WORDS) if words else []:
                    if word not in encoded:
                        if len(encoded) >= REMEMBERED_WORDS:
                            encoded.clear()
                        encoded[word] = array("I", bpe._encode_single_piece(word)).tobytes()
                    found.append(encoded[word])
                ids.append(packed_numbers(np.frombuffer(b"".join(found), np.uint32)))
                sizes.append(packed_numbers(np.fromiter(map(len, found), np.uint32, len(found)) // 4))
            yield pd.DataFrame({"block": batch["block"], "shard": batch["shard"], "ids": ids, "sizes": sizes})

    def reassemble(texts: pd.DataFrame, lists: pd.DataFrame) -> pd.DataFrame:
        # Where the ids of each word lie in the ids of all lists, by the word's number.
        words = [unpacked_numbers(sizes) for sizes in lists["sizes"]]
        ids = np.concatenate([unpacked_numbers(found) for found in lists["ids"]])
        number = np.concatenate([np.arange(len(w)) * shards + shard for w, shard in zip(words, lists["shard"])])
        words = np.concatenate(words)
        size, start = np.zeros((2, number.max(initial=-1) + 1), np.int64)
        size[number], start[number] = words, np.cumsum(words) - words
        rows, found = [], []
        for packet, sizes, codes in zip(texts["rows"], texts["sizes"], texts["codes"]):
            rows += list(packet)
            codes = unpacked_numbers(codes)
            after = np.cumsum(size[codes])
            tokens = ids[np.repeat(start[codes] - after + size[codes], size[codes]) + np.arange(after[-1] if len(after) else 0)]
            ends = np.concatenate([[0], after])[np.cumsum(unpacked_numbers(sizes), dtype=np.int64)].tolist()
            found += [tokens[begin:end].tobytes() for begin, end in zip([0, *ends], ends)]
        return pd.DataFrame({"row": pd.Series(rows, dtype=object), "ids": pd.Series(found, dtype=object)})

    rows = documents.select(F.col(key).alias("row"), F.col(text).alias("text"))
    key_type = rows.schema["row"].dataType.simpleString()
    blocks = stored(rows.mapInPandas(
        split, f"block bigint, shard int, words binary, rows array<{key_type}>, sizes binary, codes binary"), "bpe-blocks")
    lists = (blocks.where("shard IS NOT NULL").select("block", "shard", "words").repartitionById(shards, "shard")
             .mapInPandas(encode_words, "block bigint, shard int, ids binary, sizes binary"))
    texts = blocks.where("shard IS NULL").select("block", "rows", "sizes", "codes")
    return (texts.groupBy("block").cogroup(lists.groupBy("block"))
            .applyInPandas(reassemble, f"row {key_type}, ids binary")
            .select(F.col("row").alias(key), (F.length("ids") / 4).cast("bigint").alias("n_tokens"), "ids"))


def decode(encoded: DataFrame, ids: str = "ids", folder: str | None = None) -> DataFrame:
    """Add ``decoded``, the bytes that packed ids stand for.  The token table
    has one entry per token of the vocabulary, so it is shipped to the tasks.
    Null ids give null."""
    ranks = read_ranks(tokenizer_file(BYTE_RANKS, folder))

    def look_up(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        token_bytes = {rank: token for token, rank in ranks.items()}
        for packed in batches:
            yield pd.Series([None if p is None else b"".join(map(token_bytes.__getitem__, np.frombuffer(p, "<u4").tolist()))
                             for p in packed], dtype=object)

    return encoded.withColumn("decoded", F.pandas_udf(look_up, "binary")(F.col(ids)))
