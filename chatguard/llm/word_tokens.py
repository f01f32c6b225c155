"""Token ids by a tokenizer whose tokens never cross white space.

Texts are cut at blanks and line ends, and each distinct word is encoded once
per task and remembered, which gives the same ids as encoding whole texts.

Words in Latin letters, which are nearly all here, go through a faster encoder
with the same merges.  Its tokens are byte strings, and a blank after a word
stands for the tokenizer's end-of-word mark.  All other words, very long
ones and those with a special token go through the tokenizer itself.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from chatguard.llm.common import limit_batches, tokenizer_file

WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_TEXT = 1           # id put after every document
REMEMBERED_WORDS = 1_000_000
WORD_END = "</w>"
LATIN = regex.compile(r"[!-~\u00a1-\u024f]{1,1000}")


def byte_ranks(definition: dict) -> tuple[dict[bytes, int], np.ndarray]:
    """The tokenizer's merges as ranks of byte strings, and the id of each rank.

    Byte-level vocabularies write a byte as the character of that number if it
    is printable, and the others as characters from 256 on.
    """
    vocabulary = definition["model"]["vocab"]
    printable = [b for b in range(256) if chr(b).isprintable() and b not in (0x20, 0xad)]
    written = {b: chr(b) for b in printable}
    written |= {b: chr(256 + i) for i, b in enumerate(sorted(set(range(256)) - set(printable)))}
    read = {character: bytes([b]) for b, character in written.items()} | {" ": b" "}
    # A last byte and its mark come together before any merge.
    tokens = [written[b] for b in range(256)] + [written[b] + WORD_END for b in range(256)]
    tokens += ["".join(m.split(" ") if isinstance(m, str) else m) for m in definition["model"]["merges"]]
    ranks = {b"".join(read[c] for c in token.removesuffix(WORD_END)) + b" " * token.endswith(WORD_END): rank
             for rank, token in enumerate(tokens)}
    return ranks, np.array([vocabulary[token] for token in tokens], dtype="<u4")


class WordEncoder:
    """Texts to token ids, packed as little-endian unsigned 32-bit integers."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        parsed = json.loads(definition)
        self.split = regex.compile(parsed["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        self.special = [token["content"] for token in parsed["added_tokens"]]
        ranks, self.ids = byte_ranks(parsed)
        self.latin = tiktoken.Encoding("words", pat_str=r"[^ \n]+ |\n", mergeable_ranks=ranks, special_tokens={})
        self.remembered: dict[str, bytes] = {}

    def learn(self, words: set[str]) -> None:
        """Encode and remember ``words``."""
        latin = [w for w in words if LATIN.fullmatch(w) and not any(token in w for token in self.special)]
        # One line per word, with a blank after each of its parts.
        lines = "".join(" ".join([*self.split(w.lower()), "\n"]) for w in latin)
        ranks = self.latin.encode_to_numpy(lines)
        ids, start = self.ids[ranks].tobytes(), 0
        for word, end in zip(latin, (4 * np.flatnonzero(ranks == ord("\n"))).tolist()):
            self.remembered[word] = ids[start:end]
            start = end + 4
        others = list(words.difference(latin))
        for word, found in zip(others, self.tokenizer.encode_batch(others, add_special_tokens=False)):
            self.remembered[word] = np.array(found.ids, dtype="<u4").tobytes()

    def encode(self, text: str | None) -> bytes:
        words = text.replace("\n", " ").replace("\r", " ").replace("\t", " ").split(" ") if text else []
        found = list(map(self.remembered.get, words))
        if None in found:
            if len(self.remembered) > REMEMBERED_WORDS:
                self.remembered.clear()
                found = [None] * len(words)
            self.learn({w for w, ids in zip(words, found) if ids is None})
            found = map(self.remembered.__getitem__, words)
        return b"".join(found)


def token_pieces(documents: DataFrame, capacity: int, text: str = "text", key: str = "doc_id",
                 folder: str | None = None) -> DataFrame:
    """Documents as pieces of at most ``capacity`` tokens.

    Each document is its token ids and a closing id; only longer ones are
    cut.  Null texts count as empty.  Columns: ``key``, ``piece`` (from 0),
    ``start`` (ids before it), ``length`` and ``ids_crc32`` of its ids.
    """
    limit_batches(documents.sparkSession)
    with open(tokenizer_file(WORD_TOKENIZER, folder), encoding="utf-8") as source:
        definition = source.read()
    end = np.array([END_OF_TEXT], dtype="<u4").tobytes()

    def cut(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = WordEncoder(definition)
        for texts in batches:
            found = []
            for text in texts:
                ids = encoder.encode(text) + end
                found.append([{"piece": i, "start": at // 4, "length": len(part) // 4, "ids_crc32": zlib.crc32(part)}
                              for i, at in enumerate(range(0, len(ids), 4 * capacity))
                              for part in [ids[at:at + 4 * capacity]]])
            yield pd.Series(found, dtype=object)

    pieces = F.pandas_udf(cut, "array<struct<piece int, start bigint, length bigint, ids_crc32 bigint>>")
    return (documents.select(key, F.explode(pieces(F.col(text))).alias("p")).select(key, "p.*"))
