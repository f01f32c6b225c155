"""Document fingerprints from content-defined chunks.

A gear hash rolls over the bytes of a text.  Where its low bits vanish, a chunk
ends, so boundaries depend on nearby text only and stay put when text is
inserted elsewhere.  Chunking is normalised: before the usual size more bits
must vanish than after it, which keeps chunk sizes close together.  The
fingerprint is the set of chunk digests with their lengths, and two
fingerprints are compared by the share of text they have in common.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatguard.llm.common import limit_batches

SHORTEST, USUAL, LONGEST = 12, 40, 160     # chunk sizes in bytes
STRICT_BITS, LOOSE_BITS = 7, 4             # bits that must vanish before and after the usual size

# One random 32-bit value per byte, from a fixed seed.
GEAR = np.random.Generator(np.random.PCG64(20240229)).integers(0, 1 << 32, 256, dtype=np.uint32)


def gear_hashes(data: bytes) -> np.ndarray:
    """The gear hash after every byte: h = 2 h + GEAR[byte], in 32 bits.

    Only the last 32 bytes matter, so it is summed by doubling windows.
    """
    h = GEAR[np.frombuffer(data, np.uint8)]
    for step in (1, 2, 4, 8, 16):
        earlier = h[:-step] << np.uint32(step)
        h[step:] += earlier
    return h


def chunk_ends(data: bytes) -> list[int]:
    """End offsets of the chunks of ``data``; the last is its length."""
    if not data:
        return []
    high = gear_hashes(data) >> np.uint32(32 - STRICT_BITS)
    loose = np.flatnonzero((high >> np.uint32(STRICT_BITS - LOOSE_BITS)) == 0) + 1
    strict = np.flatnonzero(high == 0) + 1
    loose_at, strict_at = loose.tolist(), strict.tolist()
    ends, start, i, j = [], 0, 0, 0
    while start < len(data):
        while i < len(strict_at) and strict_at[i] < start + SHORTEST:
            i += 1
        end = min(start + LONGEST, len(data))
        if i < len(strict_at) and strict_at[i] < start + USUAL:
            end = strict_at[i]
        else:
            while j < len(loose_at) and loose_at[j] < start + USUAL:
                j += 1
            if j < len(loose_at):
                end = min(end, loose_at[j])
        ends.append(end)
        start = end
    return ends


def fingerprint(text: str | None) -> dict[int, int]:
    """Chunk digest -> bytes of text it stands for; empty for empty text."""
    data = (text or "").encode("utf-8", "replace")
    found: dict[int, int] = {}
    start = 0
    for end in chunk_ends(data):
        digest = xxhash.xxh32_intdigest(data[start:end])
        found[digest] = found.get(digest, 0) + end - start
        start = end
    return found


def written(chunks: dict[int, int]) -> str:
    """A fingerprint as text: digest and length in hexadecimal, by digest."""
    return " ".join(f"{digest:08x}:{length:x}" for digest, length in sorted(chunks.items()))


def read(line: str) -> dict[int, int]:
    """The fingerprint that :func:`written` wrote."""
    return {int(d, 16): int(n, 16) for d, n in (part.split(":") for part in line.split())}


def containment(inner: dict[int, int], outer: dict[int, int]) -> float:
    """Share of ``inner``'s text whose chunks ``outer`` has, from 0 to 1.

    Two empty fingerprints are alike (1); an empty and a filled one are not (0).
    """
    total = sum(inner.values())
    if not total:
        return float(not outer)
    return sum(min(n, outer.get(digest, 0)) for digest, n in inner.items()) / total


def compare_texts(documents: DataFrame, text: str, others: list[str]) -> DataFrame:
    """Fingerprint ``text`` and the columns in ``others``, and measure how much
    of ``text`` each of them contains.

    Adds ``fingerprint`` and the arrays ``other_fingerprints`` and
    ``likeness``, in the order of ``others``.  Null texts count as empty; an
    empty text has the empty fingerprint, and equal texts have equal ones.
    Columns with the names of new ones are replaced.
    """
    limit_batches(documents.sparkSession)

    def compare(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        for columns in batches:
            rows = []
            for own, *rest in zip(*columns):
                chunks, other_chunks = fingerprint(own), [fingerprint(t) for t in rest]
                rows.append((written(chunks), [written(c) for c in other_chunks],
                             [containment(chunks, c) for c in other_chunks]))
            yield pd.DataFrame(rows, columns=["fingerprint", "other_fingerprints", "likeness"])

    compared = F.pandas_udf(compare, "fingerprint string, other_fingerprints array<string>, likeness array<double>")
    return (documents.withColumn("_f", compared(*[F.col(c) for c in [text, *others]]))
            .select(*documents.drop("fingerprint", "other_fingerprints", "likeness").columns, "_f.*"))
