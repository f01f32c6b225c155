"""Small helpers shared by the operators of this package."""

from __future__ import annotations

import os

import numpy as np
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatguard.session import scratch_path

TOKENIZER_FOLDER_VARIABLE = "TOKENIZER_DIR"

BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"
TEXTS_PER_BATCH = 500


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the folder that the
    environment variable ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ[TOKENIZER_FOLDER_VARIABLE], name)


def limit_batches(spark: SparkSession, rows: int = TEXTS_PER_BATCH) -> None:
    """Have Spark hand at most ``rows`` rows at a time to Python tasks.

    The usual 10,000 rows are too many when texts are long: they are in memory
    several times over.  This changes the session's setting, which Spark reads
    when a job starts; a lower setting stays.
    """
    if not 0 < int(spark.conf.get(BATCH_SETTING)) <= rows:
        spark.conf.set(BATCH_SETTING, str(rows))


def id_remainder(key: Column, parts: int) -> Column:
    """crc32 of the key written as text, modulo ``parts``: splits rows into
    folds that stay the same from run to run."""
    return F.crc32(key.cast("string").cast("binary")) % F.lit(parts)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back, so that later
    steps neither compute it again nor depend on an executor's memory."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sampled(df: DataFrame, key: str, share: float, salt: int = 0) -> DataFrame:
    """A repeatable sample: rows whose hashed key falls in the first
    ``share`` of the hash range."""
    if share >= 1:
        return df
    steps = 1 << 30
    return df.where(F.pmod(F.xxhash64(F.col(key), F.lit(salt)), F.lit(steps)) < int(share * steps))


def packed_numbers(numbers: np.ndarray) -> bytes:
    """Compressed unsigned 32-bit numbers: their count, one byte each, and
    behind those the numbers from 255 on, by byte: first all low bytes."""
    large = numbers[numbers >= 255].astype("<u4")
    planes = np.ascontiguousarray(large.view(np.uint8).reshape(-1, 4).T)
    return zstandard.ZstdCompressor(level=9).compress(
        len(numbers).to_bytes(8, "little") + np.minimum(numbers, 255).astype(np.uint8).tobytes() + planes.tobytes())


def unpacked_numbers(data: bytes) -> np.ndarray:
    data = zstandard.ZstdDecompressor().decompress(data)
    size = int.from_bytes(data[:8], "little")
    numbers = np.frombuffer(data, np.uint8, size, 8).astype("<u4")
    planes = np.frombuffer(data, np.uint8, offset=8 + size).reshape(4, -1)
    numbers[numbers == 255] = np.ascontiguousarray(planes.T).view("<u4").ravel()
    return numbers
