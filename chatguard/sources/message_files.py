"""Message files: CSV files dropped anywhere under a watched folder.

Each file holds rows of the five message fields bound by position; the
header is skipped, not used for binding.  A file is read once: the streaming
file source remembers every path it has taken, and for a table of already
read rows :func:`first_deliveries` drops redelivered copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatguard.schemas import MESSAGE_FIELDS, MESSAGE_SCHEMA
from chatguard.sources.csv_format import CSV_READ_OPTIONS


def first_deliveries(rows: DataFrame, file_col: str = "source_file",
                     time_col: str = "arrived_at") -> DataFrame:
    """Rows of each file as first delivered; later deliveries are ignored.

    A file's earliest arrival is a small per-file aggregate (partial
    aggregation keeps its shuffle to one row per file and task); a semi join
    on (file, arrival) then keeps the rows of that delivery.
    """
    first = rows.groupBy(file_col).agg(F.min(time_col).alias(time_col))
    return rows.join(first, [file_col, time_col], "left_semi")


def redelivered_files(rows: DataFrame, file_col: str = "source_file",
                      time_col: str = "arrived_at") -> DataFrame:
    """Files that were delivered more than once, with their ``first_arrival``."""
    return (rows.groupBy(file_col).agg(F.min(time_col).alias("first_arrival"), F.max(time_col).alias("_last"))
            .where(F.col("first_arrival") < F.col("_last")).drop("_last"))


def without_redeliveries(rows: DataFrame, redelivered: DataFrame, file_col: str = "source_file",
                         time_col: str = "arrived_at") -> DataFrame:
    """The same rows as :func:`first_deliveries`, given the stored result of
    :func:`redelivered_files`.  Spark knows the size of a stored table, so while
    it is small the message rows are not shuffled."""
    again = redelivered.select(F.col(file_col).alias("_file"), "first_arrival")
    later = (F.col(file_col) == F.col("_file")) & (F.col(time_col) > F.col("first_arrival"))
    return rows.where(F.col(file_col).isNotNull() & F.col(time_col).isNotNull()).join(again, later, "left_anti")


def _reader(spark: SparkSession, streaming: bool, options: dict | None):
    reader = spark.readStream if streaming else spark.read
    opts = dict(CSV_READ_OPTIONS)
    opts.update({"header": "true", "recursiveFileLookup": "true"})
    opts.update(options or {})
    return reader.schema(MESSAGE_SCHEMA).options(**opts)


def read_message_files(spark: SparkSession, folder: str, options: dict | None = None) -> DataFrame:
    """All message files under ``folder`` as a batch, with ``source_file``."""
    return (_reader(spark, False, options).csv(folder)
            .withColumn("source_file", F.col("_metadata.file_path")))


def message_file_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None,
                        options: dict | None = None) -> DataFrame:
    """New message files under ``folder`` as a stream of messages.

    Labels that do not parse as integers become null.  Pass
    ``{"enforceSchema": "false"}`` in ``options`` to fail on files whose
    header does not name the five fields in order.
    """
    opts = dict(options or {})
    if max_files_per_trigger:
        opts["maxFilesPerTrigger"] = str(max_files_per_trigger)
    return _reader(spark, True, opts).csv(folder)


def header_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per message file under ``folder``: its header names and whether they
    are the five message fields in order.

    The header is the first line of the file's first block; lines keep their
    order within a block, so it is the block's smallest row id.
    """
    lines = (spark.read.option("recursiveFileLookup", "true").text(folder)
             .select(F.col("_metadata.file_path").alias("source_file"),
                     F.col("_metadata.file_block_start").alias("start"), "value",
                     F.monotonically_increasing_id().alias("_row")))
    firsts = (lines.where(F.col("start") == 0)
              .groupBy("source_file").agg(F.min_by("value", "_row").alias("line")))
    names = F.transform(F.split(F.regexp_replace("line", r"\r$", ""), ","),
                        lambda n: F.regexp_replace(n, r'^"(.*)"$', "$1"))
    expected = F.array(*[F.lit(n) for n in MESSAGE_FIELDS])
    return firsts.select("source_file", names.alias("header"), (names == expected).alias("valid"))


def read_valid_message_files(spark: SparkSession, folder: str, options: dict | None = None) -> DataFrame:
    """Rows of the files whose header names the five fields in order; the
    other files are left out (see :func:`header_report` for which)."""
    valid = header_report(spark, folder).where(F.col("valid")).select("source_file")
    return read_message_files(spark, folder, options).join(valid, "source_file", "left_semi")


def read_message_files_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Like :func:`read_message_files`, but reading fails on a file whose
    header does not name the five fields in order."""
    return read_message_files(spark, folder, {"enforceSchema": "false"})
