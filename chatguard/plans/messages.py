"""The message set of the moderation job, built from the stored tables.

``chat_messages`` holds the rows of every message file as delivered (with
``source_file`` and ``arrived_at``), ``feed_frames`` the raw feed frames
and ``model_verdicts`` the model's replies.  These helpers turn them into
the two message routes, their union and the labelled messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatguard.operators.labelling import label_messages, verdict_per_id
from chatguard.schemas import MESSAGE_FIELDS
from chatguard.session import scratch_path
from chatguard.sources.feed import decode_frames, inbound_only
from chatguard.sources.message_files import first_deliveries, redelivered_files, without_redeliveries
from chatguard.sources.tables import read_table

FILE = "file"
FEED = "feed"


def file_rows(chat_messages: DataFrame) -> DataFrame:
    """Rows of each message file as first delivered; every type passes and
    repeated lines stay."""
    return first_deliveries(chat_messages)


def feed_rows(feed_frames: DataFrame) -> DataFrame:
    """Decoded inbound feed messages; repeated frames stay."""
    return inbound_only(decode_frames(feed_frames))


def union_routes(files: DataFrame, feed: DataFrame) -> DataFrame:
    """Both routes by column name with a ``source`` column; nothing is
    deduplicated."""
    return (files.select(*MESSAGE_FIELDS, F.lit(FILE).alias("source"))
            .unionByName(feed.select(*MESSAGE_FIELDS, F.lit(FEED).alias("source"))))


class MessageTables:
    """The moderation tables of one data folder, read lazily.

    With ``store_redelivered`` the redelivered message files are looked up at
    once and stored, for jobs that read the file rows several times.
    """

    def __init__(self, spark: SparkSession, data_dir: str, store_redelivered: bool = False):
        self.spark = spark
        self.data_dir = data_dir
        self.redelivered = None
        if store_redelivered:
            path = scratch_path(spark, "redelivered-files")
            redelivered_files(self.table("chat_messages")).write.parquet(path)
            self.redelivered = spark.read.parquet(path)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def files(self) -> DataFrame:
        rows = self.table("chat_messages")
        return file_rows(rows) if self.redelivered is None else without_redeliveries(rows, self.redelivered)

    def feed(self) -> DataFrame:
        return feed_rows(self.table("feed_frames"))

    def messages(self) -> DataFrame:
        return union_routes(self.files(), self.feed())

    def timed_messages(self) -> DataFrame:
        """Both routes with ``arrival``: the file's first arrival or the
        frame's reception time."""
        files = self.files().withColumn("arrival", F.col("arrived_at"))
        feed = self.feed().withColumn("arrival", F.col("received_at"))
        return (files.select(*MESSAGE_FIELDS, F.lit(FILE).alias("source"), "arrival")
                .unionByName(feed.select(*MESSAGE_FIELDS, F.lit(FEED).alias("source"), "arrival")))

    def verdicts(self, on_error: str = "zero") -> DataFrame:
        return verdict_per_id(self.table("model_verdicts"), on_error)

    def labelled(self, on_error: str = "zero") -> DataFrame:
        return label_messages(self.messages(), self.verdicts(on_error))

    def stop_words(self) -> DataFrame:
        return self.table("stop_list")
