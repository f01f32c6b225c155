"""Reports that change a stored history of moderated messages.

Each first runs the moderation steps over the tables of a data folder, the
message files being one batch and the live feed the next, and then works on
what they stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatguard.operators.classify import InProcessModel, LexiconModel, RecordedScorer, Transport
from chatguard.plans.messages import FEED, FILE, MessageTables
from chatguard.schemas import STORED_FIELDS
from chatguard.session import scratch_path
from chatguard.sources.append_store import register_store
from chatguard.streaming.corrections import erase_user as erase
from chatguard.streaming.corrections import rescore
from chatguard.streaming.moderation import ModerationJob, feed_route, file_route
from chatguard.streaming.state import write_batch_partition

APPEND_ONLY = "chat_log"


def moderated_history(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      tables: MessageTables | None = None) -> ModerationJob:
    """All messages of the tables stored, counted and published in two batches."""
    t = tables or MessageTables(spark, data_dir, store_redelivered=True)
    job = ModerationJob(spark, out_dir or scratch_path(spark, "history"), RecordedScorer(t.table("model_verdicts")), t.stop_words())
    job.process_batch(file_route(t.files()), 0)
    job.process_batch(feed_route(t.table("feed_frames")), 1)
    return job


def append_only_store(spark: SparkSession, data_dir: str, store_format: str = APPEND_ONLY,
                      store_options: dict[str, str] | None = None) -> DataFrame:
    """Append the labelled messages, one batch per route, to a store that only
    takes new rows, and read it back.  By default that is a fresh shared log;
    ``store_format`` and ``store_options`` name any other data source."""
    if store_format == APPEND_ONLY:
        register_store(spark, APPEND_ONLY)
    options = store_options or {"path": scratch_path(spark, "message-log")}
    labelled = MessageTables(spark, data_dir).labelled()
    for batch_id, route in enumerate((FILE, FEED)):
        rows = labelled.where(F.col("source") == route).select(*STORED_FIELDS)
        write_batch_partition(rows, scratch_path(spark, "message-store"), batch_id, store_format, options)
    return spark.read.format(store_format).options(**options).load().select(*STORED_FIELDS)


def rescore_missed_messages(spark: SparkSession, data_dir: str, transport: Transport | None = None) -> DataFrame:
    """Score the messages of the stored history again whose request failed or
    was never answered, and correct their labels and the totals.  ``transport``
    leads to the model, by default the stand-in model."""
    t = MessageTables(spark, data_dir, store_redelivered=True)
    return rescore(moderated_history(spark, data_dir, tables=t), t.messages(), t.table("model_verdicts"),
                   transport or InProcessModel(LexiconModel()))


def erase_user(spark: SparkSession, data_dir: str, user: str = "botwatch_7") -> DataFrame:
    """Erase one user, by default the automated account that writes most, from
    the stored history; returns the messages that are left."""
    job = moderated_history(spark, data_dir)
    erase(job, user)
    return job.stored_messages().select(*STORED_FIELDS)
