"""Batch reports over a data folder, one function of ``(spark, data_dir)``
per report.  Each reads the moderation tables and composes the operators;
none collects message rows to the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatguard.functions.text import clean_text
from chatguard.functions.timefmt import format_snapshot_time as render_time
from chatguard.functions.timefmt import utc_hour
from chatguard.operators import stats as S
from chatguard.operators.labelling import (ON_ERROR_KEEP, fallback_verdicts, hateful_only,
                                           label_messages, verdict_per_id)
from chatguard.operators.snapshot import build_snapshot, snapshot_json
from chatguard.plans.messages import FEED, FILE, MessageTables
from chatguard.schemas import STORED_FIELDS
from chatguard.session import scratch_path
from chatguard.sources.feed import decode_frames, quarantine_frames
from chatguard.streaming.state import write_batch_partition

LABELLED_COLUMNS = ["type", "id", "text", "user", "is_hateful", "source",
                    "incoming_is_hateful", "detected_is_hateful"]


def message_file_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the dropped message files, each file taken once."""
    return MessageTables(spark, data_dir).files().select(
        "type", "id", "text", "user", "is_hateful", "source_file")


def decoded_feed_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed frames that decode to a message object, all types."""
    return decode_frames(MessageTables(spark, data_dir).table("feed_frames"))


def inbound_feed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inbound messages of the feed (the only route filtered on type)."""
    feed = MessageTables(spark, data_dir).feed()
    return feed.select("frame_id", "type", "id", "text", "user", "is_hateful")


def feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frames that do not decode to a message, with the reason."""
    return quarantine_frames(MessageTables(spark, data_dir).table("feed_frames")).select(
        "frame_id", "received_at", "value", "reason")


def union_message_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """File and inbound feed messages together, with their route."""
    return MessageTables(spark, data_dir).messages()


def clean_message_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw and cleaned text of every message-file row."""
    rows = MessageTables(spark, data_dir).table("chat_messages")
    return rows.select("id", "text", clean_text(F.col("text")).alias("clean_text"))


def attach_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """File messages with the model's verdict of their id."""
    t = MessageTables(spark, data_dir)
    from chatguard.operators.labelling import attach_verdicts as attach
    files = t.files().select("type", "id", "text", "user", "is_hateful")
    return attach(files, t.verdicts())


def labelled_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message with its final label, incoming label and verdict."""
    return MessageTables(spark, data_dir).labelled().select(*LABELLED_COLUMNS)


def labels_keep_on_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final labels when failed requests keep the incoming label."""
    t = MessageTables(spark, data_dir)
    return t.labelled(on_error=ON_ERROR_KEEP).select(
        "id", "user", "source", "incoming_is_hateful", "detected_is_hateful", "is_hateful")


def hateful_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages labelled exactly 1."""
    return hateful_only(MessageTables(spark, data_dir).labelled()).select("id", "text", "user", "source")


def message_store_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the four columns of every labelled message as one batch, and
    return what the store holds.  Storing the batch again replaces it."""
    rows = MessageTables(spark, data_dir).labelled().select(*STORED_FIELDS)
    path = scratch_path(spark, "message-store")
    write_batch_partition(rows, path, 0)
    return spark.read.parquet(path).select(*STORED_FIELDS)


def tokenize_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word occurrences of the file messages, before stop words."""
    return S.tokenize(MessageTables(spark, data_dir).files())


def drop_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word occurrences of the file messages that are not stop words."""
    t = MessageTables(spark, data_dir)
    return S.drop_stop_words(S.tokenize(t.files()), t.stop_words())


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case-sensitive word counts of all messages, stop words dropped."""
    t = MessageTables(spark, data_dir)
    return S.word_counts(t.messages(), t.stop_words())


def hateful_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts over messages labelled exactly 1."""
    t = MessageTables(spark, data_dir)
    return S.word_counts(hateful_only(t.labelled()), t.stop_words())


def stop_word_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many tokens each distinct stop word removes (0 if none)."""
    t = MessageTables(spark, data_dir)
    listed = t.stop_words().select(S.lower_letters(F.col("word")).alias("word")).distinct()
    hits = (S.tokenize(t.messages(), keep=())
            .select(S.lower_letters(F.col("word")).alias("word"))
            .join(listed, "word", "left_semi")
            .groupBy("word").agg(F.count(F.lit(1)).alias("removed")))
    return (listed.join(hits, "word", "left")
            .select("word", F.coalesce("removed", F.lit(0)).cast("bigint").alias("removed")))


def user_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user hateful and total message counts."""
    return S.user_stats(MessageTables(spark, data_dir).labelled())


def merge_user_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user statistics of the file route and the feed route, added."""
    labelled = MessageTables(spark, data_dir).labelled()
    by_file = S.user_stats(labelled.where(F.col("source") == FILE))
    by_feed = S.user_stats(labelled.where(F.col("source") == FEED))
    return S.merge_user_stats(by_file, by_feed)


def merge_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts of the file route and the feed route, added."""
    t = MessageTables(spark, data_dir)
    stop = t.stop_words()
    return S.merge_word_counts(S.word_counts(t.files(), stop), S.word_counts(t.feed(), stop))


def batch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """All and hateful rows, with the whole input as one batch."""
    return S.batch_counts(MessageTables(spark, data_dir).labelled())


def message_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hateful, regular and all messages."""
    return S.message_totals(S.user_stats(MessageTables(spark, data_dir).labelled()))


def hate_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of hateful messages since start."""
    return S.hate_ratio(S.user_stats(MessageTables(spark, data_dir).labelled()))


def top_hateful_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five users with the most hateful messages."""
    return S.top_hateful_users(S.user_stats(MessageTables(spark, data_dir).labelled()))


def top_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five users with the most messages."""
    return S.top_active_users(S.user_stats(MessageTables(spark, data_dir).labelled()))


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent words after stop words."""
    t = MessageTables(spark, data_dir)
    return S.top_words(S.word_counts(t.messages(), t.stop_words()))


def final_snapshot(spark: SparkSession, data_dir: str, processed_at=None) -> DataFrame:
    """The dashboard snapshot after all messages, the whole input being one
    batch.  The messages are read twice: once for all counts by user, once
    for the words, which need no labels."""
    t = MessageTables(spark, data_dir)
    return build_snapshot(None, S.user_stats(t.labelled(), with_rows=True),
                          S.word_counts(t.messages(), t.stop_words()), processed_at)


def final_snapshot_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """The final snapshot as published JSON text."""
    return snapshot_json(final_snapshot(spark, data_dir))


def snapshot_time_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed arrival times rendered as the snapshot renders its time."""
    frames = MessageTables(spark, data_dir).table("feed_frames")
    return frames.select("frame_id", render_time(F.col("received_at")).alias("rendered"))


def fallback_verdicts_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reply row as a verdict, failed requests giving 0 and a flag."""
    return fallback_verdicts(MessageTables(spark, data_dir).table("model_verdicts"))


def verdict_per_id_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One verdict per replied id."""
    return verdict_per_id(MessageTables(spark, data_dir).table("model_verdicts")).select(
        "id", "verdict", "n_replies", "fallback")


def failed_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoring requests that did not answer with status 200."""
    replies = MessageTables(spark, data_dir).table("model_verdicts")
    return (replies.where(F.col("reply_status") != 200)
            .groupBy("group_no")
            .agg(F.min("reply_status").alias("reply_status"),
                 F.count(F.lit(1)).alias("n_rows"),
                 F.count_distinct("id").alias("n_ids"),
                 F.min("replied_at").alias("first_replied_at")))


def conflicting_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids answered both hateful and not hateful by status-200 replies."""
    replies = MessageTables(spark, data_dir).table("model_verdicts")
    return (replies.where(F.col("reply_status") == 200)
            .groupBy("id")
            .agg(F.count(F.lit(1)).alias("n_replies"),
                 F.count_if(F.col("is_hateful") == 1).alias("n_hateful"),
                 F.count_if(F.col("is_hateful") == 0).alias("_n_not"))
            .where((F.col("n_hateful") > 0) & (F.col("_n_not") > 0))
            .drop("_n_not"))


def erased_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages whose incoming label 1 a verdict turned into 0."""
    t = MessageTables(spark, data_dir)
    labelled = label_messages(t.messages(), t.verdicts(), extra=("fallback",))
    return (labelled.where((F.col("incoming_is_hateful") == 1) & (F.col("is_hateful") == 0))
            .select("id", "user", "source", "fallback"))


def unanswered_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages sent for scoring whose id got no reply at all."""
    t = MessageTables(spark, data_dir)
    replied = t.table("model_verdicts").select("id")
    sent = t.messages().where(F.col("id").isNotNull() & F.col("text").isNotNull())
    return sent.join(replied, "id", "left_anti").select("id", "user", "source")


def orphan_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reply rows whose id no message carries."""
    t = MessageTables(spark, data_dir)
    ids = t.messages().where(F.col("id").isNotNull()).select("id")
    return (t.table("model_verdicts").join(ids, "id", "left_anti")
            .select("group_no", "id", "reply_status", "is_hateful"))


def _every_route(counts: DataFrame) -> DataFrame:
    """Counts per route, with zeros for a route that has no rows."""
    routes = counts.sparkSession.createDataFrame([(FILE,), (FEED,)], "source string")
    return routes.join(counts, "source", "left").na.fill(0)


def verdict_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per route: messages sent, answered, answered only by failed requests,
    and unanswered."""
    t = MessageTables(spark, data_dir)
    sent = t.messages().where(F.col("id").isNotNull() & F.col("text").isNotNull())
    covered = label_messages(sent, t.verdicts(), extra=("fallback",))
    return _every_route(covered.groupBy("source").agg(
        F.count(F.lit(1)).alias("n_sent"),
        F.count_if(F.col("detected_is_hateful").isNotNull() & ~F.col("fallback")).alias("answered"),
        F.count_if(F.col("fallback")).alias("fallback_only"),
        F.count_if(F.col("detected_is_hateful").isNull()).alias("unanswered")))


def label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per pair of incoming label and used verdict."""
    labelled = MessageTables(spark, data_dir).labelled()
    return (labelled.groupBy("incoming_is_hateful", "detected_is_hateful")
            .agg(F.count(F.lit(1)).alias("n_rows")))


def per_source_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per route and final label."""
    labelled = MessageTables(spark, data_dir).labelled()
    return labelled.groupBy("source", "is_hateful").agg(F.count(F.lit(1)).alias("n_rows"))


def file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered message file with arrivals and size."""
    from chatguard.operators.quality import file_inventory as inventory
    return inventory(MessageTables(spark, data_dir).table("chat_messages"))


def message_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dirty values per message route."""
    from chatguard.operators.quality import message_quality
    return _every_route(message_quality(MessageTables(spark, data_dir).messages()))


def repeated_message_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids carried by more than one file row, with their number of versions."""
    from chatguard.operators.quality import repeated_ids
    return repeated_ids(MessageTables(spark, data_dir).files())


def approx_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent words, estimated by a mergeable sketch."""
    from chatguard.operators.sketches import approx_top_words as top
    t = MessageTables(spark, data_dir)
    return top(S.drop_stop_words(S.tokenize(t.messages(), keep=()), t.stop_words()))


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most active users, estimated by a mergeable sketch."""
    from chatguard.operators.sketches import approx_top_users
    return approx_top_users(MessageTables(spark, data_dir).messages())


def scoring_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The request bodies the scoring service receives for all messages."""
    from chatguard.operators.classify import request_bodies
    return request_bodies(MessageTables(spark, data_dir).messages())


def classify_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message scored by the in-process stand-in model through the
    request path, reduced to one verdict per id."""
    from chatguard.operators.classify import InProcessModel, LexiconModel, score_replies
    replies = score_replies(MessageTables(spark, data_dir).messages(), InProcessModel(LexiconModel()))
    return verdict_per_id(replies).select("id", F.col("verdict").alias("is_hateful"), "fallback")


def hourly_hate_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per route and UTC hour of arrival: messages, hateful messages and
    their share, to see when abuse peaks."""
    t = MessageTables(spark, data_dir)
    labelled = label_messages(t.timed_messages(), t.verdicts())
    hour = utc_hour(F.col("arrival")).alias("hour")
    return (labelled.groupBy("source", hour)
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("is_hateful") == 1).alias("n_hateful"))
            .withColumn("hateful_share", F.col("n_hateful") / F.col("n_rows")))


REPEAT_OFFENCES = 3


def repeat_offenders(spark: SparkSession, data_dir: str, min_hateful: int = REPEAT_OFFENCES) -> DataFrame:
    """Users with at least ``min_hateful`` hateful messages, with the share
    of all their messages, also those without id, that were hateful."""
    stats = MessageTables(spark, data_dir).labelled().groupBy("user").agg(
        F.count_if(F.col("is_hateful") == 1).alias("hateful_count"), F.count("id").alias("total_count"),
        (F.count_if(F.col("is_hateful") == 1) / F.count(F.lit(1))).alias("hateful_share"))
    return stats.where(F.col("hateful_count") >= min_hateful)


def user_first_offence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's first hateful message (by arrival, then route, id and
    text) and how many of the user's messages came before it, to see whether
    abuse starts at once or after a while."""
    t = MessageTables(spark, data_dir)
    return S.first_offences(label_messages(t.timed_messages(), t.verdicts()))


def user_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users who write under several spellings of one name, which differ only
    in case or in white space around it, with their joint counts."""
    return S.name_variants(S.user_stats(MessageTables(spark, data_dir).labelled()))


def hateful_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and word pairs of hateful messages, scored by how far they set
    them apart, to spot new insults and harmless words used as such."""
    from chatguard.operators.phrases import hateful_phrases as phrases
    t = MessageTables(spark, data_dir)
    return phrases(t.labelled(), t.stop_words())


def copied_message_raids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same text posted by several users within minutes of each other."""
    from chatguard.operators.raids import copied_message_raids as raids
    return raids(MessageTables(spark, data_dir).timed_messages())


def hateful_message_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each hateful message of the live feed with the five before and after it."""
    from chatguard.operators.context import with_context
    t = MessageTables(spark, data_dir)
    chat = label_messages(t.feed(), t.verdicts())
    return with_context(chat, F.col("is_hateful") == 1).select("frame_id", "received_at", "user", "text", "before", "after")
