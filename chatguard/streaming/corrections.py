"""Correcting what the moderation job has stored.

The message store is the truth: its rows are changed first, and the counts of
the batches they belong to are then taken anew from it.  A correction that
stops halfway can be run again, and running it twice changes nothing more.
Run corrections while the job is stopped.  They need a Parquet store.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatguard.operators import stats as S
from chatguard.operators.classify import Transport, score_replies
from chatguard.operators.labelling import ON_ERROR_KEEP, attach_verdicts, label_messages, sendable, verdict_per_id
from chatguard.schemas import STORED_FIELDS
from chatguard.session import scratch_path
from chatguard.streaming.moderation import ModerationJob
from chatguard.streaming.state import list_batch_ids, replace_batches

FAILED, UNANSWERED = "failed", "unanswered"


def due_messages(messages: DataFrame, replies: DataFrame) -> DataFrame:
    """Messages that no successful scoring request has answered, with the
    ``reason`` and the label they have for now as ``old_is_hateful``: 0 after a
    failed request, else the incoming label."""
    labelled = label_messages(messages, verdict_per_id(replies), extra=("fallback",))
    return (labelled.where(sendable() & F.coalesce("fallback", F.lit(True)))
            .withColumn("reason", F.when(F.col("fallback"), FAILED).otherwise(UNANSWERED))
            .withColumnRenamed("is_hateful", "old_is_hateful")
            .withColumnRenamed("incoming_is_hateful", "is_hateful").drop("detected_is_hateful", "fallback"))


def _change_batches(job: ModerationJob, affected: DataFrame, change: Callable[[DataFrame], DataFrame]) -> list[int]:
    """Apply ``change`` to the stored messages of all batches that ``affected``
    has rows of, then count these batches again."""
    batches = sorted(r["batch_id"] for r in affected.select("batch_id").distinct().collect())
    if not batches:
        return batches
    # The changed rows are written aside first, since they are read from the table they replace.
    aside = scratch_path(job.spark, "corrected-messages")
    change(job.stored_messages().where(F.col("batch_id").isin(batches))).select(*STORED_FIELDS, "batch_id").write.parquet(aside)
    replace_batches(job.spark.read.parquet(aside), job.store_path, batches)
    recount(job, batches)
    return batches


def recount(job: ModerationJob, batches: list[int]) -> None:
    """Take the user and word counts of ``batches`` anew from the stored messages."""
    stored = job.stored_messages().where(F.col("batch_id").isin(batches))
    job.users.recount(S.user_stats(stored, by=("batch_id",)), batches)
    job.words.recount(S.word_counts(stored, job.stop_words, by=("batch_id",)), batches)


def correct_labels(job: ModerationJob, verdicts: DataFrame) -> list[int]:
    """Give stored messages the label of their id in ``verdicts`` (``id,
    verdict``, one row per id).  No rows are added, other messages stay as they
    are, and the user totals follow.  Returns the batches that were changed."""
    ids = verdicts.select("id")
    affected = job.stored_messages().where(sendable()).join(ids, "id", "left_semi")

    def relabelled(messages: DataFrame) -> DataFrame:
        return attach_verdicts(messages, verdicts).withColumn("is_hateful", F.coalesce("detected_is_hateful", "is_hateful"))

    return _change_batches(job, affected, relabelled)


def rescore(job: ModerationJob, messages: DataFrame, replies: DataFrame, transport: Transport) -> DataFrame:
    """Send the due ones among ``messages`` to the model again and correct what
    the job has stored of them.

    Returns ``id, text, user, source, reason, old_is_hateful`` and the new
    ``is_hateful``, one row per due message.  If the new request fails too, the
    old label stays.  Messages that share an id share a verdict.
    """
    path = scratch_path(job.spark, "rescored")
    due_messages(messages, replies).write.parquet(f"{path}/due")
    due = job.spark.read.parquet(f"{path}/due")
    # The model is asked once; its answers serve the report, the store and the totals.
    verdict_per_id(score_replies(due, transport), ON_ERROR_KEEP).write.parquet(f"{path}/verdicts")
    verdicts = job.spark.read.parquet(f"{path}/verdicts").select("id", "verdict")
    correct_labels(job, verdicts)
    return (due.join(verdicts, "id", "left")
            .select("id", "text", "user", "source", "reason", "old_is_hateful",
                    F.coalesce("verdict", "old_is_hateful").alias("is_hateful")))


def store_differences(expected: DataFrame, stored: DataFrame) -> DataFrame:
    """Rows that are stored more or less often than expected, with ``n_expected``
    and ``n_stored``.  All stored columns count, and null equals null."""
    sides = [rows.select(*STORED_FIELDS, F.lit(here).alias("_stored")) for rows, here in ((expected, False), (stored, True))]
    return (sides[0].unionByName(sides[1]).groupBy(*STORED_FIELDS)
            .agg(F.count_if(~F.col("_stored")).alias("n_expected"), F.count_if("_stored").alias("n_stored"))
            .where(F.col("n_expected") != F.col("n_stored")))


def repair_store(job: ModerationJob, expected: DataFrame) -> DataFrame:
    """Make the message store hold the labelled messages ``expected``, after the
    stream was restarted without its checkpoint and stored some messages again
    and others never.

    Of surplus rows those in the earliest batches stay, missing rows join the
    newest batch, and the totals follow.  Repeats that ``expected`` holds stay.
    Returns what was wrong, see :func:`store_differences`.
    """
    path = scratch_path(job.spark, "store-differences")
    store_differences(expected, job.stored_messages()).write.parquet(path)
    wrong = job.spark.read.parquet(path)
    newest = F.lit(max(list_batch_ids(job.spark, job.store_path), default=0))
    missing = wrong.where(F.col("n_expected") > F.col("n_stored"))

    def mended(messages: DataFrame) -> DataFrame:
        # Equal rows are counted per batch, so however many there are, none need to meet in one task.
        # What is wrong comes without a batch and so before all batches of its row.
        before = (Window.partitionBy(*STORED_FIELDS).orderBy(F.col("batch_id").asc_nulls_first())
                  .rowsBetween(Window.unboundedPreceding, -1))
        expected_times = F.max("n_expected").over(before)
        left = expected_times - F.coalesce(F.sum("_held").over(before), F.lit(0))
        held = (messages.groupBy(*STORED_FIELDS, "batch_id").agg(F.count(F.lit(1)).alias("_held"))
                .unionByName(wrong.select(*STORED_FIELDS, "n_expected"), allowMissingColumns=True)
                .select(*STORED_FIELDS, "batch_id",
                        F.when(expected_times.isNull(), F.col("_held"))
                        .otherwise(F.least("_held", F.greatest(left, F.lit(0)))).alias("_times"))
                .where(F.col("batch_id").isNotNull()))
        added = missing.select(*STORED_FIELDS, newest.alias("batch_id"), (F.col("n_expected") - F.col("n_stored")).alias("_times"))
        return (held.unionByName(added).withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("_times").cast("int"))))
                .drop("_times", "_copy"))

    # Only the batches are asked for, so digests do: a chance match adds a batch in which nothing changes.
    digest = F.xxhash64(*STORED_FIELDS).alias("_digest")
    surplus = (job.stored_messages().select(digest, "batch_id")
               .join(wrong.where(F.col("n_stored") > F.col("n_expected")).select(digest), "_digest", "left_semi"))
    _change_batches(job, surplus.select("batch_id").unionByName(missing.select(newest.alias("batch_id"))), mended)
    return wrong


def erase_user(job: ModerationJob, user: str) -> list[int]:
    """Remove every trace of ``user``, an exact name, from the message store,
    the totals and the published snapshots.

    All of them then equal those of a job that never saw the user's messages.
    The erasure is noted first, so a batch that is replayed later leaves the
    user's messages out as well; messages in new batches count again.  Frames set
    apart because they did not decode name no user and stay.  Returns the
    batches that held messages of the user.
    """
    stored = job.stored_messages()
    newest = max(list_batch_ids(job.spark, job.store_path), default=-1)
    (job.spark.createDataFrame([(user, newest)], "user string, last_batch bigint").coalesce(1)
     .write.mode("append").parquet(job.erasures_path))
    # Batches whose counts still name the user count as affected too: an erasure may have stopped halfway.
    counted = job.spark.read.parquet(job.users.added)
    affected = stored.select("user", "batch_id").unionByName(counted.select("user", "batch_id")).where(F.col("user") == user)
    batches = _change_batches(job, affected, lambda messages: messages.where(~F.col("user").eqNullSafe(F.lit(user))))
    if batches:
        published = job.snapshots().where(F.col("batch_id") >= batches[0]).select("batch_id", "timestamp").collect()
        for batch_id, time in sorted(map(tuple, published)):
            job.publish(job.stored_messages().where(F.col("batch_id") == batch_id), batch_id, F.lit(f"{time}Z").cast("timestamp"))
    return batches
