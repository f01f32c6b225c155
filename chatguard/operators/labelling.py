"""From model replies to final labels.

The model answers in requests of up to 1,000 messages.  A reply row carries
the request's HTTP status; a failed request (any status but 200) counts as
"not hateful" for all its rows by default, and those rows are flagged.  The
replies are reduced to one verdict per message id before they meet the
messages, so an id that was answered several times never multiplies message
rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OK = 200

# What a failed request means for the labels of its messages.
ON_ERROR_ZERO = "zero"   # verdict 0, flagged; a verdict overrides the incoming label
ON_ERROR_KEEP = "keep"   # no verdict; the incoming label stays
ON_ERROR_FAIL = "fail"   # the job fails


def fallback_verdicts(replies: DataFrame) -> DataFrame:
    """One verdict per reply row: the model's answer for status 200, else 0
    with ``fallback`` set.  Each request is handled on its own."""
    ok = F.col("reply_status") == OK
    return replies.select(
        "group_no", "id",
        F.when(ok, F.col("is_hateful")).otherwise(F.lit(0)).cast("int").alias("is_hateful"),
        (~ok).alias("fallback"))


def verdict_per_id(replies: DataFrame, on_error: str = ON_ERROR_ZERO) -> DataFrame:
    """Reduce replies to ``id, verdict, n_replies, fallback``, one row per id.

    With ``on_error='zero'`` the verdict is 1 if any status-200 reply of the
    id says 1, else 0; ``fallback`` marks ids with no status-200 reply.  With
    ``'keep'`` rows of failed requests are ignored, so ids answered only by
    failed requests get no verdict.  ``'fail'`` raises on the first failed
    request when the result is computed.
    """
    ok = F.col("reply_status") == OK
    if on_error == ON_ERROR_KEEP:
        replies = replies.where(ok)
    elif on_error == ON_ERROR_FAIL:
        replies = replies.withColumn(
            "reply_status",
            F.when(ok, F.col("reply_status")).otherwise(
                F.raise_error(F.concat(F.lit("scoring request failed with status "),
                                       F.col("reply_status").cast("string")))))
    elif on_error != ON_ERROR_ZERO:
        raise ValueError(f"unknown on_error policy: {on_error!r}")
    hateful = F.when(ok & (F.col("is_hateful") == 1), 1).otherwise(0)
    return replies.groupBy("id").agg(
        F.max(hateful).alias("verdict"),
        F.count(F.lit(1)).alias("n_replies"),
        (~F.bool_or(F.coalesce(ok, F.lit(False)))).alias("fallback"))


def sendable(messages: DataFrame | None = None) -> Column:
    """Messages the model scores: those with an id and a text."""
    return F.col("id").isNotNull() & F.col("text").isNotNull()


def attach_verdicts(messages: DataFrame, verdicts: DataFrame,
                    extra: tuple[str, ...] = ()) -> DataFrame:
    """Left join the per-id verdict onto messages as ``detected_is_hateful``.

    ``verdicts`` has one row per id (``id, verdict`` and any ``extra``
    columns).  Messages without id or text take no verdict.  Their join key
    is spread by a hash of the row instead of all landing on the null key, so
    a mass of unsendable rows cannot pile into one task; a flag column keeps
    them from ever matching.  Unanswered messages stay, and verdicts for ids
    no message carries add nothing.  Spark chooses a broadcast or a
    sort-merge join from the verdict side's measured size.
    """
    can_match = sendable()
    # Spread on columns labelling reads anyway, so column pruning still applies.
    spread_cols = [c for c in ("id", "text", "user", "is_hateful") if c in messages.columns]
    spread = F.concat(F.lit("#"), F.xxhash64(*[F.col(c) for c in spread_cols]).cast("string"))
    left = (messages
            .withColumn("_vk_ok", can_match)
            .withColumn("_vk", F.when(can_match, F.col("id")).otherwise(spread)))
    right = verdicts.select(F.col("id").alias("_vk"), F.lit(True).alias("_vk_ok"),
                            F.col("verdict").cast("int").alias("detected_is_hateful"), *extra)
    return left.join(right, ["_vk", "_vk_ok"], "left").drop("_vk", "_vk_ok")


def resolve_label(df: DataFrame) -> DataFrame:
    """The final label: the verdict when there is one, else the incoming label.

    The incoming label is kept as ``incoming_is_hateful``.  A verdict
    overrides the incoming label, also from 1 to 0; values such as 2 or null
    pass through when no verdict applies.
    """
    return (df.withColumnRenamed("is_hateful", "incoming_is_hateful")
            .withColumn("is_hateful", F.coalesce(F.col("detected_is_hateful"),
                                                 F.col("incoming_is_hateful")).cast("int")))


def label_messages(messages: DataFrame, verdicts: DataFrame,
                   extra: tuple[str, ...] = ()) -> DataFrame:
    """Attach verdicts and resolve the final label in one step."""
    return resolve_label(attach_verdicts(messages, verdicts, extra))


def hateful_only(labelled: DataFrame) -> DataFrame:
    """Messages whose final label is exactly 1."""
    return labelled.where(F.col("is_hateful") == 1)
