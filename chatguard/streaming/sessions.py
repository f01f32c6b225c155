"""Sessions of the live feed, kept up to date as frames arrive.

Each micro-batch stores only the stretches of time it has messages of.  Reading
merges them, so a late frame always counts, and one that fills a pause joins the
sessions on both sides.  The result depends neither on the order of frames nor
on how they were batched, and a replayed batch replaces its own rows.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from chatguard.operators.sessions import GAP_SECONDS, SESSION_SCHEMA, merge_sessions, partial_sessions
from chatguard.sources.feed import decode_frames, inbound_only
from chatguard.streaming.state import RunningTotals


class SessionJob:
    """Labels the feed's inbound messages with ``scorer`` and keeps the users'
    sessions under ``out_dir``."""

    def __init__(self, spark: SparkSession, out_dir: str, scorer, gap_seconds: int = GAP_SECONDS, fold_every: int = 20):
        self.gap_seconds = gap_seconds
        self.scorer = scorer
        self.totals = RunningTotals(spark, f"{out_dir.rstrip('/')}/sessions", SESSION_SCHEMA,
                                    partial(merge_sessions, gap_seconds=gap_seconds), fold_every)
        scorer.prepare(f"{out_dir.rstrip('/')}/verdicts")

    def process_batch(self, frames: DataFrame, batch_id: int) -> None:
        labelled = self.scorer.label(inbound_only(decode_frames(frames)))
        self.totals.add(partial_sessions(labelled, gap_seconds=self.gap_seconds), batch_id)

    def start(self, frames: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        writer = frames.writeStream.foreachBatch(self.process_batch).option("checkpointLocation", checkpoint)
        if available_now:
            writer = writer.trigger(availableNow=True)
        return writer.start()

    def sessions(self) -> DataFrame:
        """One row per session so far."""
        return self.totals.current()
