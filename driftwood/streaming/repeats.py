"""Drops producer retries from a topic stream when they come soon after the message they repeat.

What was kept lately is carried from batch to batch. Each topic partition has a clock, its newest
timestamp, and a message is forgotten once its partition's clock is so far ahead that no copy can
match. So a partition that falls behind the others still finds its copies, which a watermark
over the whole stream would not allow.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftwood.operators import events as E
from driftwood.streaming.history import History
from driftwood.streaming.runner import run_batches

PARTITION = ["topic", "partition"]


def recent(rows: DataFrame, seconds: int) -> DataFrame:
    """The last kept copy of every message that a later one may still match.

    ``rows`` has ``topic``, ``partition``, ``copy``, ``offset``, ``at`` and ``clock``, the newest
    timestamp of the partition when the row was written.
    """
    last = rows.groupBy(*E.COPY_OF).agg(F.max("offset").alias("offset"), F.max_by("at", "offset").alias("at"))
    clocks = rows.groupBy(*PARTITION).agg(F.max("clock").alias("clock"))
    return last.join(F.broadcast(clocks), PARTITION).where(F.col("at") >= F.col("clock") - F.make_dt_interval(secs=F.lit(seconds)))


def worth_keeping(found: DataFrame, seconds: int) -> DataFrame:
    """The rows for :func:`recent` from what ``without_quick_repeats`` found in a batch.

    A batch may span hours, so most of its messages are too old to be matched by its end. They are
    left out here, before anything is shuffled. Two kinds stay until they are merged: copies of a
    message kept before, which must replace it, and each partition's last one, which carries the clock.
    The clocks are one row per topic partition, however many messages there are, so they are broadcast.
    """
    last = F.try_element_at("kept", F.lit(-1))
    newest = F.max("newest")
    clocks = found.groupBy(*PARTITION).agg(F.timestamp_micros(newest).alias("clock"), F.least(newest, F.max(last["at"])).alias("until"))
    kept = found.where(F.size("kept") > 0).select(*E.COPY_OF, last["offset"].alias("offset"), last["at"].alias("at"), "known")
    fresh = kept.join(F.broadcast(clocks), PARTITION).where(F.col("known") | (F.col("at") >= F.col("until") - seconds * 1_000_000))
    return fresh.select(*E.COPY_OF, "offset", F.timestamp_micros("at").alias("at"), "clock")


def drop_quick_repeats(messages: DataFrame, write_batch: Callable[[DataFrame, str], None], checkpoint: str,
                       seconds: int = 60, disorder: int = 60, until_caught_up: bool = True):
    """Hand ``write_batch`` every message but those that repeat one kept at most ``seconds`` before or after.

    ``disorder`` is how far timestamps may run back within a topic partition, in seconds.
    """
    state = History(messages.sparkSession, f"{checkpoint.rstrip('/')}_kept", lambda rows: recent(rows, seconds + disorder))

    def each(batch: DataFrame, batch_id: str) -> None:
        before = state.before(batch_id)
        last_kept = None if before is None else recent(before, seconds + disorder).select(*E.COPY_OF, "at")
        found = E.without_quick_repeats(batch, seconds, last_kept).persist()
        fresh = worth_keeping(found, seconds + disorder).persist()
        try:
            rows = found.select("key", "value", *PARTITION, F.inline("kept"))
            write_batch(rows.select("key", "value", *PARTITION, "offset", F.timestamp_micros("at").alias("timestamp")), batch_id)
            state.add(batch_id, fresh)
        finally:
            fresh.unpersist()
            found.unpersist()

    return run_batches(messages, each, checkpoint, until_caught_up)
