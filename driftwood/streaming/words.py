"""Word counts over a text topic stream, with no watermark and no state expiry.

* Update mode: each micro-batch emits the new total of every word it touched. The
  state store keeps one row per word forever (use the RocksDB provider when the
  vocabulary is large).
* Running totals: one row per token occurrence carrying how often its word has been
  seen so far. A batch's occurrences are numbered in chunks, as in a batch job, and go on
  from the totals of all earlier batches, which :mod:`driftwood.streaming.history` keeps.
  So no task ever holds all of a frequent word, and no Python runs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.operators import words as W
from driftwood.streaming.history import History
from driftwood.streaming.runner import run_batches, run_to_end


def total_updates(messages: DataFrame) -> DataFrame:
    """Streaming word totals, meant for update output mode."""
    return W.word_totals(W.word_tokens(messages).select("word"))


def write_updates(updates: DataFrame, out_dir: str, checkpoint: str, until_caught_up: bool = True):
    """Run the update-mode totals; each batch's updates go to ``out_dir/batch_id=N``."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")

    return run_to_end(updates.writeStream.outputMode("update").foreachBatch(sink), checkpoint, until_caught_up)


def latest_totals(spark: SparkSession, out_dir: str, key: str = "word", value: str = "count") -> DataFrame:
    """The last total emitted for every key across all update batches."""
    updates = spark.read.parquet(out_dir)
    return updates.groupBy(key).agg(F.max_by(value, "batch_id").alias(value))


def _sum_counts(totals: DataFrame) -> DataFrame:
    return totals.groupBy("word").agg(F.sum("count").alias("count"))


def running_totals(messages: DataFrame, write_batch: Callable[[DataFrame, str], None], checkpoint: str,
                   until_caught_up: bool = True):
    """Hand every batch's token occurrences with their running totals to ``write_batch``.

    A replayed batch gives the same rows under the same name.
    """
    history = History(messages.sparkSession, f"{checkpoint.rstrip('/')}_totals", _sum_counts)

    def each(batch: DataFrame, batch_id: str) -> None:
        tokens, before = W.word_tokens(batch).persist(), history.before(batch_id)
        try:
            write_batch(W.running_word_totals(tokens, before=None if before is None else _sum_counts(before)), batch_id)
            history.add(batch_id, W.word_totals(tokens))
        finally:
            tokens.unpersist()

    return run_batches(messages, each, checkpoint, until_caught_up)
