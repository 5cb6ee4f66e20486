"""Word tokens, totals and running totals over text messages.

Word frequencies are highly skewed: one word can hold a large share of all tokens. The
totals therefore aggregate with map-side partial counts, and running totals never put a
whole word into one task: occurrences are numbered inside bounded chunks of each topic
partition, and a per-word prefix sum over the (small) chunk totals supplies each chunk's
starting count.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from driftwood.functions.render import count_message
from driftwood.functions.text import decoded, tokens
from driftwood.session import checkpointed, ship_package


def word_tokens(messages: DataFrame, value: str = "value") -> DataFrame:
    """One row per token: topic, partition, offset, position (0-based) and word."""
    return messages.select(
        "topic",
        "partition",
        "offset",
        F.posexplode(tokens(decoded(value))).alias("position", "word"),
    )


def words_of_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """One ``word`` row per token of a frame of text lines."""
    return lines.select(F.explode(tokens(F.col(value))).alias("word"))


def word_totals(words: DataFrame) -> DataFrame:
    """``word``, ``count``: occurrences per word (partial counts before the shuffle)."""
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def count_messages(totals: DataFrame) -> DataFrame:
    """``word count`` text messages from word totals."""
    return totals.select(count_message(F.col("word"), F.col("count")).alias("value"))


def running_word_totals(tokens_df: DataFrame, chunk_messages: int = 1 << 16, before: DataFrame | None = None) -> DataFrame:
    """Running total per token occurrence.

    Within one topic partition the totals rise with (offset, position); partitions are
    taken in (topic, partition) order. Occurrences are numbered inside each (word,
    partition, chunk of ``chunk_messages`` offsets), so no task ever holds more than one
    chunk's occurrences of a word, however hot the word is. A per-word prefix sum over
    the chunk sizes (one row per chunk) then shifts each chunk to its starting count.

    Totals go on from those in ``before`` (``word``, ``count``), if given.

    The text is scanned and shuffled once: the chunk sizes are read from the same
    windowed shuffle output that carries the occurrences.
    """
    # Non-nullable keys, (topic, partition) as one struct and the chunk number, keep the
    # join from inferring a NOT NULL filter on one side only. They follow from the other
    # columns, so the shuffle deals rows out by them without carrying them.
    keys = ["word", "_source", "_chunk"]
    source = F.struct("topic", "partition")
    chunk = F.coalesce(F.floor(F.col("offset") / F.lit(chunk_messages)), F.lit(-1))
    dealt = tokens_df.select("topic", "partition", "offset", "position", "word").repartition("word", source, chunk)
    chunked = dealt.select("word", "offset", "position", source.alias("_source"), chunk.alias("_chunk"))
    # Both sides of the join below derive from one window over one shuffle, which Spark
    # computes once and reuses; the big side's partitioning and sort order already
    # satisfy a sort-merge join when the chunk sizes are too large to broadcast.
    inside = Window.partitionBy(*keys).orderBy("offset", "position")
    whole = inside.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranked = chunked.select(
        *keys, "offset", "position",
        F.row_number().over(inside).alias("rank"),
        F.count(F.lit(1)).over(whole).alias("n"),
    )
    earlier = Window.partitionBy("word").orderBy("_source", "_chunk").rowsBetween(
        Window.unboundedPreceding, -1
    )
    bases = ranked.where(F.col("rank") == 1).select(
        *keys, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base")
    )
    if before is not None:
        # Added to the chunks, not to the occurrences, of which a word may have very many.
        bases = bases.join(before.select("word", F.col("count").alias("_before")), "word", "left")
        bases = bases.select(*keys, (F.col("base") + F.coalesce("_before", F.lit(0))).alias("base"))
    return ranked.join(bases, keys).select(
        F.col("_source.topic").alias("topic"),
        F.col("_source.partition").alias("partition"),
        "offset", "position", "word",
        (F.col("base") + F.col("rank")).alias("running_count"),
    )


def running_count_messages(running: DataFrame) -> DataFrame:
    """``word k`` message per occurrence, k its running total."""
    return running.select(count_message(F.col("word"), F.col("running_count")).alias("value"))


def approx_distinct_words(words: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct words; memory is fixed by ``rsd``."""
    return words.agg(F.approx_count_distinct("word", rsd).cast("double").alias("distinct_words"))


# Misra-Gries summaries: each partition keeps at most ``capacity`` counters, so its
# estimates undercount by at most (tokens in partition) / (capacity + 1); summed over
# partitions the error stays within T / (capacity + 1).
_SUMMARY_SCHEMA = T.StructType(
    [T.StructField("word", T.StringType()), T.StructField("est", T.LongType())]
)


def _misra_gries(capacity: int):
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="int64")
        seen = 0
        for batch in batches:
            seen += len(batch)
            counts = batch["word"].value_counts()
            counters = counters.add(counts, fill_value=0).astype("int64")
            if len(counters) > capacity:
                cut = counters.nlargest(capacity + 1).iloc[-1]
                counters = counters[counters > cut] - cut
        out = pd.DataFrame({"word": counters.index.astype(object), "est": counters.values})
        # The row with a NULL word carries the partition's token count.
        marker = pd.DataFrame({"word": [None], "est": [seen]})
        yield pd.concat([out, marker], ignore_index=True)

    return summarise


def approx_frequent_words(
    words: DataFrame, support: float = 0.001, tolerance: float = 0.0001
) -> DataFrame:
    """Words with at least ``support`` of all tokens, with counts within ``tolerance``.

    Partitions summarise their tokens in bounded memory; only the summaries are
    shuffled. Every word at or above ``support`` is reported, none below
    ``support - tolerance``, and each estimate undercounts by at most half the tolerance.
    The merged summaries (at most ``capacity`` rows per input partition) are
    checkpointed once, so the token total and the report read them without summarising
    the text twice.
    """
    capacity = int(2 / tolerance)
    ship_package(words.sparkSession)
    summaries = words.select("word").mapInPandas(_misra_gries(capacity), _SUMMARY_SCHEMA)
    merged = checkpointed(summaries.groupBy("word").agg(F.sum("est").alias("est")))
    total = merged.where(F.col("word").isNull()).select(F.sum("est")).scalar()
    threshold = total * F.lit(support - tolerance / 2)
    return merged.where(F.col("word").isNotNull() & (F.col("est") >= threshold)).select(
        "word", F.col("est").cast("long").alias("est_count")
    )
