"""Word jobs over the text topic: tokens, totals, running totals, sketches and streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.operators import words as W
from driftwood.plans import tables
from driftwood.session import work_dir
from driftwood.sinks.topic import TopicSink, publish, published_values, read_published
from driftwood.sources.topic import TopicSource, read_topic_stream, values_as_strings
from driftwood.streaming import words as SW
from driftwood.streaming.ingest import folder_sink, load_exactly_once


def _stream(spark: SparkSession, tables_dir: str, source: TopicSource | None, max_files_per_trigger: int | None) -> DataFrame:
    """The given topic, or the text topic of the tables folder, from its start."""
    return read_topic_stream(spark, source or tables.text_topic(tables_dir), max_files_per_trigger=max_files_per_trigger)


def word_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per token occurrence with its message's coordinates and position."""
    return W.word_tokens(tables.text_messages(spark, tables_dir))


def word_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every word across all text messages."""
    return W.word_totals(word_tokens(spark, tables_dir).select("word"))


def word_count_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``word count`` text message per distinct word."""
    return W.count_messages(word_totals(spark, tables_dir))


def running_word_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running total for every word occurrence."""
    return W.running_word_totals(word_tokens(spark, tables_dir))


def approx_distinct_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct words."""
    return W.approx_distinct_words(word_tokens(spark, tables_dir).select("word"))


def approx_frequent_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words holding at least 0.1% of all tokens, from bounded per-partition summaries."""
    return W.approx_frequent_words(word_tokens(spark, tables_dir).select("word"))


def topic_values_as_strings(spark: SparkSession, tables_dir: str, source: TopicSource | None = None, base: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the text topic from its start and keep each value decoded as text."""
    base = base or work_dir(spark, "topic-values")
    stream = values_as_strings(_stream(spark, tables_dir, source, max_files_per_trigger))
    load_exactly_once(stream, f"{base}/out", f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/out")


def word_totals_stream_update(spark: SparkSession, tables_dir: str, source: TopicSource | None = None, base: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-word totals kept in streaming state, emitted in update mode; the last total wins."""
    base = base or work_dir(spark, "word-updates")
    updates = SW.total_updates(_stream(spark, tables_dir, source, max_files_per_trigger))
    SW.write_updates(updates, f"{base}/updates", f"{base}/checkpoint")
    return SW.latest_totals(spark, f"{base}/updates")


def running_word_totals_stream(spark: SparkSession, tables_dir: str, source: TopicSource | None = None, base: str | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Running totals per occurrence from a checkpointed stream."""
    base = base or work_dir(spark, "running-words")
    SW.running_totals(_stream(spark, tables_dir, source, max_files_per_trigger), folder_sink(f"{base}/out"), f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/out").select("word", "running_count")


def running_word_count_topic(spark: SparkSession, tables_dir: str, sink: TopicSink | None = None, source: TopicSource | None = None,
                             base: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the text topic, count words running, publish one ``word k`` per occurrence."""
    base = base or work_dir(spark, "running-word-topic")
    sink = sink or TopicSink(topic="word_counts", path=f"{base}/topic")

    def each(running: DataFrame, batch_id: str) -> None:
        publish(W.running_count_messages(running), sink, batch_id=batch_id)

    SW.running_totals(_stream(spark, tables_dir, source, max_files_per_trigger), each, f"{base}/checkpoint")
    return published_values(spark, sink)


def publish_strings_to_topic(spark: SparkSession, tables_dir: str, sink: TopicSink | None = None) -> DataFrame:
    """Publish every text message value, decoded, as a keyless message; read the topic back."""
    sink = sink or TopicSink(topic="strings", path=work_dir(spark, "strings-topic"))
    values = values_as_strings(tables.text_messages(spark, tables_dir)).select("value")
    publish(values, sink)
    return read_published(spark, sink).select(F.col("value").cast("string").alias("value"))
