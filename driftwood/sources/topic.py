"""Topic readers.

A topic is either a Kafka topic (``format="kafka"``, with ``kafka.*`` options for
brokers, consumer group and SASL/Kerberos security) or a folder of topic messages stored
as Parquet with the columns of Spark's Kafka source. Both give the same frame, so every
operator downstream is transport-agnostic.

Start positions follow Kafka's: ``earliest``, per-partition offsets, or the first
offset at or after an instant. For Kafka they become ``startingOffsets`` /
``startingTimestamp`` and apply at the first start only; a restarted stream continues
from its checkpoint. On a folder they are a filter on ``offset``.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.functions.text import decoded
from driftwood.schemas import TOPIC_SCHEMA
from driftwood.sources.files import parquet_stream

TOPIC_COLUMNS = [f.name for f in TOPIC_SCHEMA.fields]


@dataclass
class TopicSource:
    """Where a topic lives and how to connect to it.

    ``path`` is a folder (or file) of Parquet topic messages; for Kafka leave it empty
    and set ``format="kafka"`` with ``topic`` and connection ``options`` such as
    ``kafka.bootstrap.servers``, ``kafka.group.id``, ``kafka.security.protocol`` and
    ``kafka.sasl.mechanism``.
    """

    path: str | None = None
    topic: str | None = None
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def _kafka_reader(self, reader):
        reader = reader.format("kafka").option("subscribe", self.topic)
        for k, v in self.options.items():
            reader = reader.option(k, v)
        return reader


def read_topic(spark: SparkSession, source: TopicSource, starting: str = "earliest") -> DataFrame:
    """Batch read of every message from ``starting`` (``earliest`` or a Kafka offsets JSON)."""
    if source.format == "kafka":
        return source._kafka_reader(spark.read).option("startingOffsets", starting).load()
    return spark.read.schema(TOPIC_SCHEMA).parquet(source.path)


def read_topic_stream(
    spark: SparkSession,
    source: TopicSource,
    starting: str = "earliest",
    max_files_per_trigger: int | None = None,
    max_offsets_per_trigger: int | None = None,
    starting_timestamp_ms: int | None = None,
) -> DataFrame:
    """Streaming read. ``starting`` applies at the first start only (Kafka semantics).

    For Kafka, ``starting_timestamp_ms`` starts every partition at its first offset whose
    timestamp is at or after that instant; on a folder use :func:`starts_at_instant`.
    """
    if source.format == "kafka":
        reader = source._kafka_reader(spark.readStream)
        if starting_timestamp_ms is not None:
            reader = reader.option("startingTimestamp", str(starting_timestamp_ms))
            # A partition without a message since then starts at its end instead of failing.
            reader = reader.option("startingOffsetsByTimestampStrategy", "latest")
        else:
            reader = reader.option("startingOffsets", starting)
        if max_offsets_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
        return reader.load()
    return parquet_stream(spark, source.path, TOPIC_SCHEMA, max_files_per_trigger)


def values_as_strings(messages: DataFrame) -> DataFrame:
    """topic, partition, offset and the value decoded as UTF-8; keys are ignored."""
    return messages.select("topic", "partition", "offset", decoded("value").alias("value"))


def kafka_offsets_json(starts: Mapping[tuple[str, int], int | str]) -> str:
    """Kafka ``startingOffsets`` JSON for per-partition starts; ``earliest`` is -2."""
    out: dict[str, dict[str, int]] = {}
    for (topic, part), start in starts.items():
        out.setdefault(topic, {})[str(part)] = -2 if start == "earliest" else int(start)
    return json.dumps(out)


# Most topic partitions a start table may list and still be broadcast to every task.
BROADCAST_STARTS_LIMIT = 100_000


def from_offsets(messages: DataFrame, starts: DataFrame) -> DataFrame:
    """Messages at or above their partition's start offset.

    ``starts`` (a small, materialised table) has columns topic, partition and ``start``
    (NULL meaning earliest); partitions not listed start at the earliest offset. It is
    broadcast when it lists at most ``BROADCAST_STARTS_LIMIT`` partitions, so a hot
    partition never lands in a single join task; beyond that the join is left to AQE,
    whose skew handling splits oversized partitions.
    """
    starts = starts.select("topic", "partition", "start")
    if starts.count() <= BROADCAST_STARTS_LIMIT:
        starts = F.broadcast(starts)
    joined = messages.join(starts, ["topic", "partition"], "left")
    return joined.where(F.col("start").isNull() | (F.col("offset") >= F.col("start"))).select(
        *messages.columns
    )


def starts_at_instant(messages: DataFrame, instant) -> DataFrame:
    """Per partition, the first offset whose timestamp is at or after ``instant``.

    Timestamps need not rise within a partition, so every offset after that first one is
    read, as Kafka's start-by-timestamp does. Partitions with no such message get a start
    past their end. Give ``instant`` with its offset (``2026-11-04 00:00:00+00:00``); text
    without one is read in the session time zone.
    """
    ts = F.lit(instant).cast("timestamp")
    return messages.groupBy("topic", "partition").agg(
        F.coalesce(
            F.min(F.when(F.col("timestamp") >= ts, F.col("offset"))), F.max("offset") + 1
        ).alias("start")
    )
