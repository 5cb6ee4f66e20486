"""Readers for the named input tables of a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from driftwood.schemas import MIXED_CHANGE_SCHEMA, PERSON_SCHEMA
from driftwood.session import table_path
from driftwood.sources import changes as feeds
from driftwood.sources.topic import TopicSource, read_topic


def behavior_topic(tables_dir: str) -> TopicSource:
    """The behaviour-event topic of a tables folder."""
    return TopicSource(path=table_path(tables_dir, "behavior_messages"), topic="user_behavior")


def app_topic(tables_dir: str) -> TopicSource:
    """The app's behaviour-event topic of a tables folder."""
    return TopicSource(path=table_path(tables_dir, "app_messages"), topic="app_behavior")


def canal_topic(tables_dir: str) -> TopicSource:
    """The topic of Canal change messages of a tables folder."""
    return TopicSource(path=table_path(tables_dir, "canal_messages"), topic="canal")


def text_topic(tables_dir: str) -> TopicSource:
    """The free-text topic of a tables folder."""
    return TopicSource(path=table_path(tables_dir, "text_messages"), topic="sentences")


def behavior_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch read of the behaviour-event topic."""
    return read_topic(spark, behavior_topic(tables_dir))


def text_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch read of the free-text topic."""
    return read_topic(spark, text_topic(tables_dir))


def change_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch read of the change feed."""
    return feeds.read_feed(spark, table_path(tables_dir, "change_events"))


def change_feed_path(tables_dir: str) -> str:
    """Location of the change feed, for streaming reads."""
    return table_path(tables_dir, "change_events")


def mixed_feed_path(tables_dir: str) -> str:
    """Location of the change feed whose tables have different columns."""
    return table_path(tables_dir, "mixed_change_events")


def mixed_change_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch read of that feed."""
    return feeds.read_feed(spark, mixed_feed_path(tables_dir), MIXED_CHANGE_SCHEMA)


def table_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch read of the captured tables' snapshots."""
    return feeds.read_snapshots(spark, table_path(tables_dir, "table_snapshots"))


def persons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch read of the person records."""
    return spark.read.schema(PERSON_SCHEMA).parquet(table_path(tables_dir, "persons"))
