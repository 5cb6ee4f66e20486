"""Change feeds and table snapshots.

Spark has no binlog reader, so capture starts from a change feed delivered to a topic or
to files (change frame) and from full snapshots of the captured tables, each tagged with
the feed position it reflects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from driftwood.schemas import CHANGE_SCHEMA, SNAPSHOT_SCHEMA
from driftwood.sources.files import parquet_stream


def read_feed(spark: SparkSession, path: str, schema: StructType = CHANGE_SCHEMA) -> DataFrame:
    """Batch read of a change feed stored as Parquet change frames."""
    return spark.read.schema(schema).parquet(path)


def read_feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                     schema: StructType = CHANGE_SCHEMA) -> DataFrame:
    """Streaming read of a change feed folder (or single-file table)."""
    return parquet_stream(spark, path, schema, max_files_per_trigger)


def read_snapshots(spark: SparkSession, path: str) -> DataFrame:
    """Snapshots of captured tables: snapshot_pos, source_table and the row columns."""
    return spark.read.schema(SNAPSHOT_SCHEMA).parquet(path)
