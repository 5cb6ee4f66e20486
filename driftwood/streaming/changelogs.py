"""Changelogs of tables that gain and lose columns while they are captured.

Every micro-batch adds its events to a log. ``publish`` numbers each table's schema versions by
feed position and writes one changelog table per captured table. An event that arrives late, or
again, thus gives the same changelog as one in time, and new columns need no restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.operators import mixed
from driftwood.operators.changes import TABLE
from driftwood.schemas import MIXED_CHANGE_SCHEMA
from driftwood.sinks.typed_tables import read_fields, write_tables
from driftwood.streaming.ingest import folder_sink, read_batches
from driftwood.streaming.runner import run_batches

COLUMNS = f"{TABLE} string, pos long, seq int, kind string, row_id long, schema_version int, field string, value string"


def follow(feed_stream: DataFrame, log: str, checkpoint: str, until_caught_up: bool = True):
    """Add the events of every micro-batch to ``log``."""
    return run_batches(feed_stream, folder_sink(log), checkpoint, until_caught_up)


def publish(spark: SparkSession, log: str, folder: str) -> dict[str, str]:
    """Write every captured table's changelog below ``folder`` and return where each now lies.

    A changelog has the columns of all the table's versions, and ``_pos``, ``_seq``, ``_kind``,
    ``_row_id`` and ``_schema_version``. ``_fields`` lists the columns that the row had, which
    tells an empty field from one that the table lacked.
    """
    feed = read_batches(spark, log, MIXED_CHANGE_SCHEMA)
    rows = mixed.changelog(mixed.with_schema_version(feed))
    return write_tables(rows.withColumn("fields", F.transform("image", lambda f: f["name"])), "image", folder)


def as_fields(spark: SparkSession, tables: dict[str, str]) -> DataFrame:
    """Published changelogs in one frame: a row per changelog row and field that it had."""
    result = spark.createDataFrame([], COLUMNS)
    for table, path in tables.items():
        rows = read_fields(spark, path)
        if rows is not None:
            had = rows.where(F.array_contains("fields", F.col("field"))).drop("fields")
            result = result.unionByName(had.select(F.lit(table).alias(TABLE), "*"))
    return result
