"""A current copy of every table of a change feed, each with its own columns.

The newest state of every row is merged over micro-batches by :mod:`driftwood.streaming.history`;
only feed positions decide which state counts. ``publish`` turns the states into one Parquet
table per captured table. Columns and tables that first appear later are simply part of the
next publication.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.operators import mixed
from driftwood.operators.changes import TABLE
from driftwood.sinks.typed_tables import read_fields, write_tables
from driftwood.streaming.history import History
from driftwood.streaming.runner import run_batches


def _states(spark: SparkSession, log: str) -> History:
    return History(spark, log, mixed.newest_rows)


def follow(feed_stream: DataFrame, log: str, checkpoint: str, until_caught_up: bool = True):
    """Merge the row states of every micro-batch into ``log``."""
    states = _states(feed_stream.sparkSession, log)
    return run_batches(feed_stream, lambda batch, batch_id: states.add(batch_id, mixed.row_states(batch)), checkpoint, until_caught_up)


def publish(spark: SparkSession, log: str, folder: str) -> dict[str, str]:
    """Write every captured table below ``folder`` and return where each now lies; its row ids are in ``_row_id``."""
    states = _states(spark, log).total()
    return {} if states is None else write_tables(states.where("live").drop("live", "pos"), "after", folder)


def publish_result(spark: SparkSession, log: str, derive: Callable[[DataFrame], DataFrame], folder: str) -> str | None:
    """Write what ``derive`` makes of the newest row states below ``folder``; None before the first batch.

    It starts from the rows as they are now, so nothing of their earlier states can be left in
    it. Run it as often as the result has to be fresh; earlier results stay readable.
    """
    states = _states(spark, log).total()
    if states is None:
        return None
    written = f"{folder}/version={uuid.uuid4().hex[:12]}"
    derive(states).write.parquet(written)
    return written


def as_fields(spark: SparkSession, tables: dict[str, str]) -> DataFrame:
    """Published tables in one frame: a row per table, row and field that isn't NULL."""
    result = spark.createDataFrame([], f"{TABLE} string, row_id long, field string, value string")
    for table, path in tables.items():
        rows = read_fields(spark, path)
        if rows is not None:
            result = result.unionByName(rows.select(F.lit(table).alias(TABLE), "*").where(F.col("value").isNotNull()))
    return result
