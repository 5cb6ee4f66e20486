"""Starting, finishing and resuming streaming queries, and small file-system helpers."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

# The interval between micro-batches of a continuously running job.
DEFAULT_INTERVAL = "5 seconds"


def start(writer: DataStreamWriter, checkpoint: str, until_caught_up: bool = True,
          interval: str = DEFAULT_INTERVAL, table: str | None = None) -> StreamingQuery:
    """Start a query on ``checkpoint``, into a named table if one is given.

    ``until_caught_up`` processes everything available now, in as many micro-batches as
    the source's rate limits make, then stops (a backfill or a scheduled run). Otherwise
    the query keeps running with one micro-batch every ``interval``. Either way a restart
    on the same checkpoint resumes where the last committed batch ended.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    if until_caught_up:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=interval)
    return writer.toTable(table) if table else writer.start()


def run_to_end(writer: DataStreamWriter, checkpoint: str, until_caught_up: bool = True,
               interval: str = DEFAULT_INTERVAL, table: str | None = None) -> StreamingQuery:
    """Start the query on ``checkpoint``.

    By default it processes all available input, waits for it and raises if the query
    failed. With ``until_caught_up=False`` it keeps running, one micro-batch every
    ``interval``, and the running query is returned for the caller to await or stop.
    """
    query = start(writer, checkpoint, until_caught_up=until_caught_up, interval=interval, table=table)
    if until_caught_up:
        query.awaitTermination()
    return query


def query_id(spark: SparkSession, checkpoint: str) -> str:
    """The id of the query that ``checkpoint`` belongs to: new for every new checkpoint, kept by restarts."""
    return json.loads(spark.read.text(f"{checkpoint.rstrip('/')}/metadata").first()[0])["id"]


def start_batches(rows: DataFrame, write: Callable[[DataFrame, str], None], checkpoint: str,
                  until_caught_up: bool = True, interval: str = DEFAULT_INTERVAL) -> StreamingQuery:
    """As :func:`run_batches`, but return at once, so that several queries can run side by side."""

    def each(batch: DataFrame, number: int) -> None:
        write(batch, f"{query_id(batch.sparkSession, checkpoint)}-{number}")

    return start(rows.writeStream.foreachBatch(each), checkpoint, until_caught_up, interval)


def run_batches(rows: DataFrame, write: Callable[[DataFrame, str], None], checkpoint: str,
                until_caught_up: bool = True, interval: str = DEFAULT_INTERVAL) -> StreamingQuery:
    """Hand every micro-batch to ``write`` with a name of its own.

    The name joins the query's id and the batch's number. A replayed batch has the same
    name, and no batch of another query into the same target ever does.
    """
    query = start_batches(rows, write, checkpoint, until_caught_up, interval)
    if until_caught_up:
        query.awaitTermination()
    return query


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system."""
    fs, p = _fs(spark, path)
    return fs.exists(p)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file (and its parent folders)."""
    fs, p = _fs(spark, path)
    fs.create(p, True).close()


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the immediate subfolders of ``path`` (empty if it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def complete_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the subfolders whose write has ended."""
    return [name for name in subfolders(spark, path) if exists(spark, f"{path}/{name}/_SUCCESS")]
