"""Named Parquet tables of the session's catalog as sinks, so that SQL can query what jobs load."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from driftwood.session import work_dir
from driftwood.sources.views import fit_to_sink
from driftwood.streaming.runner import exists, run_to_end


def _quoted(name: str) -> str:
    return f"`{name.replace('`', '``')}`"


def _literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def declare_table(spark: SparkSession, name: str, schema: T.StructType, location: str, partition_by: Sequence[str] = ()) -> None:
    """Make the folder ``location`` known as table ``name``, unless there is such a table already.

    Rows and partitions that earlier sessions loaded into the folder belong to the table.
    """
    columns = ", ".join(f"{_quoted(f.name)} {f.dataType.simpleString()}" for f in schema.fields)
    parts = f"PARTITIONED BY ({', '.join(map(_quoted, partition_by))})" if partition_by else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet {parts} LOCATION {_literal(location)}")
    if partition_by and exists(spark, location):
        spark.catalog.recoverPartitions(name)


def insert_stream(result: DataFrame, name: str, checkpoint: str, until_caught_up: bool = True) -> StreamingQuery:
    """Append a streaming query's result to a declared table, each row exactly once.

    Columns match by position. Only streams may write to such a table: readers go by the
    stream's own list of committed files.
    """
    spark = result.sparkSession
    writer = fit_to_sink(result, spark.table(name).schema).writeStream.outputMode("append")
    query = run_to_end(writer, checkpoint, until_caught_up, table=name)
    spark.catalog.refreshTable(name)
    return query


def replace_partitions(rows: DataFrame, name: str, column: str, values: Collection[str]) -> None:
    """Replace the partitions of a table whose ``column`` is one of ``values``, and nothing else.

    The new rows are computed in full before the table is touched, so bad input leaves it as it
    was. A partition for which there are none is emptied. A run that failed can be repeated.
    """
    spark = rows.sparkSession
    staged = work_dir(spark, "replacement")
    rows.where(F.col(column).cast("string").isin(*values)).write.partitionBy(column).parquet(staged)
    new = spark.read.schema(rows.schema).parquet(staged)
    others = [F.col(c) for c in spark.table(name).columns if c != column]
    for value in sorted(set(values)):
        # A fixed partition is overwritten alone, in whatever mode the session overwrites tables.
        part = new.where(F.col(column) == F.lit(value).cast(rows.schema[column].dataType)).select(*others)
        spark.sql(f"INSERT OVERWRITE {name} PARTITION ({_quoted(column)} = {_literal(value)}) SELECT * FROM {{part}}", part=part)
    spark.catalog.refreshTable(name)
