"""Named, typed tables over sources and sinks.

A source becomes a session view with declared column names and types, so SQL runs on it
(a view over a streaming source stays streaming). A sink is a declared schema: a query
result is fitted to it by column position, as ``INSERT INTO sink SELECT ...`` does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def declare_view(spark: SparkSession, name: str, source: DataFrame, schema: T.StructType) -> DataFrame:
    """Register ``source`` as view ``name`` with the declared columns, cast by name."""
    typed = source.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    typed.createOrReplaceTempView(name)
    return typed


def fit_to_sink(result: DataFrame, sink_schema: T.StructType) -> DataFrame:
    """A query result shaped for a declared sink: columns matched by position and cast."""
    if len(result.columns) != len(sink_schema.fields):
        raise ValueError(
            f"query returns {len(result.columns)} columns, sink declares {len(sink_schema.fields)}"
        )
    return result.select(
        *[F.col(c).cast(f.dataType).alias(f.name) for c, f in zip(result.columns, sink_schema.fields)]
    )
