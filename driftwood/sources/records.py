"""Bounded frames from records held by the caller."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def from_records(spark: SparkSession, records: Iterable | DataFrame, schema: T.StructType) -> DataFrame:
    """A typed frame of ``records`` in the declared ``schema``.

    ``records`` may be a small local collection (tuples, dicts or Rows, shipped with the
    plan) or a DataFrame of records of any compatible types, which is cast field by field
    on the executors so that no records pass through the driver.
    """
    if isinstance(records, DataFrame):
        return records.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    return spark.createDataFrame(list(records), schema)
