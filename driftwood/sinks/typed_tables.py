"""Row images as Parquet tables, one per captured table, each with that table's own typed columns.

A column that only ever holds numbers is a ``long``, any other a ``string``. Its name is the
field's, which its metadata also holds as ``field``. The row's other columns, such as its id or
position, stand beside them under names that start with an underscore.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.operators import mixed
from driftwood.operators.changes import TABLE


def stored_names(names: Sequence[str], reserved: Sequence[str] = ()) -> dict[str, str]:
    """A column name for every field; fields that differ in case only get numbers, as Parquet tables need."""
    taken, found = {name.lower() for name in reserved}, {}
    for name in names:
        stored, number = name, 2
        while stored.lower() in taken:
            stored, number = f"{name}_{number}", number + 1
        taken.add(stored.lower())
        found[name] = stored
    return found


def write_tables(rows: DataFrame, image: str, folder: str) -> dict[str, str]:
    """Write every captured table below ``folder`` and return where each now lies.

    ``rows`` has the table's name in ``source_table``, its fields in the column ``image`` and any
    other columns. Tables written earlier stay readable.
    """
    spark, version, written = rows.sparkSession, uuid.uuid4().hex[:12], {}
    # Computed once; each table is then built from its own part.
    rows.write.partitionBy(TABLE).parquet(f"{folder}/rows-{version}")
    rows = spark.read.schema(rows.schema).parquet(f"{folder}/rows-{version}")
    others = [name for name in rows.columns if name not in (TABLE, image)]
    fields = rows.select(TABLE, F.explode_outer(image).alias("f")).groupBy(TABLE, "f.name").agg(
        F.max(F.col("f.text").isNotNull()).alias("is_text")
    )
    columns: dict[str, list] = {}
    for row in fields.orderBy(TABLE, "name").collect():  # one row per column of the database
        columns.setdefault(row[TABLE], []).extend([row] if row["name"] is not None else [])
    for table, own in columns.items():
        names = stored_names([c["name"] for c in own], [f"_{name}" for name in others])
        values = [
            mixed.field(F.col(image), c["name"]).cast("string" if c["is_text"] else "long").alias(names[c["name"]], metadata={"field": c["name"]})
            for c in own
        ]
        written[table] = f"{folder}/{quote(table, safe='.')}/version={version}"
        rows.where(F.col(TABLE) == table).select(*[F.col(name).alias(f"_{name}") for name in others], *values).write.parquet(written[table])
    return written


def read_fields(spark: SparkSession, path: str) -> DataFrame | None:
    """A written table as one row per row and field, with ``field`` and ``value``; None if it has no fields."""
    rows = spark.read.parquet(path)
    columns = [column for column in rows.schema if "field" in column.metadata]
    if not columns:
        return None
    pairs = F.array(*[
        F.struct(F.lit(c.metadata["field"]).alias("field"), rows[f"`{c.name.replace('`', '``')}`"].cast("string").alias("value"))
        for c in columns
    ])
    others = [F.col(c.name).alias(c.name[1:]) for c in rows.schema if "field" not in c.metadata]
    return rows.select(*others, F.inline(pairs))
