"""Person-record jobs: filters, projections, rendering, a caller's function and publishing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.functions.render import json_object
from driftwood.operators import people as P
from driftwood.plans import tables
from driftwood.schemas import PERSON_SCHEMA
from driftwood.session import work_dir
from driftwood.sinks import text as text_sink
from driftwood.sinks.topic import TopicSink, publish, published_values
from driftwood.sources.records import from_records


def filter_adults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Person rows with age at least 18."""
    return P.adults(tables.persons(spark, tables_dir))


def adult_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The name of every adult person."""
    return P.names(P.adults(tables.persons(spark, tables_dir)))


def user_flat_map_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A caller's Python function (split on ``#``) applied to each adult's name."""
    return P.flat_map(
        P.adults(tables.persons(spark, tables_dir)), "name", P.split_on_hash, P.NAME_PIECES, keep=("name",)
    )


def people_from_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The caller's person records as a typed (name string, age int) frame."""
    return from_records(spark, tables.persons(spark, tables_dir), PERSON_SCHEMA)


def people_as_text(spark: SparkSession, tables_dir: str, out_dir: str | None = None, preview: int = 0) -> DataFrame:
    """Render every person and write all lines as text files; read them back."""
    out = out_dir or work_dir(spark, "people-text")
    lines = P.as_text(tables.persons(spark, tables_dir))
    if preview:
        lines.show(preview, truncate=False)
    text_sink.write_lines(lines, out, "line")
    return spark.read.text(out).select(F.col("value").alias("line"))


def adult_names_to_topic(spark: SparkSession, tables_dir: str, sink: TopicSink | None = None) -> DataFrame:
    """Publish each adult's non-NULL name as a keyless message; read the topic back."""
    sink = sink or TopicSink(topic="adult_names", path=work_dir(spark, "names-topic"))
    names = P.names(P.adults(tables.persons(spark, tables_dir))).where(F.col("name").isNotNull())
    publish(names.select(F.col("name").alias("value")), sink)
    return published_values(spark, sink)


def publish_rows_as_json(spark: SparkSession, tables_dir: str, sink: TopicSink | None = None) -> DataFrame:
    """Publish every person as a JSON object with NULL fields written out."""
    sink = sink or TopicSink(topic="persons_json", path=work_dir(spark, "persons-topic"))
    rows = tables.persons(spark, tables_dir)
    publish(rows.select(json_object(F.col("name"), F.col("age")).alias("value")), sink)
    return published_values(spark, sink)


def adults_and_file_lines(spark: SparkSession, people: DataFrame, lines_path: str, preview: bool = True,
                          out_dir: str | None = None) -> DataFrame:
    """Two independent flows in one job: adults rendered as text, and every line of a file set.

    Each flow writes all its lines as text files below ``out_dir``; with ``preview`` its first
    lines are also printed. Returns the written lines tagged by flow (``people`` or ``file``).
    """
    out = out_dir or work_dir(spark, "two-flows")
    written = []
    for flow, lines in (("people", P.as_text(P.adults(people))), ("file", spark.read.text(lines_path).select(F.col("value").alias("line")))):
        if preview:
            text_sink.print_lines(lines, "line")
        text_sink.write_lines(lines, f"{out}/{flow}", "line")
        written.append(spark.read.text(f"{out}/{flow}").select(F.lit(flow).alias("flow"), F.col("value").alias("line")))
    return written[0].unionByName(written[1])
