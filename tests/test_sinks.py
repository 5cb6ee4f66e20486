"""Sinks: exactly-once database appends, bounded load batches, topic folders and JDBC scans.

Database tests use an embedded in-memory Derby database that lives inside the test JVM.
"""

from __future__ import annotations

import uuid

from pyspark.sql import functions as F

from driftwood.plans import tables
from tests.conftest import data_dir

DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver", "pushDownPredicate": "false"}


def derby_url():
    return f"jdbc:derby:memory:t{uuid.uuid4().hex[:8]};create=true"


def read_table(spark, url, table):
    return spark.read.format("jdbc").options(url=url, dbtable=table, **DERBY).load()


def test_start_offsets_filter_per_partition(spark):
    from driftwood.sources import topic as topics

    messages = tables.behavior_messages(spark, data_dir("sf0.01"))
    starts = messages.groupBy("topic", "partition").agg((F.min("offset") + 1000).alias("start")).where(
        F.col("partition") != 0
    )
    got = topics.from_offsets(messages, starts)
    bounds = {r["partition"]: r["start"] for r in starts.collect()}
    rows = got.select("partition", "offset").collect()
    assert all(r["offset"] >= bounds[r["partition"]] for r in rows if r["partition"] in bounds)
    assert sum(1 for r in rows if r["partition"] == 0) == messages.where("partition = 0").count()


def test_kafka_starting_offsets_json():
    import json

    from driftwood.sources.topic import kafka_offsets_json

    got = json.loads(kafka_offsets_json({("t", 0): 5, ("t", 1): "earliest", ("u", 0): 0}))
    assert got == {"t": {"0": 5, "1": -2}, "u": {"0": 0}}


def test_sink_fitting_by_position(spark):
    import pytest
    from pyspark.sql import types as T

    from driftwood.sources.views import declare_view, fit_to_sink

    src = spark.createDataFrame([("1", "2")], "a string, b string")
    view = declare_view(spark, "pairs", src, T.StructType([T.StructField("b", T.StringType()),
                                                            T.StructField("a", T.IntegerType())]))
    assert view.columns == ["b", "a"] and spark.sql("SELECT a FROM pairs").first()[0] == 1
    sink = T.StructType([T.StructField("x", T.StringType()), T.StructField("y", T.LongType())])
    assert [tuple(r) for r in fit_to_sink(view, sink).collect()] == [("2", 1)]
    with pytest.raises(ValueError):
        fit_to_sink(src.select("a"), sink)


def test_flat_map_of_an_empty_list_gives_no_row(spark):
    from driftwood.operators import people as P

    rows = spark.createDataFrame([("",), ("a#b",), ("skip",)], "name string")
    got = P.flat_map(rows, "name", lambda name: [] if name == "skip" else name.split("#"), P.NAME_PIECES, keep=("name",))
    assert sorted((row.name, row.piece_no, row.piece) for row in got.collect()) == [("", 0, ""), ("a#b", 0, "a"), ("a#b", 1, "b")]
