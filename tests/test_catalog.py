"""Named tables as sinks: continuous inserts, and partitions that are replaced."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql import types as T

from driftwood.plans import events
from driftwood.sinks import catalog
from tests.conftest import data_dir


def test_a_stopped_insert_goes_on_in_its_named_table(spark, scratch):
    source = f"{scratch}/in/behavior_messages.parquet"
    for part in (0, 1):
        rows = spark.read.parquet(f"{data_dir('sf0.001')}/behavior_messages.parquet").where(F.col("offset") % 2 == part)
        rows.write.mode("append").parquet(source)
        events.insert_select_into_sink(spark, f"{scratch}/in", base=f"{scratch}/job", table="named_events")
        want = events.events_json_lenient(spark, f"{scratch}/in").select(*events.EVENT_FIELDS)
        got = spark.sql("SELECT uid, item, category, action, event_time FROM named_events")
        assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
    spark.sql("DROP TABLE named_events")


def test_only_given_partitions_are_replaced(spark, scratch):
    schema = T.StructType().add("id", "long").add("day", "date")
    catalog.declare_table(spark, "days_of_ids", schema, f"{scratch}/table", ["day"])
    first = spark.createDataFrame([(1, "2026-01-01"), (2, "2026-01-02"), (3, "2026-01-03")], "id long, day string")
    first.select("id", F.col("day").cast("date")).write.insertInto("days_of_ids")
    # The third day has no rows any more; rows of days that weren't asked for are ignored.
    again = spark.createDataFrame([("2026-01-02", 20), ("2026-01-02", 21), ("2026-01-01", 10)], "day string, id long")
    for _ in range(2):
        catalog.replace_partitions(again.withColumn("day", F.col("day").cast("date")), "days_of_ids", "day", ["2026-01-02", "2026-01-03"])
        assert sorted((r.id, str(r.day)) for r in spark.table("days_of_ids").collect()) == [(1, "2026-01-01"), (20, "2026-01-02"), (21, "2026-01-02")]
    # Another session finds the same rows in the folder.
    catalog.declare_table(spark, "same_days", schema, f"{scratch}/table", ["day"])
    assert sorted(r.id for r in spark.table("same_days").collect()) == [1, 20, 21]
    for name in ("days_of_ids", "same_days"):
        spark.sql(f"DROP TABLE {name}")
