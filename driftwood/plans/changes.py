"""Change-data jobs over the change feed and the table snapshots."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from driftwood.operators import changes as C
from driftwood.operators import mixed
from driftwood.plans import tables
from driftwood.schemas import MIXED_CHANGE_SCHEMA, ROW_IMAGE
from driftwood.session import work_dir
from driftwood.sinks import text as text_sink
from driftwood.sinks.topic import TopicSink, publish, publish_routed, published_values, read_published
from driftwood.sources.changes import read_feed_stream
from driftwood.sources.topic import TopicSource, read_topic_stream
from driftwood.streaming import changelogs, mirror
from driftwood.streaming import capture as CAP
from driftwood.streaming.ingest import folder_sink

CAPTURED = ["shop.user_log"]
CAPTURED_DATABASES = ["shop"]


def _inputs(spark, tables_dir):
    return tables.table_snapshots(spark, tables_dir), tables.change_events(spark, tables_dir)


def _captured(spark, tables_dir) -> DataFrame:
    snaps, feed = _inputs(spark, tables_dir)
    early, _ = C.snapshot_bounds(snaps)
    return C.initial_capture(snaps, feed, early=early)


def cdc_changes_after_position(spark: SparkSession, tables_dir: str, start: int | None = None) -> DataFrame:
    """Changes only, after ``start`` (default: the latest snapshot's position)."""
    snaps, feed = _inputs(spark, tables_dir)
    at = start if start is not None else C.snapshot_bounds(snaps)[1]
    return C.changes_after(feed, at)


def cdc_table_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Captured events of database ``shop`` and table ``shop.user_log`` only."""
    snaps, feed = _inputs(spark, tables_dir)
    early, _ = C.snapshot_bounds(snaps)
    # Filter first: the feed of other tables is then never shuffled to find redeliveries.
    feed = C.table_filter(feed, CAPTURED_DATABASES, CAPTURED)
    events = C.initial_capture(snaps.where(F.col("source_table").isin(CAPTURED)), feed, early=early)
    return C.table_filter(events, CAPTURED_DATABASES, CAPTURED)


def cdc_changelog_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed changelog of the captured tables: +I, -U/+U, -D rows ordered by (pos, seq)."""
    return C.changelog(_captured(spark, tables_dir))


def cdc_event_json_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every captured event (snapshot reads, then the feed) as one JSON text message."""
    return C.event_json(_captured(spark, tables_dir))


def cdc_flatten_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every captured event as {operation, data, database, table} JSON."""
    return C.flatten(_captured(spark, tables_dir))


def cdc_dedupe_redelivered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The change feed with each feed position once (redeliveries dropped)."""
    return C.distinct_events(tables.change_events(spark, tables_dir))


def cdc_changes_per_table_op(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct change events per captured table and operation."""
    return C.counts_per_table_op(tables.change_events(spark, tables_dir))


def cdc_snapshot_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net change events between the earliest and the latest snapshot, by row key."""
    snaps = tables.table_snapshots(spark, tables_dir)
    early, late = C.snapshot_bounds(snaps)
    return C.snapshot_diff(C.snapshot_rows(snaps, early), C.snapshot_rows(snaps, late))


def changelog_replay_final_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The captured tables at the latest snapshot position, rebuilt from the earliest
    snapshot by replaying the feed in between."""
    snaps, feed = _inputs(spark, tables_dir)
    early, late = C.snapshot_bounds(snaps)
    return C.replay(C.snapshot_rows(snaps, early), early, feed, late)


def cdc_net_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One net change per row key touched between the earliest and latest snapshot."""
    snaps, feed = _inputs(spark, tables_dir)
    early, late = C.snapshot_bounds(snaps)
    return C.net_changes(C.snapshot_rows(snaps, early), early, feed, late)


def snapshot_feed_consistency_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row keys where earliest snapshot + feed disagrees with the latest snapshot."""
    snaps, feed = _inputs(spark, tables_dir)
    early, late = C.snapshot_bounds(snaps)
    replayed = C.replay(C.snapshot_rows(snaps, early), early, feed, late)
    return C.consistency_issues(replayed, C.snapshot_rows(snaps, late))


def cdc_key_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every primary-key rename mapped to the key its chain of renames finally reaches."""
    return C.key_lineage(tables.change_events(spark, tables_dir))


def publish_changelog_canal(spark: SparkSession, tables_dir: str, topic_dir: str | None = None) -> DataFrame:
    """Canal JSON changelog per source table, keyed by row id, in per-key feed order.

    Each source table goes to its own topic ``changelog.<database.table>``.
    """
    base = topic_dir or work_dir(spark, "canal")
    messages = C.in_key_order(C.canal_messages(C.changelog(_captured(spark, tables_dir))))
    sink = TopicSink(topic="changelog", path=base)
    framed = messages.select(
        "key", "value", F.concat(F.lit("changelog."), F.col("source_table")).alias("topic_name")
    )
    publish_routed(framed, sink)
    return read_published(spark, sink).select(
        F.regexp_replace("topic", r"^changelog\.", "").alias("source_table"),
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
    )


def changelog_compacted_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The Canal changelog as a compacted topic keeps it: last message per row key."""
    return C.compacted(C.canal_messages(C.changelog(_captured(spark, tables_dir))))


# ---------------------------------------------------------------------------
# Streaming capture jobs


def _capture_stream(spark, tables_dir, write_batch, base, tables_list=None, max_files_per_trigger=None):
    snaps = tables.table_snapshots(spark, tables_dir)
    feed = read_feed_stream(spark, tables.change_feed_path(tables_dir), max_files_per_trigger)
    CAP.capture(spark, snaps, feed, write_batch, f"{base}/checkpoint", tables=tables_list)


def cdc_initial_capture(spark: SparkSession, tables_dir: str, base: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Snapshot published once as read events, then the feed streamed after its position."""
    base = base or work_dir(spark, "initial-capture")
    _capture_stream(spark, tables_dir, folder_sink(f"{base}/events"), base, max_files_per_trigger=max_files_per_trigger)
    return spark.read.parquet(f"{base}/events").select(*C.EVENT_COLUMNS)


def _topic_writer(sink: TopicSink, encode):
    def write(events: DataFrame, batch_id: str) -> None:
        publish(encode(events), sink, batch_id=batch_id)

    return write


def change_events_flattened_to_topic(spark: SparkSession, tables_dir: str, sink: TopicSink | None = None, base: str | None = None,
                                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Capture ``shop.user_log``, flatten each event and publish it."""
    base = base or work_dir(spark, "flattened-topic")
    sink = sink or TopicSink(topic="user_log_flat", path=f"{base}/topic")
    _capture_stream(spark, tables_dir, _topic_writer(sink, C.flatten), base, CAPTURED, max_files_per_trigger)
    return published_values(spark, sink)


def change_events_print_and_publish(spark: SparkSession, tables_dir: str, sink: TopicSink | None = None,
                                    echo: bool = True, base: str | None = None,
                                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Capture ``shop.user_log``; send each event's JSON to stdout and to a topic.

    The console copy is also kept as text files so both deliveries can be checked.
    """
    base = base or work_dir(spark, "print-publish")
    sink = sink or TopicSink(topic="user_log_events", path=f"{base}/topic")
    console_dir = f"{base}/console"

    def write(events: DataFrame, batch_id: str) -> None:
        lines = C.event_json(events).persist()
        try:
            if echo:
                text_sink.print_lines(lines)
            text_sink.write_lines(lines, f"{console_dir}/batch_id={batch_id}")
            publish(lines, sink, batch_id=batch_id)
        finally:
            lines.unpersist()

    _capture_stream(spark, tables_dir, write, base, CAPTURED, max_files_per_trigger)
    console = spark.read.text(console_dir).select(F.lit("console").alias("sink"), "value")
    topic = published_values(spark, sink).select(F.lit("topic").alias("sink"), "value")
    return console.unionByName(topic)


def table_changelog_to_canal_topic(spark: SparkSession, tables_dir: str, sink: TopicSink | None = None, base: str | None = None,
                                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Capture ``shop.user_log`` and publish its changelog as Canal JSON in per-key order."""
    base = base or work_dir(spark, "canal-topic")
    sink = sink or TopicSink(topic="user_log_canal", path=f"{base}/topic")

    def encode(events: DataFrame) -> DataFrame:
        return C.in_key_order(C.canal_messages(C.changelog(events))).select("key", "value")

    _capture_stream(spark, tables_dir, _topic_writer(sink, encode), base, CAPTURED, max_files_per_trigger)
    return read_published(spark, sink).select(
        F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value")
    )


def cdc_upsert_into_table(spark: SparkSession, tables_dir: str, table: str | None = None, base: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Merge the change stream into an analytical copy that starts as the early snapshot."""
    base = base or work_dir(spark, "upsert")
    table = table or f"{base}/table"
    snaps = tables.table_snapshots(spark, tables_dir)
    feed = read_feed_stream(spark, tables.change_feed_path(tables_dir), max_files_per_trigger)
    CAP.upsert_stream(spark, snaps, feed, table, f"{base}/checkpoint")
    return CAP.current(spark, table)


def cdc_table_at_position(spark: SparkSession, tables_dir: str, position: int | None = None) -> DataFrame:
    """The captured tables as they were at a feed position (default: midway between the snapshots)."""
    snaps, feed = _inputs(spark, tables_dir)
    early, late = C.snapshot_bounds(snaps)
    return C.replay(C.snapshot_rows(snaps, early), early, feed, (early + late) // 2 if position is None else position)


def cdc_row_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each captured row, with the feed positions between which it was valid."""
    snaps, feed = _inputs(spark, tables_dir)
    early, _ = C.snapshot_bounds(snaps)
    return C.row_history(C.snapshot_rows(snaps, early), early, feed)


def canal_topic_to_table(spark: SparkSession, tables_dir: str, source: TopicSource | None = None, base: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep a table current from a topic of Canal change messages."""
    base = base or work_dir(spark, "canal-table")
    messages = read_topic_stream(spark, source or tables.canal_topic(tables_dir), max_files_per_trigger=max_files_per_trigger)
    empty = spark.createDataFrame([], T.StructType([T.StructField(C.TABLE, T.StringType()), *ROW_IMAGE.fields]))
    CAP.init_table(spark, f"{base}/table", empty, C.BEFORE_FEED)
    CAP.effects_stream(C.canal_effects(messages), f"{base}/table", f"{base}/checkpoint")
    return CAP.current(spark, f"{base}/table")


def cdc_flatten_mixed_shapes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every change of tables with different columns as {operation, data, database, table} JSON."""
    return mixed.flatten(tables.mixed_change_events(spark, tables_dir))


def orders_priced_when_placed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New orders with their item's price and their buyer's city as they stood at that time."""
    return mixed.orders_as_placed(tables.mixed_change_events(spark, tables_dir))


def whole_database_mirror(spark: SparkSession, tables_dir: str, base: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep a current copy of every table of a database, each with its own columns."""
    base = base or work_dir(spark, "mirror")
    feed = read_feed_stream(spark, tables.mixed_feed_path(tables_dir), max_files_per_trigger, MIXED_CHANGE_SCHEMA)
    mirror.follow(feed, f"{base}/log", f"{base}/checkpoint")
    return mirror.as_fields(spark, mirror.publish(spark, f"{base}/log", f"{base}/tables"))


def changelog_across_schema_changes(spark: SparkSession, tables_dir: str, base: str | None = None,
                                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Changelogs of tables whose columns change during capture, each row under the columns its table had then."""
    base = base or work_dir(spark, "schema-changes")
    feed = read_feed_stream(spark, tables.mixed_feed_path(tables_dir), max_files_per_trigger, MIXED_CHANGE_SCHEMA)
    changelogs.follow(feed, f"{base}/log", f"{base}/checkpoint")
    return changelogs.as_fields(spark, changelogs.publish(spark, f"{base}/log", f"{base}/changelogs"))


def _kept_current(spark: SparkSession, tables_dir: str, derive: Callable[[DataFrame], DataFrame], base: str,
                  max_files_per_trigger: int | None) -> DataFrame:
    """Follow the feed to its end, then store and return what ``derive`` makes of the rows as they are now."""
    feed = read_feed_stream(spark, tables.mixed_feed_path(tables_dir), max_files_per_trigger, MIXED_CHANGE_SCHEMA)
    mirror.follow(feed, f"{base}/log", f"{base}/checkpoint")
    return spark.read.parquet(mirror.publish_result(spark, f"{base}/log", derive, f"{base}/table"))


def orders_with_buyer_and_item(spark: SparkSession, tables_dir: str, base: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """A wide table of orders with their buyer and item, current after changes of any of the three."""
    return _kept_current(spark, tables_dir, mixed.wide_orders, base or work_dir(spark, "wide-orders"), max_files_per_trigger)


def item_sales_from_changes(spark: SparkSession, tables_dir: str, base: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Sales figures per item without whatever changed or deleted orders had added."""
    return _kept_current(spark, tables_dir, mixed.item_sales, base or work_dir(spark, "item-sales"), max_files_per_trigger)
