"""Behaviour-event jobs over the JSON event topic."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date
from zlib import crc32

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from driftwood.functions import bodies
from driftwood.operators import events as E
from driftwood.plans import tables
from driftwood.schemas import EVENT_FIELDS, EVENT_SCHEMA
from driftwood.session import work_dir
from driftwood.sinks import catalog, warehouse
from driftwood.sources import topic as topics
from driftwood.sources.views import declare_view
from driftwood.streaming import ingest, repeats
from driftwood.streaming import words as SW
from driftwood.streaming.history import History
from driftwood.streaming.runner import exists, run_batches

USER_LOG_VIEW = "user_log"
SELECT_ALL = "SELECT * FROM user_log"


def _events(spark, tables_dir):
    return E.parse_lenient(tables.behavior_messages(spark, tables_dir))


def _stream(spark: SparkSession, tables_dir: str, source: topics.TopicSource | None, max_files_per_trigger: int | None) -> DataFrame:
    """The given topic, or the event topic of the tables folder, from its start."""
    return topics.read_topic_stream(spark, source or tables.behavior_topic(tables_dir), max_files_per_trigger=max_files_per_trigger)


def events_json_lenient(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Well-formed messages parsed into the five fields; the rest skipped."""
    return _events(spark, tables_dir)


def events_json_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed messages; any malformed body fails the job."""
    return E.parse_strict(tables.behavior_messages(spark, tables_dir))


def events_counts_per_behavior(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Well-formed events per behaviour value (NULL is a group; retries count)."""
    return E.counts_by(_events(spark, tables_dir), "behavior")


def events_counts_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Well-formed events per user (the hot user is combined map-side)."""
    return E.counts_by(_events(spark, tables_dir), "user_id")


def approx_distinct_users_per_behavior(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct users per behaviour value."""
    return E.approx_distinct_users(_events(spark, tables_dir))


def events_field_type_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per top-level field and JSON type, how many well-formed bodies carry it."""
    return E.field_type_report(tables.behavior_messages(spark, tables_dir))


def events_skewed_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message keys holding at least 1% of the topic, with share and partitions."""
    return E.skewed_keys(tables.behavior_messages(spark, tables_dir))


def events_dedupe_redelivered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The topic without producer retries (first of each byte-equal key and value)."""
    return E.drop_retries(tables.behavior_messages(spark, tables_dir))


def topic_key_partition_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys of the event topic that appear in more than one partition (none when consistent)."""
    return E.key_partition_conflicts(tables.behavior_messages(spark, tables_dir))


def topic_partition_offset_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: count, offset range, missing offsets and time range."""
    return E.partition_offset_ranges(tables.behavior_messages(spark, tables_dir))


def events_quarantine_malformed(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate every message; load well-formed ones and set malformed ones aside.

    One pass writes both outputs, partitioned by status under ``out_dir/messages``:
    ``status=ok`` is the events table (the five fields, no raw body) and
    ``status=malformed`` the quarantine (the raw text, no fields). The returned frame is
    every message's verdict with its raw text.
    """
    base = out_dir or work_dir(spark, "quarantine")
    verdicts = E.quarantine(tables.behavior_messages(spark, tables_dir))
    ok = F.col("status") == bodies.STATUS_OK
    verdicts.select(
        *E.ID_COLUMNS, "status", F.when(~ok, F.col("raw")).alias("raw"), *EVENT_FIELDS
    ).write.partitionBy("status").mode("overwrite").parquet(f"{base}/messages")
    return verdicts


def user_log_view_select_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register the topic as the typed view ``user_log`` and select all of it with SQL."""
    declare_view(spark, USER_LOG_VIEW, _events(spark, tables_dir), EVENT_SCHEMA)
    return spark.sql(SELECT_ALL)


def batched_load_to_warehouse(spark: SparkSession, tables_dir: str, target: warehouse.WarehouseTable | None = None) -> DataFrame:
    """Load parsed events into an analytical table, at most 1000 rows per write."""
    target = target or warehouse.WarehouseTable(location=work_dir(spark, "warehouse"), batch_size=1000)
    warehouse.load(_events(spark, tables_dir).select(*EVENT_FIELDS), target)
    return warehouse.read_back(spark, target, EVENT_FIELDS)


def stream_resume_after_stop(spark: SparkSession, tables_dir: str, source: topics.TopicSource | None = None,
                             base: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Checkpointed, exactly-once stream of parsed events into a Parquet table."""
    base = base or work_dir(spark, "resume")
    stream = E.parse_lenient(_stream(spark, tables_dir, source, max_files_per_trigger))
    ingest.load_exactly_once(stream, f"{base}/table", f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/table")


def stream_fan_out_two_sinks(spark: SparkSession, tables_dir: str, source: topics.TopicSource | None = None,
                             base: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """One read per micro-batch feeding two sinks, ``a`` and ``b``."""
    base = base or work_dir(spark, "fan-out")
    stream = E.parse_lenient(_stream(spark, tables_dir, source, max_files_per_trigger))
    sinks = {name: ingest.folder_sink(f"{base}/{name}") for name in ("a", "b")}
    ingest.fan_out(stream, sinks, f"{base}/checkpoint")
    out = None
    for name in sinks:
        part = spark.read.parquet(f"{base}/{name}").drop("batch_id").select(F.lit(name).alias("sink"), "*")
        out = part if out is None else out.unionByName(part)
    return out


def events_topic_archive_files(spark: SparkSession, tables_dir: str, source: topics.TopicSource | None = None,
                               base: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Every raw message archived exactly once into Parquet partitioned by UTC date."""
    base = base or work_dir(spark, "archive")
    stream = ingest.archive(_stream(spark, tables_dir, source, max_files_per_trigger))
    ingest.load_exactly_once(stream, f"{base}/archive", f"{base}/checkpoint", partition_by=["dt"])
    return spark.read.parquet(f"{base}/archive").select(
        "key", "value", "topic", "partition", "offset", "timestamp", F.col("dt").cast("string")
    )


def events_stream_counts_per_behavior(spark: SparkSession, tables_dir: str, source: topics.TopicSource | None = None,
                                      base: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Running counts per behaviour over the event stream, last update per value."""
    base = base or work_dir(spark, "behavior-counts")
    events = E.parse_lenient(_stream(spark, tables_dir, source, max_files_per_trigger))
    SW.write_updates(E.counts_by(events, "behavior"), f"{base}/updates", f"{base}/checkpoint")
    return SW.latest_totals(spark, f"{base}/updates", key="behavior", value="events")


def events_topic_to_warehouse(spark: SparkSession, tables_dir: str, target: warehouse.WarehouseTable | None = None,
                              source: topics.TopicSource | None = None, base: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Strictly parsed events streamed into a warehouse table; fails on a malformed body."""
    base = base or work_dir(spark, "topic-warehouse")
    target = target or warehouse.WarehouseTable(location=f"{base}/table", batch_size=1000)
    stream = _stream(spark, tables_dir, source, max_files_per_trigger)
    ingest.to_warehouse_strict(stream, target, f"{base}/checkpoint")
    return warehouse.read_back(spark, target, EVENT_FIELDS)


def topic_start_offsets(spark: SparkSession, tables_dir: str, skip: int = 1000, base: str | None = None) -> DataFrame:
    """Stream the topic from per-partition starts (first offset + ``skip``), fixed at first run."""
    base = base or work_dir(spark, "start-offsets")
    messages = tables.behavior_messages(spark, tables_dir)
    starts_path = f"{base}/starts"
    if not exists(spark, f"{starts_path}/_SUCCESS"):
        starts = messages.groupBy("topic", "partition").agg((F.min("offset") + skip).alias("start"))
        starts.write.mode("overwrite").parquet(starts_path)
    stream = topics.from_offsets(
        topics.read_topic_stream(spark, tables.behavior_topic(tables_dir)), spark.read.parquet(starts_path)
    ).select("key", "value", "topic", "partition", "offset", "timestamp")
    ingest.load_exactly_once(stream, f"{base}/out", f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/out")


SINK_COLUMNS = ["uid", "item", "category", "action", "event_time"]
SINK_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in SINK_COLUMNS])


def insert_select_into_sink(spark: SparkSession, tables_dir: str, source: topics.TopicSource | None = None,
                            base: str | None = None, max_files_per_trigger: int | None = None, table: str | None = None) -> DataFrame:
    """``select *`` from a streaming ``user_log`` view, inserted by position into a named table."""
    base = base or work_dir(spark, "insert-select")
    stream = E.parse_lenient(_stream(spark, tables_dir, source, max_files_per_trigger))
    declare_view(spark, USER_LOG_VIEW, stream, EVENT_SCHEMA)
    table = table or f"user_log_{crc32(base.encode()):08x}"
    catalog.declare_table(spark, table, SINK_SCHEMA, f"{base}/sink")
    catalog.insert_stream(spark.sql(SELECT_ALL), table, f"{base}/checkpoint")
    return spark.table(table)


def events_lateness_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition, how late event times run behind message timestamps."""
    return E.lateness_report(tables.behavior_messages(spark, tables_dir))


def user_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits of every user, with their length, number of events and purchases."""
    return E.sessions(tables.behavior_messages(spark, tables_dir))


def hot_items_per_hour(spark: SparkSession, tables_dir: str, source: topics.TopicSource | None = None,
                       base: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """The three most viewed items of every hour over the event stream, late events included.

    Each batch adds partial counts, so a late view corrects its hour and no state expires.
    """
    base = base or work_dir(spark, "hot-items")
    views = History(spark, f"{base}/views", E.total_views)
    stream = _stream(spark, tables_dir, source, max_files_per_trigger)
    run_batches(stream, lambda batch, batch_id: views.add(batch_id, E.hourly_views(batch)), f"{base}/checkpoint")
    return E.top_items(views.total())


def events_dedupe_within_window(spark: SparkSession, tables_dir: str, source: topics.TopicSource | None = None,
                                base: str | None = None, max_files_per_trigger: int | None = None, seconds: int = 60) -> DataFrame:
    """The event stream without producer retries that come within ``seconds`` of the message they repeat."""
    base = base or work_dir(spark, "quick-repeats")
    stream = _stream(spark, tables_dir, source, max_files_per_trigger)
    repeats.drop_quick_repeats(stream, ingest.folder_sink(f"{base}/messages"), f"{base}/checkpoint", seconds)
    return spark.read.parquet(f"{base}/messages").drop("batch_id")


def event_topics_share_table(spark: SparkSession, tables_dir: str, base: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Load two event topics into one table with two streams that run at the same time."""
    base = base or work_dir(spark, "shared-table")
    sources = {"web": tables.behavior_topic(tables_dir), "app": tables.app_topic(tables_dir)}
    streams = {
        f"{base}/checkpoint-{name}": E.parse_lenient(topics.read_topic_stream(spark, source, max_files_per_trigger=max_files_per_trigger))
        for name, source in sources.items()
    }
    ingest.load_side_by_side(streams, f"{base}/table")
    columns = "topic string, partition int, offset long, " + ", ".join(f"{name} string" for name in EVENT_FIELDS)
    return ingest.read_batches(spark, f"{base}/table", columns)


def reload_event_days(spark: SparkSession, tables_dir: str, table: str, days: Collection[date]) -> DataFrame:
    """Load days of the event topic again into ``table``, which is partitioned by ``day``; its other days stay as they are."""
    messages = E.of_days(tables.behavior_messages(spark, tables_dir), days)
    catalog.replace_partitions(E.by_day(messages), table, "day", [day.isoformat() for day in days])
    return spark.table(table)


def abandoned_carts(spark: SparkSession, tables_dir: str, source: topics.TopicSource | None = None,
                    base: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Items put into a cart by users who then bought nothing within a day; a late purchase takes its carts back."""
    base = base or work_dir(spark, "carts")
    seen = History(spark, f"{base}/events", E.merged_carts)
    stream = _stream(spark, tables_dir, source, max_files_per_trigger)
    run_batches(stream, lambda batch, batch_id: seen.add(batch_id, E.cart_history(batch)), f"{base}/checkpoint")
    return E.abandoned_carts(seen.total())


def visitors_so_far_per_day(spark: SparkSession, tables_dir: str, source: topics.TopicSource | None = None,
                            base: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """How many different users each day has had by the end of every ten minutes; late events correct earlier slots."""
    base = base or work_dir(spark, "visitors")
    seen = History(spark, f"{base}/visits", E.first_visits)
    stream = _stream(spark, tables_dir, source, max_files_per_trigger)
    run_batches(stream, lambda batch, batch_id: seen.add(batch_id, E.visits(batch)), f"{base}/checkpoint")
    return E.visitors_so_far(seen.total())
