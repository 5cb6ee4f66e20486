"""Change capture from a snapshot onward, and an analytical copy kept current.

Spark cannot union a batch snapshot with a streaming feed, so capture runs in two
steps: the snapshot is published once (a marker beside the checkpoint records it, so a
restart never publishes it again), then a checkpointed stream follows the feed after the
snapshot's position, which is fixed at the first start. Redeliveries are found in the set of
positions already passed on, however late they or new events arrive. The set is a bitmap for
each range of positions, merged over batches by :mod:`driftwood.streaming.history`, so a batch
costs the same after weeks.

The analytical copy is the snapshot and, per key, the last effect of the feed on it: an upsert or
a tombstone with its feed position. Redeliveries and late events cannot undo newer changes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.operators import changes as C
from driftwood.streaming.history import History
from driftwood.streaming.runner import exists, run_batches, touch


def _earliest(snapshots: DataFrame) -> int:
    """Earliest snapshot position, or the position before the feed when there is none."""
    early = snapshots.agg(F.min("snapshot_pos")).first()[0]
    return C.BEFORE_FEED if early is None else early


def publish_snapshot_once(spark: SparkSession, snapshot_events: DataFrame,
                          write: Callable[[DataFrame], None], checkpoint: str) -> bool:
    """Publish the snapshot's events unless this capture already did; True if published now."""
    marker = f"{checkpoint.rstrip('/')}_snapshot/_PUBLISHED"
    if exists(spark, marker):
        return False
    write(snapshot_events)
    touch(spark, marker)
    return True


def merge_positions(rows: DataFrame) -> DataFrame:
    """One bitmap for each range of positions."""
    return rows.groupBy("range").agg(F.bitmap_or_agg("seen").alias("seen"))


def position_bitmaps(events: DataFrame) -> DataFrame:
    """The positions of events as a set: ``range`` and the bitmap ``seen``."""
    by_range = events.groupBy(F.bitmap_bucket_number("pos").alias("range"))
    return by_range.agg(F.bitmap_construct_agg(F.bitmap_bit_position("pos")).alias("seen"))


def is_in(bitmap: Column, bit: Column) -> Column:
    """Whether a bit of a bitmap is set; false for a NULL bitmap."""
    byte = F.conv(F.hex(F.substring(bitmap, F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.coalesce(byte.bitwiseAND(F.element_at(F.array(*[F.lit(1 << i) for i in range(8)]), (bit % 8).cast("int") + 1)) > 0, F.lit(False))


def new_events(batch: DataFrame, earlier: DataFrame | None) -> DataFrame:
    """The batch's events at positions that are not in the ``earlier`` bitmaps, each once."""
    events = C.distinct_events(batch).select(*C.EVENT_COLUMNS)
    if earlier is None:
        return events
    low, high = batch.agg(F.min(F.bitmap_bucket_number("pos")), F.max(F.bitmap_bucket_number("pos"))).first()
    known = merge_positions(earlier.where(F.col("range").between(low, high)))
    joined = events.join(known, F.bitmap_bucket_number("pos") == F.col("range"), "left")
    return joined.where(~is_in(F.col("seen"), F.bitmap_bit_position("pos"))).select(*C.EVENT_COLUMNS)


def follow(feed_stream: DataFrame, start: int, write_batch: Callable[[DataFrame, str], None], checkpoint: str,
           until_caught_up: bool = True):
    """Pass on every event after ``start`` once, whenever it arrives."""
    seen = History(feed_stream.sparkSession, f"{checkpoint.rstrip('/')}_positions", merge_positions)

    def each(batch: DataFrame, batch_id: str) -> None:
        events = new_events(batch, seen.before(batch_id)).persist()
        try:
            if not events.isEmpty():
                write_batch(events, batch_id)
            seen.add(batch_id, position_bitmaps(events))
        finally:
            events.unpersist()

    return run_batches(feed_stream.where(F.col("pos") > start), each, checkpoint, until_caught_up)


def capture(spark: SparkSession, snapshots: DataFrame, feed_stream: DataFrame,
            write_batch: Callable[[DataFrame, str], None], checkpoint: str,
            tables: list[str] | None = None, server: str = C.DEFAULT_SERVER,
            until_caught_up: bool = True):
    """Publish the earliest snapshot once, then stream the feed after its position.

    ``write_batch(events, batch_id)`` receives change frames, the snapshot first. ``tables``
    limits capture to those ``database.table`` names.
    """
    early = fixed_start(spark, lambda: _earliest(snapshots), checkpoint)
    snap = C.snapshot_events(C.snapshot_rows(snapshots, F.lit(early)), server)
    if tables is not None:
        dbs = sorted({t.split(".")[0] for t in tables})
        snap = C.table_filter(snap, dbs, tables)
        feed_stream = C.table_filter(feed_stream, dbs, tables)
    name = f"snapshot-{hashlib.md5(checkpoint.encode()).hexdigest()[:16]}"
    publish_snapshot_once(spark, snap, lambda df: write_batch(df, name), checkpoint)
    return follow(feed_stream, early, write_batch, checkpoint, until_caught_up)


def fixed_start(spark: SparkSession, find: Callable[[], int | None], checkpoint: str) -> int:
    """The position a capture starts after, found at its first run and stored beside the checkpoint.

    A restart continues from there, also when the snapshot is gone or the feed has grown.
    """
    path = f"{checkpoint.rstrip('/')}_start"
    if not exists(spark, f"{path}/_SUCCESS"):
        value = find()
        value = C.BEFORE_FEED if value is None else int(value)
        spark.createDataFrame([(value,)], "start long").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).first()[0]


def changes_only(spark: SparkSession, feed: DataFrame, feed_stream: DataFrame,
                 write_batch: Callable[[DataFrame, str], None], checkpoint: str,
                 start: int | None = None, until_caught_up: bool = True):
    """Capture changes with no snapshot: every event after ``start`` (default: the feed's end now)."""
    begin = fixed_start(spark, lambda: start if start is not None else feed.agg(F.max("pos")).first()[0], checkpoint)
    return follow(feed_stream, begin, write_batch, checkpoint, until_caught_up)


# ---------------------------------------------------------------------------
# A table kept current

_BOOKKEEPING = ["_pos", "_seq", "_live"]


def _state_rows(effects: DataFrame, key: str) -> DataFrame:
    values = [f for f in effects.schema["row"].dataType.fieldNames() if f != key]
    return effects.select(
        C.TABLE, key,
        *[F.col("row")[f].alias(f) for f in values],
        F.col("pos").alias("_pos"), F.col("seq").alias("_seq"), F.col("live").alias("_live"),
    )


def _latest(rows: DataFrame, key: str) -> DataFrame:
    values = [c for c in rows.columns if c not in (C.TABLE, key, *_BOOKKEEPING)]
    last = F.max_by(F.struct(*values, *_BOOKKEEPING), F.struct("_pos", "_seq"))
    return rows.groupBy(C.TABLE, key).agg(last.alias("s")).select(C.TABLE, key, "s.*")


def _changes(spark: SparkSession, table: str, key: str) -> History:
    return History(spark, f"{table}/changes", lambda rows: _latest(rows, key))


def init_table(spark: SparkSession, table: str, start_rows: DataFrame, start_pos: int) -> None:
    """Write the rows that the table starts with, once."""
    if exists(spark, f"{table}/start/_SUCCESS"):
        return
    start = start_rows.select(
        "*",
        F.lit(start_pos).cast("long").alias("_pos"), F.lit(-1).alias("_seq"), F.lit(True).alias("_live"),
    )
    start.write.mode("overwrite").parquet(f"{table}/start")


def merge_effects(effects: DataFrame, batch_id: str, table: str, key: str = C.ID) -> None:
    """Add one micro-batch's keyed effects to a table."""
    _changes(effects.sparkSession, table, key).add(batch_id, _state_rows(effects, key))


def current(spark: SparkSession, table: str, key: str = C.ID) -> DataFrame:
    """The table as of the last merged batch: one row per live key."""
    rows, changed = spark.read.parquet(f"{table}/start"), _changes(spark, table, key).total()
    if changed is not None:
        rows = _latest(rows.unionByName(changed), key)
    return rows.where("_live").drop(*_BOOKKEEPING)


def upsert_stream(spark: SparkSession, snapshots: DataFrame, feed_stream: DataFrame,
                  table: str, checkpoint: str, until_caught_up: bool = True, key: str = C.ID):
    """Keep ``table`` current: the earliest snapshot's rows, then every batch's changes."""
    early = fixed_start(spark, lambda: _earliest(snapshots), checkpoint)
    init_table(spark, table, C.snapshot_rows(snapshots, F.lit(early)), early)
    events = feed_stream.where(F.col("pos") > early).select(*C.EVENT_COLUMNS)
    return effects_stream(C.effects(events, key), table, checkpoint, until_caught_up, key)


def effects_stream(effects: DataFrame, table: str, checkpoint: str, until_caught_up: bool = True, key: str = C.ID):
    """Merge a stream of keyed effects into a table that :func:`init_table` made."""
    return run_batches(effects, lambda batch, batch_id: merge_effects(batch, batch_id, table, key), checkpoint, until_caught_up)
