"""Streams over staged input with restarts, replays and a stop between write and commit."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from driftwood.operators import changes as C
from driftwood.operators import words as W
from driftwood.plans import tables
from driftwood.sources import changes as feeds
from driftwood.sources.topic import TopicSource, read_topic_stream
from driftwood.streaming import capture as CAP
from driftwood.streaming import words as SW
from tests.conftest import data_dir

STAGES = 3


def local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def lose_commit(checkpoint: str, batch_id: int) -> None:
    """Simulate a stop after the sink wrote a batch but before the batch was committed."""
    folder = os.path.join(local(checkpoint), "commits")
    for name in (str(batch_id), f".{batch_id}.crc"):
        if os.path.exists(os.path.join(folder, name)):
            os.remove(os.path.join(folder, name))


def stage(df, folder, column, stages=STAGES):
    """Yield after writing each successive range of ``column`` as new files in ``folder``."""
    bounds = df.agg(F.min(column), F.max(column)).first()
    lo, hi = bounds[0], bounds[1]
    step = (hi - lo) // stages + 1
    for i in range(stages):
        part = df.where((F.col(column) >= lo + i * step) & (F.col(column) < lo + (i + 1) * step))
        part.write.mode("append").parquet(folder)
        yield i


def test_update_mode_totals_survive_restarts(spark, scratch):
    messages = tables.text_messages(spark, data_dir("sf0.01"))
    src = TopicSource(path=f"{scratch}/in")
    for _ in stage(messages, src.path, "offset"):
        stream = read_topic_stream(spark, src, max_files_per_trigger=1)
        SW.write_updates(SW.total_updates(stream), f"{scratch}/updates", f"{scratch}/cp")
    got = SW.latest_totals(spark, f"{scratch}/updates")
    want = W.word_totals(W.word_tokens(messages).select("word"))
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_capture_publishes_the_snapshot_once(spark, scratch):
    d = data_dir("sf0.01")
    snaps = tables.table_snapshots(spark, d)
    feed = tables.change_events(spark, d)
    out = f"{scratch}/events"

    def write(events, batch_id):
        events.write.mode("append").parquet(f"{out}/batch={batch_id}")

    for _ in stage(feed, f"{scratch}/feed", "pos"):
        CAP.capture(spark, snaps, feeds.read_feed_stream(spark, f"{scratch}/feed"), write, f"{scratch}/cp")
    got = spark.read.parquet(out).select(*C.EVENT_COLUMNS)
    want = C.initial_capture(snaps, feed)
    assert got.count() == want.count()
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_upsert_table_with_restarts_and_a_replayed_batch(spark, scratch):
    d = data_dir("sf0.01")
    snaps = tables.table_snapshots(spark, d)
    feed = tables.change_events(spark, d)
    table = f"{scratch}/table"
    for i in stage(feed, f"{scratch}/feed", "pos"):
        CAP.upsert_stream(spark, snaps, feeds.read_feed_stream(spark, f"{scratch}/feed", 1), table, f"{scratch}/cp")
        if i == 0:
            # A stop between write and commit: the next run merges this batch again.
            lose_commit(f"{scratch}/cp", max(int(name) for name in os.listdir(f"{local(scratch)}/cp/commits") if name.isdigit()))
    early = snaps.agg(F.min("snapshot_pos")).first()[0]
    end = feed.agg(F.max("pos")).first()[0]
    want = C.replay(C.snapshot_rows(snaps, F.lit(early)), early, feed, end)
    got = CAP.current(spark, table)
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_quarantine_writes_events_and_malformed_apart(spark, scratch):
    from driftwood.plans import events as jobs

    verdicts = jobs.events_quarantine_malformed(spark, data_dir("sf0.01"), out_dir=scratch)
    events = spark.read.parquet(f"{scratch}/messages/status=ok")
    quarantined = spark.read.parquet(f"{scratch}/messages/status=malformed")
    assert events.count() == verdicts.where("status = 'ok'").count()
    assert events.where(F.col("raw").isNotNull()).isEmpty()
    assert quarantined.count() == verdicts.where("status = 'malformed'").count()
    assert quarantined.where(F.col("raw").isNull()).isEmpty()


def change(pos, table="shop.user_log", key=None):
    """A made-up insert at a feed position."""
    image = (key if key is not None else pos, "u", "i", "c", "pv", "2026-11-01 00:00:00")
    return (f"binlog01.{table}", pos, "c", None, image, None)


def write_changes(spark, path, *positions):
    schema = feeds.read_feed(spark, f"{data_dir('sf0.001')}/change_events.parquet").schema
    rows = [change(pos) for pos in positions]
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(path)


def snapshots_at(spark, *positions):
    schema = tables.table_snapshots(spark, data_dir("sf0.001")).schema
    return spark.createDataFrame([(pos, "shop.user_log", 7, "u", "i", "c", "pv", None) for pos in positions], schema)


def test_capture_keeps_late_events_and_drops_redeliveries(spark, scratch):
    seen = []

    def write(events, batch_id):
        seen.extend(row.pos for row in events.collect())

    for positions in ((100, 2_000_000), (50, 100), (2_000_000, 60, 60)):
        write_changes(spark, f"{scratch}/feed", *positions)
        CAP.capture(spark, snapshots_at(spark, 10), feeds.read_feed_stream(spark, f"{scratch}/feed"), write, f"{scratch}/cp")
    assert sorted(seen) == [0, 50, 60, 100, 2_000_000]


def test_capture_goes_on_after_its_snapshot_is_deleted(spark, scratch):
    seen = []

    def write(events, batch_id):
        seen.extend(row.pos for row in events.collect())

    for positions, snapshots in (((15,), (10, 70)), ((20, 80), (70,))):
        write_changes(spark, f"{scratch}/feed", *positions)
        CAP.capture(spark, snapshots_at(spark, *snapshots), feeds.read_feed_stream(spark, f"{scratch}/feed"), write, f"{scratch}/cp")
    assert sorted(seen) == [0, 15, 20, 80]


def test_capture_reads_few_folders_however_many_batches_there_were(spark, scratch):
    """Of 21 batches' positions, a batch finds a late event and redeliveries from four folders."""
    seen = []
    positions = [[200 * i + 100, 40_000 * i + 1] for i in range(20)] + [[100, 150, 1, 3900]]
    for batch in positions:
        write_changes(spark, f"{scratch}/feed", *batch)
    feed = feeds.read_feed_stream(spark, f"{scratch}/feed", max_files_per_trigger=1)
    CAP.follow(feed, 0, lambda events, batch_id: seen.extend(row.pos for row in events.collect()), f"{scratch}/cp")
    assert sorted(seen) == sorted({pos for batch in positions for pos in batch})
    history = CAP.History(spark, f"{scratch}/cp_positions", CAP.merge_positions)
    query = os.listdir(f"{local(scratch)}/cp_positions")[0]
    assert len(history.before(f"{query}-20").inputFiles()) <= 2 * 8
    assert len(list(history._folders(query, 10_000))) <= 14


def test_history_adds_up_after_every_batch_and_replay(spark, scratch):
    history = CAP.History(spark, f"{scratch}/sums", lambda rows: rows.groupBy("k").agg(F.sum("n").alias("n")))
    want = 0
    for number in range(11):
        before = history.before(f"a-b-{number}")
        assert (0 if before is None else before.agg(F.sum("n")).first()[0]) == want
        for _ in range(1 + number % 2):
            history.add(f"a-b-{number}", spark.createDataFrame([("x", 1 << number)], "k string, n long").coalesce(1))
        want += 1 << number
        assert [row.n for row in history.total().collect()] == [want]


def test_a_resumed_job_publishes_the_snapshot_once(spark, scratch):
    from driftwood.plans import changes as jobs

    first = jobs.table_changelog_to_canal_topic(spark, data_dir("sf0.001"), base=scratch).count()
    assert jobs.table_changelog_to_canal_topic(spark, data_dir("sf0.001"), base=scratch).count() == first
