"""Change data on made-up feeds: changelog, encodings, replay, diffs and key lineage."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from driftwood.operators import changes as C
from driftwood.plans import changes as jobs
from driftwood.plans import tables
from driftwood.schemas import CHANGE_SCHEMA, SNAPSHOT_SCHEMA
from tests.conftest import data_dir


def img(i, behavior="pv", user="u1"):
    return (i, user, f"item{i}", None, behavior, "2026-11-01 00:00:00")


# A made-up feed: insert, update, key-changing update, delete, re-insert, a redelivery,
# a short topic and a NULL field.
FEED = [
    ("srv.shop.user_log", 11, "c", None, img(1)),
    ("srv.shop.user_log", 12, "u", img(1), img(1, "buy")),
    ("srv.shop.user_log", 13, "u", img(2), img(5)),
    ("srv.shop.user_log", 14, "d", img(3), None),
    ("srv.shop.user_log", 15, "c", None, img(3, "cart")),
    ("srv.shop.user_log", 15, "c", None, img(3, "cart")),
    ("shop.user_log", 16, "u", img(5), img(6)),
    ("srv.other.user_log", 17, "u", img(1), img(1)),
    ("srv.shop.user_log", 18, "u", img(6), img(2)),
]
SNAPSHOT = [(10, "shop.user_log", *img(2)), (10, "shop.user_log", *img(3)), (10, "other.user_log", *img(1)),
            (20, "shop.user_log", *img(1, "buy")), (20, "shop.user_log", *img(3, "cart")),
            (20, "shop.user_log", *img(2)), (20, "other.user_log", *img(1))]


@pytest.fixture()
def feed(spark):
    return spark.createDataFrame([(*r, None) for r in FEED], CHANGE_SCHEMA)


@pytest.fixture()
def snaps(spark):
    return spark.createDataFrame(SNAPSHOT, SNAPSHOT_SCHEMA)


def test_source_table_takes_last_two_parts(spark):
    df = spark.createDataFrame([("a.b.c",), ("b.c",), ("x.a.b.c",)], "topic string")
    assert [r[0] for r in df.select(C.source_table("topic")).collect()] == ["b.c", "b.c", "b.c"]


def test_changelog_rows(feed):
    rows = sorted((r["pos"], r["seq"], r["kind"], r["id"]) for r in C.changelog(C.distinct_events(feed)).collect())
    assert rows[:6] == [(11, 0, "+I", 1), (12, 0, "-U", 1), (12, 1, "+U", 1), (13, 0, "-U", 2), (13, 1, "+U", 5),
                        (14, 0, "-D", 3)]
    assert len(rows) == 13


def test_initial_capture_has_no_gap_or_overlap(snaps, feed):
    got = C.initial_capture(snaps, feed).collect()
    reads = [r for r in got if r["op"] == "r"]
    assert {(r["topic"], r["after"]["id"]) for r in reads} == {
        ("binlog01.shop.user_log", 2), ("binlog01.shop.user_log", 3), ("binlog01.other.user_log", 1)}
    assert sorted(r["pos"] for r in got if r["op"] != "r") == [11, 12, 13, 14, 15, 16, 17, 18]


def test_replay_reaches_the_later_snapshot(snaps, feed):
    early, late = C.snapshot_positions(snaps)
    replayed = C.replay(C.snapshot_rows(snaps, early), early, feed, late)
    expected = C.snapshot_rows(snaps, late).select(*replayed.columns)
    assert replayed.exceptAll(expected).isEmpty() and expected.exceptAll(replayed).isEmpty()
    assert C.consistency_issues(replayed, C.snapshot_rows(snaps, late)).isEmpty()


def test_net_changes_equal_snapshot_diff(snaps, feed):
    early, late = C.snapshot_positions(snaps)
    net = C.net_changes(C.snapshot_rows(snaps, early), early, feed, late)
    diff = C.snapshot_diff(C.snapshot_rows(snaps, early), C.snapshot_rows(snaps, late))
    assert net.exceptAll(diff).isEmpty() and diff.exceptAll(net).isEmpty()
    assert sorted((r["id"], r["op"]) for r in net.collect()) == [(1, "c"), (3, "u")]


def test_consistency_reports_each_kind(spark, snaps):
    early, late = C.snapshot_positions(snaps)
    start = C.snapshot_rows(snaps, early)
    replayed = start.where(F.col("id") != 3).unionByName(
        start.where(F.col("id") == 2).withColumn("id", F.lit(9).cast("long")))
    expected = start.withColumn("behavior", F.when(F.col("id") == 2, F.lit("fav")).otherwise(F.col("behavior")))
    got = sorted((r["id"], r["issue"]) for r in C.consistency_issues(replayed, expected).collect())
    assert got == [(2, "different"), (3, "missing"), (9, "extra")]


def test_snapshot_diff_with_empty_old_snapshot(spark, snaps):
    early, late = C.snapshot_positions(snaps)
    empty = C.snapshot_rows(snaps, early).limit(0)
    diff = C.snapshot_diff(empty, C.snapshot_rows(snaps, late))
    assert {r["op"] for r in diff.collect()} == {"c"} and diff.count() == 4


def test_key_lineage_follows_chains(feed):
    got = sorted(tuple(r) for r in C.key_lineage(feed).collect())
    # 2 -> 5 (pos 13) -> 6 (pos 16) -> 2 (pos 18)
    assert got == [(13, "shop.user_log", 2, 2, 3), (16, "shop.user_log", 5, 2, 2), (18, "shop.user_log", 6, 2, 1)]


def _lineage_brute_force(rows):
    renames = sorted(rows)
    out = {}
    for pos, table, old, new in renames:
        cur, p, hops = new, pos, 1
        while True:
            nxt = [r for r in renames if r[1] == table and r[2] == cur and r[0] > p]
            if not nxt:
                break
            p, _, _, cur = nxt[0]
            hops += 1
        out[pos] = (pos, table, old, cur, hops)
    return out


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_key_lineage_matches_brute_force(spark, sf):
    feed = tables.change_events(spark, data_dir(sf))
    renames = [tuple(r) for r in C.renames(feed).collect()]
    expected = _lineage_brute_force(renames)
    got = {r["pos"]: tuple(r) for r in C.key_lineage(feed).collect()}
    assert got == expected


def test_flatten_short_topic_and_delete(spark):
    feed = spark.createDataFrame([("shop.user_log", 1, "d", img(1), None, None),
                                  ("a.shop.t", 2, "c", None, img(2), None)], CHANGE_SCHEMA)
    got = [json.loads(r[0]) for r in C.flatten(feed).collect()]
    assert {"operation": "delete", "data": {}, "database": "user_log"} in got
    created = [g for g in got if g["operation"] == "create"][0]
    assert created["database"] == "shop" and created["table"] == "t" and "category_id" not in created["data"]


def test_canal_round_trip(spark, feed):
    log = C.changelog(C.distinct_events(feed))
    back = C.canal_to_changelog(C.canal_messages(log))
    expected = log.select(
        F.when(F.col("kind").isin("+I", "+U"), "+I").otherwise("-D").alias("kind"),
        "id", "user_id", "item_id", "category_id", "behavior", "ts")
    assert back.exceptAll(expected).isEmpty() and expected.exceptAll(back).isEmpty()


def test_canal_update_messages(spark):
    msg = json.dumps({"data": [{"id": 1, "behavior": "buy", "ts": "t"}], "old": [{"behavior": "pv"}], "type": "UPDATE"})
    got = sorted((r["kind"], r["behavior"]) for r in C.canal_to_changelog(spark.createDataFrame([(msg,)], "value string")).collect())
    assert got == [("+U", "buy"), ("-U", "pv")]


def test_messages_keep_per_key_order(spark, feed):
    msgs = C.in_key_order(C.canal_messages(C.changelog(C.distinct_events(feed))), partitions=3)
    per_part = msgs.select(F.spark_partition_id().alias("p"), "source_table", "key", "pos", "seq").collect()
    seen = {}
    for r in per_part:
        k = (r["source_table"], r["key"])
        assert seen.setdefault(k, r["p"]) == r["p"]
    keyed = [(r["source_table"], r["key"], r["pos"], r["seq"]) for r in per_part]
    for k in {(a, b) for a, b, _, _ in keyed}:
        order = [(p, s) for a, b, p, s in keyed if (a, b) == k]
        assert order == sorted(order)


def test_counts_per_table_op_ignore_redeliveries(feed):
    got = {(r["source_table"], r["op"]): r["events"] for r in C.counts_per_table_op(feed).collect()}
    assert got[("shop.user_log", "c")] == 2 and got[("shop.user_log", "u")] == 4 and got[("other.user_log", "u")] == 1


def test_replay_equals_later_snapshot_on_generated_tables(spark):
    assert jobs.snapshot_feed_consistency_check(spark, data_dir("sf0.01")).isEmpty()


def test_no_snapshot_captures_and_replays_the_whole_feed(spark, feed):
    empty = spark.createDataFrame([], SNAPSHOT_SCHEMA)
    captured = C.initial_capture(empty, feed)
    assert captured.count() == C.distinct_events(feed).count()
    early, late = C.snapshot_positions(empty)
    replayed = C.replay(C.snapshot_rows(empty, early), early, feed, F.lit(10**9))
    assert sorted((r["source_table"], r["id"]) for r in replayed.collect()) == [
        ("other.user_log", 1), ("shop.user_log", 1), ("shop.user_log", 2), ("shop.user_log", 3)]


def _flatten_brute_force(row):
    names = {"r": "read", "c": "create", "u": "update", "d": "delete"}
    parts = row["topic"].split(".")
    out = {"operation": names[row["op"]]}
    after = row["after"]
    out["data"] = {} if after is None else {k: v for k, v in after.asDict().items() if v is not None}
    if len(parts) > 1:
        out["database"] = parts[1]
    if len(parts) > 2:
        out["table"] = parts[2]
    return json.dumps(out, sort_keys=True)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_flattened_events_match_brute_force(spark, sf):
    captured = jobs._captured(spark, data_dir(sf))
    want = sorted(_flatten_brute_force(r) for r in captured.collect())
    got = sorted(json.dumps(json.loads(r[0]), sort_keys=True) for r in C.flatten(captured).collect())
    assert got == want


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_flattened_topic_keeps_only_the_captured_table(spark, sf):
    captured = C.table_filter(jobs._captured(spark, data_dir(sf)), ["shop"], ["shop.user_log"])
    want = sorted(_flatten_brute_force(r) for r in captured.collect())
    got = sorted(json.dumps(json.loads(r[0]), sort_keys=True)
                 for r in jobs.change_events_flattened_to_topic(spark, data_dir(sf)).collect())
    assert got == want


def test_other_row_shape_and_key(spark, scratch):
    """A made-up inventory table keyed by sku, with an integer column."""
    from pyspark.sql import types as T

    from driftwood.streaming import capture as CAP

    image = T.StructType([T.StructField("sku", T.LongType()), T.StructField("name", T.StringType()),
                          T.StructField("qty", T.IntegerType())])
    feed_schema = T.StructType([T.StructField("topic", T.StringType()), T.StructField("pos", T.LongType()),
                                T.StructField("op", T.StringType()), T.StructField("before", image),
                                T.StructField("after", image), T.StructField("commit_ts", T.TimestampType())])
    snap_schema = T.StructType([T.StructField("snapshot_pos", T.LongType()),
                                T.StructField("source_table", T.StringType())] + list(image.fields))
    feed = spark.createDataFrame([
        ("s.inv.stock", 2, "u", (1, "bolt", 5), (1, "bolt", 7), None),
        ("s.inv.stock", 3, "c", None, (2, "nut", None), None),
        ("s.inv.stock", 4, "u", (3, "gear", 1), (4, "gear", 1), None),
        ("s.inv.stock", 5, "d", (2, "nut", None), None, None),
    ], feed_schema)
    snaps = spark.createDataFrame([(1, "inv.stock", 1, "bolt", 5), (1, "inv.stock", 3, "gear", 1),
                                   (9, "inv.stock", 1, "bolt", 7), (9, "inv.stock", 4, "gear", 1)], snap_schema)
    early, late = C.snapshot_positions(snaps)
    start = C.snapshot_rows(snaps, early)
    replayed = C.replay(start, early, feed, late, key="sku")
    assert sorted(tuple(r) for r in replayed.collect()) == [("inv.stock", 1, "bolt", 7), ("inv.stock", 4, "gear", 1)]
    assert C.consistency_issues(replayed, C.snapshot_rows(snaps, late), key="sku").isEmpty()
    net = C.net_changes(start, early, feed, late, key="sku")
    diff = C.snapshot_diff(start, C.snapshot_rows(snaps, late), key="sku")
    assert sorted((r["sku"], r["op"]) for r in net.collect()) == sorted((r["sku"], r["op"]) for r in diff.collect())
    log = C.changelog(C.initial_capture(snaps, feed))
    assert log.columns == ["source_table", "pos", "seq", "kind", "sku", "name", "qty"]
    back = C.canal_to_changelog(C.canal_messages(log, key="sku"), image)
    assert back.count() == log.count() and back.columns == ["kind", "sku", "name", "qty"]
    assert [tuple(r)[2:] for r in C.key_lineage(feed, key="sku").collect()] == [(3, 4, 1)]
    table = f"{scratch}/inventory"
    CAP.init_table(spark, table, start, 1)
    CAP.merge_effects(C.effects(feed.select(*C.EVENT_COLUMNS), "sku"), "query-0", table, key="sku")
    got = CAP.current(spark, table, key="sku")
    assert sorted(tuple(r) for r in got.collect()) == [("inv.stock", 1, "bolt", 7), ("inv.stock", 4, "gear", 1)]


def test_only_buckets_that_differ_are_compared(spark):
    # Made-up rows; in the last one a value moves to the column beside it.
    old = [("db.t", i, "a", None) for i in range(200)]
    new = old[:-1] + [("db.t", 199, None, "a")]
    frame = lambda rows: spark.createDataFrame(rows, "source_table string, id long, x string, y string")
    bucket = F.pmod(F.xxhash64("source_table", "id"), F.lit(64))
    assert C.unequal_buckets(frame(old), frame(old[::-1]), bucket).isEmpty()
    assert C.unequal_buckets(frame(old), frame(new), bucket).count() == 1
    diff = C.snapshot_diff(frame(old), frame(new), buckets=64).collect()
    assert [(r.id, r.op) for r in diff] == [(199, "u")]
