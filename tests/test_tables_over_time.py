"""Jobs on tables and events over time, against plain Python over the same rows.

Streams read their input in several files, one a batch, and stop midway: the second call gets
further files and goes on from the same checkpoint.
"""

from __future__ import annotations

import json
import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from driftwood.operators import mixed
from driftwood.plans import changes, events
from driftwood.schemas import EVENT_FIELDS, MIXED_CHANGE_SCHEMA
from tests.conftest import data_dir
from tests.test_bodies import python_status

UTC = timezone.utc


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables_dir(request):
    return data_dir(request.param)


def rows_of(spark, tables_dir, name):
    return [row.asDict(recursive=True) for row in spark.read.parquet(f"{tables_dir}/{name}.parquet").collect()]


def in_two_runs(spark, tables_dir, names, scratch, order, job):
    """Run a streaming job over the first half of its input, then again over all of it."""
    for half in (0, 1):
        for name in names:
            rows = spark.read.parquet(f"{tables_dir}/{name}.parquet")
            middle = rows.approxQuantile(order, [0.5], 0)[0]
            part = rows.where(F.col(order) > middle) if half else rows.where(F.col(order) <= middle)
            part.repartitionByRange(2, order).write.mode("append").parquet(f"{scratch}/in/{name}.parquet")
        result = job(spark, f"{scratch}/in", base=f"{scratch}/job", max_files_per_trigger=1)
    return result


def source_of(topic):
    return ".".join(topic.split(".")[-2:])


def value(field):
    return str(field["number"]) if field["number"] is not None else field["text"]


def image(fields):
    return {f["name"]: value(f) for f in fields or []}


def timed_events(messages):
    """Event time and fields of every body that has one."""
    for row in messages:
        status, fields = python_status(row["value"])
        found = dict(zip(EVENT_FIELDS, fields or []))
        ts = found.get("ts") or ""
        try:
            at = datetime.fromtimestamp(int(ts) / 1000, UTC) if ts.isdigit() else datetime.strptime(ts, "%Y-%m-%d %H:%M:%S").replace(tzinfo=UTC)
        except ValueError:
            continue
        if status == "ok":
            yield at, found


def as_utc(moment):
    return moment.astimezone(UTC)


def test_sessions(spark, tables_dir):
    messages = {(r["topic"], r["partition"], r["key"], r["value"]): r for r in rows_of(spark, tables_dir, "behavior_messages")}
    visits = defaultdict(list)
    for at, found in sorted(timed_events(messages.values()), key=lambda pair: pair[0]):
        if found["user_id"] is None:
            continue
        own, buys = visits[found["user_id"]], (found["behavior"] or "").strip(" ").lower() == "buy"
        if own and at - own[-1][1] <= timedelta(minutes=30):
            own[-1][1:] = [at, own[-1][2] + 1, own[-1][3] + buys]
        else:
            own.append([at, at, 1, int(buys)])
    want = Counter((user, *visit) for user, own in visits.items() for visit in own)
    got = events.user_sessions(spark, tables_dir).collect()
    assert Counter((r.user_id, as_utc(r.session_start), as_utc(r.session_end), r.events, r.purchases) for r in got) == want


def test_hot_items(spark, tables_dir, scratch):
    views = defaultdict(Counter)
    for at, found in timed_events(rows_of(spark, tables_dir, "behavior_messages")):
        if found["item_id"] is not None and (found["behavior"] or "").strip(" ").lower() == "pv":
            views[at.replace(minute=0, second=0, microsecond=0)][found["item_id"]] += 1
    want = set()
    for hour, items in views.items():
        for item, n in items.items():
            rank = 1 + sum(other > n for other in items.values())
            if rank <= 3:
                want.add((hour, item, n, rank))
    got = in_two_runs(spark, tables_dir, ["behavior_messages"], scratch, "offset", events.hot_items_per_hour).collect()
    assert Counter((as_utc(r.hour_start), r.item_id, r.views, r.item_rank) for r in got) == Counter(want)


def test_abandoned_carts(spark, tables_dir, scratch):
    carts, buys, latest = set(), defaultdict(list), None
    for at, found in timed_events(rows_of(spark, tables_dir, "behavior_messages")):
        if found["user_id"] is None or found["item_id"] is None:
            continue
        latest, kind = max(latest or at, at), (found["behavior"] or "").strip(" ").lower()
        if kind == "cart":
            carts.add((found["user_id"], found["item_id"], at))
        elif kind == "buy":
            buys[found["user_id"]].append(at)
    day = timedelta(hours=24)
    want = {(u, i, at) for u, i, at in carts if at + day <= latest and not any(at <= b <= at + day for b in buys[u])}
    got = in_two_runs(spark, tables_dir, ["behavior_messages"], scratch, "offset", events.abandoned_carts).collect()
    assert want and Counter((r.user_id, r.item_id, as_utc(r.carted_at)) for r in got) == Counter(want)


def test_visitors_so_far(spark, tables_dir, scratch):
    found = [(at, f["user_id"]) for at, f in timed_events(rows_of(spark, tables_dir, "behavior_messages")) if f["user_id"] is not None]
    slots = {at.replace(minute=at.minute // 10 * 10, second=0, microsecond=0) for at, _ in found}
    want = {
        slot: len({user for at, user in found if at.date() == slot.date() and at < slot + timedelta(minutes=10)}) for slot in slots
    }
    got = in_two_runs(spark, tables_dir, ["behavior_messages"], scratch, "offset", events.visitors_so_far_per_day).collect()
    assert len(got) == len(want) and {as_utc(r.slot_start): r.visitors for r in got} == want


def test_two_topics_share_a_table(spark, tables_dir, scratch):
    names = ["behavior_messages", "app_messages"]
    want = Counter()
    for row in (row for name in names for row in rows_of(spark, tables_dir, name)):
        text = bytes(row["value"] or b"").decode("utf-8", "replace")
        try:
            # Numbers as they are written.
            body = json.loads(text, parse_int=str, parse_float=str)
        except ValueError:
            continue
        if isinstance(body, dict) and "�" not in text:
            want[row["topic"], row["partition"], row["offset"], *map(body.get, EVENT_FIELDS)] += 1
    got = in_two_runs(spark, tables_dir, names, scratch, "offset", events.event_topics_share_table)
    assert Counter(map(tuple, got.collect())) == want


def replayed(spark, tables_dir):
    """Tables before the first event and after each: position and rows by (source table, id)."""
    snapshot = rows_of(spark, tables_dir, "table_snapshots")
    start = min(row["snapshot_pos"] for row in snapshot)
    rows = {(r["source_table"], r["id"]): tuple(r[f] for f in EVENT_FIELDS) for r in snapshot if r["snapshot_pos"] == start}
    yield start, rows
    feed = {row["pos"]: row for row in rows_of(spark, tables_dir, "change_events") if row["pos"] > start}
    for pos in sorted(feed):
        event = feed[pos]
        if event["before"]:
            rows.pop((source_of(event["topic"]), event["before"]["id"]), None)
        if event["after"]:
            rows[source_of(event["topic"]), event["after"]["id"]] = tuple(event["after"][f] for f in EVENT_FIELDS)
        yield pos, rows


def test_table_at_a_position_and_row_history(spark, tables_dir):
    history, open_rows, at = [], {}, changes.cdc_table_at_position(spark, tables_dir)
    bounds = [row["snapshot_pos"] for row in rows_of(spark, tables_dir, "table_snapshots")]
    middle, snapshot = (min(bounds) + max(bounds)) // 2, None
    for pos, rows in replayed(spark, tables_dir):
        if pos <= middle:
            snapshot = dict(rows)
        for key in [key for key, (values, _) in open_rows.items() if rows.get(key) != values]:
            values, since = open_rows.pop(key)
            history.append((*key, *values, since, pos))
        for key in rows.keys() - open_rows.keys():
            open_rows[key] = (rows[key], pos)
    history += [(*key, *values, since, None) for key, (values, since) in open_rows.items()]
    assert Counter(map(tuple, at.collect())) == Counter((*key, *values) for key, values in snapshot.items())
    assert Counter(map(tuple, changes.cdc_row_history(spark, tables_dir).collect())) == Counter(history)


def test_canal_topic_keeps_a_table(spark, tables_dir, scratch):
    table = {}
    messages = {(r["partition"], r["offset"]): r["value"] for r in rows_of(spark, tables_dir, "canal_messages") if r["value"]}
    for place in sorted(messages):
        body = json.loads(bytes(messages[place]))
        source = f"{body['database']}.{body['table']}"
        for i, row in enumerate(body["data"] or []):
            if body["type"] == "UPDATE" and "id" in (old := (body["old"] or [{}] * (i + 1))[i]):
                table.pop((source, int(old["id"])), None)
            if body["type"] in ("INSERT", "UPDATE"):
                table[source, int(row["id"])] = tuple(row.get(f) for f in EVENT_FIELDS)
            elif body["type"] == "DELETE":
                table.pop((source, int(row["id"])), None)
    got = in_two_runs(spark, tables_dir, ["canal_messages"], scratch, "offset", changes.canal_topic_to_table)
    assert Counter(map(tuple, got.collect())) == Counter((*key, *values) for key, values in table.items())


def test_flattened_events_of_any_shape(spark, tables_dir):
    names = {"r": "read", "c": "create", "u": "update", "d": "delete"}
    want = {}
    for row in rows_of(spark, tables_dir, "mixed_change_events"):
        data = {f["name"]: v for f in row["after"] or [] if (v := f["text"] if f["number"] is None else f["number"]) is not None}
        _, database, table = row["topic"].split(".")
        want[row["pos"]] = {"operation": names[row["op"]], "data": data, "database": database, "table": table}
    got = changes.cdc_flatten_mixed_shapes(spark, tables_dir).collect()
    assert len(got) == len(want) and {row.pos: json.loads(row.value) for row in got} == want


def test_orders_as_placed(spark, tables_dir):
    feed = {row["pos"]: row for row in rows_of(spark, tables_dir, "mixed_change_events")}
    now, want = defaultdict(dict), Counter()
    for pos in sorted(feed):
        row = feed[pos]
        after = image(row["after"])
        if source_of(row["topic"]) == "shop.orders" and row["op"] == "c":
            item_id, user_id = (None if after.get(k) is None else int(after[k]) for k in ("item_id", "user_id"))
            item, user = now["shop.items", item_id], now["shop.users", user_id]
            want[row["row_id"], pos, item_id, user_id, after.get("amount"), item.get("price"), item.get("title"), user.get("city")] += 1
        now[source_of(row["topic"]), row["row_id"]] = {} if row["op"] == "d" else after
    assert Counter(map(tuple, changes.orders_priced_when_placed(spark, tables_dir).collect())) == want


def test_changelog_across_schema_changes(spark, tables_dir, scratch):
    feed = {row["pos"]: row for row in rows_of(spark, tables_dir, "mixed_change_events")}
    versions, want = {}, Counter()
    for pos, row in sorted(feed.items()):
        newest = row["before"] if row["after"] is None else row["after"]
        if newest is None:
            continue
        table, columns = source_of(row["topic"]), {f["name"] for f in newest}
        number, previous = versions.get(table, (0, None))
        versions[table] = number, _ = (number + (columns != previous), columns)
        entries = {"u": [(0, "-U", "before"), (1, "+U", "after")], "d": [(0, "-D", "before")]}.get(row["op"], [(0, "+I", "after")])
        for seq, kind, side in entries:
            for name, text in image(row[side]).items():
                want[table, pos, seq, kind, row["row_id"], number, name, text] += 1
    assert max(number for number, _ in versions.values()) > 1
    got = in_two_runs(spark, tables_dir, ["mixed_change_events"], scratch, "pos", changes.changelog_across_schema_changes)
    assert Counter(map(tuple, got.collect())) == want


@pytest.mark.parametrize("events_per_range", [1, 3, 100])
def test_schema_versions_do_not_depend_on_ranges(spark, events_per_range):
    # Made-up tables whose columns come and go.
    shapes = {"a": ["x", "x", "xy", "xy", "x", "xz", "xz", "x"], "b": ["y", "yx", "yx", "y"]}
    rows = [
        (f"srv.db.{table}", 10 * i + (table == "b"), "c", i, None, [(name, i, None) for name in names], None)
        for table, events in shapes.items() for i, names in enumerate(events)
    ]
    feed = spark.createDataFrame(rows + rows[3:5], MIXED_CHANGE_SCHEMA)
    got = mixed.with_schema_version(feed, events_per_range).orderBy("source_table", "pos").collect()
    assert [r.schema_version for r in got] == [1, 1, 2, 2, 3, 4, 4, 5, 1, 2, 2, 3]


@pytest.mark.parametrize("ranges", [1, 4, 1000])
def test_versions_are_carried_into_later_ranges(spark, ranges):
    # Made-up prices: item 1 changes often, item 2 once, item 3 is deleted, item 4 never existed.
    def event(table, pos, op, row, **fields):
        return (f"srv.shop.{table}", pos, op, row, None, None if op == "d" else [(k, None, v) for k, v in fields.items()], None)

    feed = [event("items", 10 * i, "u", 1, price=str(i)) for i in range(50)]
    feed += [event("items", 5, "c", 2, price="two"), event("items", 7, "c", 3, price="three"), event("items", 205, "d", 3)]
    placed = [(row, pos) for row in (1, 2, 3, 4) for pos in (3, 101, 203, 499)]
    prices = mixed.row_versions(spark.createDataFrame(feed, MIXED_CHANGE_SCHEMA), "shop.items", ["price"])
    part = mixed.position_range(prices, ranges)
    asked = spark.createDataFrame(placed + [(None, 100)], "item long, pos long")
    got = {(r.item, r.pos): r.price for r in mixed.as_of(asked, "item", prices, ["price"], part).collect()}
    want = {(1, pos): str((pos - 1) // 10) for pos in (3, 101, 203, 499)} | {(4, pos): None for pos in (3, 101, 203, 499)}
    want |= {(2, pos): "two" if pos > 5 else None for pos in (3, 101, 203, 499)}
    want |= {(3, 3): None, (3, 101): "three", (3, 203): "three", (3, 499): None, (None, 100): None}
    assert got == want


def newest_rows(spark, tables_dir):
    """The fields of every live row of the mixed feed, by table and row id."""
    rows = {}
    for row in sorted(rows_of(spark, tables_dir, "mixed_change_events"), key=lambda row: row["pos"]):
        rows[source_of(row["topic"]), row["row_id"]] = None if row["op"] == "d" or row["after"] is None else {f["name"]: f for f in row["after"]}
    return {key: fields for key, fields in rows.items() if fields is not None}


def test_wide_orders(spark, tables_dir, scratch):
    rows, want = newest_rows(spark, tables_dir), Counter()
    for (table, row_id), order in rows.items():
        if table != "shop.orders":
            continue
        user_id, item_id = ((order.get(name) or {}).get("number") for name in ("user_id", "item_id"))
        user, item = rows.get(("shop.users", user_id), {}), rows.get(("shop.items", item_id), {})
        parts = [(order, "amount"), (order, "status"), (user, "name"), (user, "city"), (item, "title"), (item, "price")]
        want[row_id, user_id, item_id, *(value(fields[name]) if name in fields else None for fields, name in parts)] += 1
    got = in_two_runs(spark, tables_dir, ["mixed_change_events"], scratch, "pos", changes.orders_with_buyer_and_item)
    assert want and Counter(map(tuple, got.collect())) == want


def test_item_sales(spark, tables_dir, scratch):
    sold = defaultdict(list)
    for (table, _), order in newest_rows(spark, tables_dir).items():
        if table == "shop.orders" and (order.get("item_id") or {}).get("number") is not None:
            sold[order["item_id"]["number"]].append(order)
    want = set()
    for item, orders in sold.items():
        texts = [(order.get("amount") or {}).get("text") or "" for order in orders]
        amounts = [Decimal(text) for text in texts if re.fullmatch(r"[0-9]{1,15}(\.[0-9]{2})?", text)]
        buyers = {(order.get("user_id") or {}).get("number") for order in orders} - {None}
        want.add((item, len(orders), len(buyers), sum(amounts) if amounts else None, max(amounts, default=None)))
    got = in_two_runs(spark, tables_dir, ["mixed_change_events"], scratch, "pos", changes.item_sales_from_changes).collect()
    assert len(got) == len(want) and set(map(tuple, got)) == want


def test_mirror_of_a_whole_database(spark, tables_dir, scratch):
    newest = {}
    for row in sorted(rows_of(spark, tables_dir, "mixed_change_events"), key=lambda row: row["pos"]):
        newest[source_of(row["topic"]), row["row_id"]] = {} if row["op"] == "d" else image(row["after"])
    want = Counter((*key, name, v) for key, fields in newest.items() for name, v in fields.items() if v is not None)
    got = in_two_runs(spark, tables_dir, ["mixed_change_events"], scratch, "pos", changes.whole_database_mirror)
    assert Counter(map(tuple, got.collect())) == want
