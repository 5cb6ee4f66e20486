"""Message bodies: well-formedness, field extraction and strict failure."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from driftwood.functions import bodies
from driftwood.operators import events as E
from driftwood.schemas import EVENT_FIELDS, TOPIC_SCHEMA
from tests.conftest import data_dir

# Made-up message bodies covering each kind of input the topic may carry.
CASES = [
    (b'{"user_id":"1","item_id":"2","category_id":"3","behavior":"pv","ts":"2026-11-01 00:00:00"}', "ok",
     ("1", "2", "3", "pv", "2026-11-01 00:00:00")),
    (b'  {"user_id": 1000520, "behavior": " buy"}\n', "ok", ("1000520", None, None, " buy", None)),
    (b'{"user_id":{"a": 1},"z":1}', "ok", ('{"a":1}', None, None, None, None)),
    (b'{"user_id":1.50,"item_id":2e3,"category_id":-0,"behavior":"1.50","ts":123456789012345678901234567890.10}', "ok",
     ("1.50", "2e3", "-0", "1.50", "123456789012345678901234567890.10")),
    (b'{"user_id":1,"n":"\\" 7.0","user_id":"last","item_id":[1,2.5],"ts":"x","ts":null}', "ok", ("last", "[1,2.5]", None, None, None)),
    (b"{'user_id':'1'}", "malformed", None),
    (b'{"z":NaN}', "malformed", None),
    (b'{"z":01}', "malformed", None),
    (b'{}', "ok", (None, None, None, None, None)),
    (b'{"USER_ID":"1","Behavior":"PV"}', "ok", (None, None, None, None, None)),
    (b'{"user_id":null,"ts":"1762000000000"}', "ok", (None, None, None, None, "1762000000000")),
    (b'{"user_id":"1"} tail', "malformed", None),
    (b'{"user_id":"1"} {"user_id":"2"}', "malformed", None),
    (b'{"user_id":"1"}] junk }', "malformed", None),
    (b'{"user_id":"1"}]}', "malformed", None),
    (b'{"user_id":"[1]","a":[{"b":"]"}]}', "ok", ("[1]", None, None, None, None)),
    (b'{"user_id":"1",', "malformed", None),
    (b'user_id=1 behavior=pv', "malformed", None),
    (b'[{"user_id":"1"}]', "malformed", None),
    (b'null', "malformed", None),
    (b'{"user_id":"\xc3"}', "malformed", None),
    (b'', "empty", None),
    (b' \t\n', "empty", None),
    (None, "empty", None),
]


def topic_frame(spark, values):
    rows = [(None, v, "t", 0, i, None, 0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, TOPIC_SCHEMA)


def test_status_and_fields_of_handmade_bodies(spark):
    got = E.quarantine(topic_frame(spark, [c[0] for c in CASES])).orderBy("offset").collect()
    for (value, status, fields), row in zip(CASES, got):
        assert row["status"] == status, value
        if fields is not None:
            assert tuple(row[f] for f in EVENT_FIELDS) == fields, value
        else:
            assert all(row[f] is None for f in EVENT_FIELDS)
        assert row["raw"] == (None if value is None else value.decode("utf-8", "replace")) or b"\xc3" in value


def python_status(value):
    """Brute-force reading of the body rules with Python's strict JSON parser."""
    if value is None:
        return "empty", None
    try:
        text = bytes(value).decode("utf-8")
    except UnicodeDecodeError:
        return "malformed", None
    if text.strip(" \t\n\r") == "":
        return "empty", None
    try:
        obj = json.loads(text, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except ValueError:
        return "malformed", None
    if not isinstance(obj, dict):
        return "malformed", None

    def text_of(v):
        if v is None:
            return None
        if isinstance(v, str):
            return v
        if isinstance(v, bool):
            return "true" if v else "false"
        if isinstance(v, (int, float)):
            return json.dumps(v)
        return json.dumps(v, separators=(",", ":"))

    return "ok", tuple(text_of(obj.get(f)) for f in EVENT_FIELDS)


@pytest.mark.parametrize("sf", ["odd", "sf0.01"])
def test_quarantine_matches_python_parser(spark, sf):
    messages = spark.read.parquet(f"{data_dir(sf)}/behavior_messages.parquet")
    got = {
        (r["partition"], r["offset"]): (r["status"], tuple(r[f] for f in EVENT_FIELDS))
        for r in E.quarantine(messages).collect()
    }
    for r in messages.select("partition", "offset", "value").collect():
        status, fields = python_status(r["value"])
        g_status, g_fields = got[(r["partition"], r["offset"])]
        assert g_status == status, r["value"]
        if status == "ok":
            assert g_fields == fields, r["value"]


def test_strict_parse_fails_even_when_only_counting(spark):
    frame = topic_frame(spark, [CASES[0][0], b"not json"])
    with pytest.raises(Exception, match="malformed message body"):
        E.parse_strict(frame).count()


def test_strict_parse_skips_empty_values(spark):
    frame = topic_frame(spark, [CASES[0][0], b"", None, b"  "])
    rows = E.parse_strict(frame).collect()
    assert [r["user_id"] for r in rows] == ["1"]


def test_lenient_parse_keeps_retries_and_drops_malformed(spark):
    frame = topic_frame(spark, [CASES[0][0], CASES[0][0], b"[1]", None])
    assert E.parse_lenient(frame).count() == 2


def test_field_type_report_types(spark):
    frame = topic_frame(spark, [b'{"a":"x","b":1,"c":true,"d":null,"e":{"f":1},"g":[1],"user_id":2.5}', b'{"a":3}'])
    got = {(r["field"], r["json_type"]): (r["messages"], r["declared"]) for r in E.field_type_report(frame).collect()}
    assert got == {
        ("a", "string"): (1, False), ("a", "number"): (1, False), ("b", "number"): (1, False),
        ("c", "boolean"): (1, False), ("d", "null"): (1, False), ("e", "object"): (1, False),
        ("g", "array"): (1, False), ("user_id", "number"): (1, True),
    }


def test_field_type_report_takes_the_last_value_of_a_repeated_name(spark):
    """The bodies are made up, some of them broken on purpose."""
    frame = topic_frame(spark, [b'{"a":1,"b":2,"a":"x","A":1,"a":null}', b'{"b":1,"b":[{"b":2}]}', b"{}", b" ", None, b'{"a":1', b"[1]"])
    got = {(r["field"], r["json_type"]): r["messages"] for r in E.field_type_report(frame).collect()}
    assert got == {("a", "null"): 1, ("A", "number"): 1, ("b", "number"): 1, ("b", "array"): 1}


def test_field_type_report_does_not_parse_a_body_for_every_field(spark):
    plan = E.field_type_report(topic_frame(spark, [b"{}"]))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(MapType") == 1


def test_skewed_keys_share_and_partitions(spark):
    rows = [(b"hot", b"{}", "t", p, i, None, 0) for i, p in enumerate([0, 0, 1, 1, 1])]
    rows += [(None, b"{}", "t", 2, 100 + i, None, 0) for i in range(4)] + [(b"cold", b"{}", "t", 3, 200, None, 0)]
    frame = spark.createDataFrame(rows, TOPIC_SCHEMA)
    got = {r["key"]: (r["messages"], r["share"], r["partitions"]) for r in E.skewed_keys(frame, 0.2).collect()}
    assert got == {"hot": (5, 0.5, 2)}


def test_retries_keep_first_offset(spark):
    rows = [(b"k", b"v", "t", 0, 5, None, 0), (b"k", b"v", "t", 0, 3, None, 0), (b"k", b"v", "t", 1, 9, None, 0),
            (None, None, "t", 0, 7, None, 0), (None, None, "t", 0, 8, None, 0), (b"k", b"v ", "t", 0, 4, None, 0)]
    frame = spark.createDataFrame(rows, TOPIC_SCHEMA)
    got = sorted((r["partition"], r["offset"]) for r in E.drop_retries(frame).collect())
    assert got == [(0, 3), (0, 4), (0, 7), (1, 9)]


def test_utc_date_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        row = spark.sql("SELECT TIMESTAMP '2026-11-02 01:30:00 UTC' AS ts").select(E.utc_date(F.col("ts"))).first()
        assert row[0] == "2026-11-02"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_lateness_report_counts(spark):
    rows = [
        (None, b'{"ts":"2026-11-01 00:00:00"}', "t", 0, 0, "2026-11-01 00:00:05", 0),
        (None, b'{"ts":"2026-11-01 00:00:00"}', "t", 0, 1, "2026-11-01 00:30:00", 0),
        (None, b'{"ts":"1793491200000"}', "t", 0, 2, "2026-11-03 00:00:00", 0),
        (None, b'{"ts":"2026-11-02 00:00:00"}', "t", 0, 3, "2026-11-01 00:00:00", 0),
        (None, b'{"ts":"yesterday"}', "t", 0, 4, "2026-11-01 00:00:00", 0),
        (None, b'not json', "t", 0, 5, "2026-11-01 00:00:00", 0),
    ]
    frame = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long, "
                                        "timestamp string, timestampType int").withColumn(
        "timestamp", F.to_timestamp("timestamp"))
    got = E.lateness_report(frame).first()
    assert (got["events"], got["on_time"], got["late"], got["very_late"], got["future"], got["no_event_time"]) == (
        5, 1, 1, 1, 1, 1)
    assert got["max_lag_seconds"] == 2 * 86400


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_distinct_users_within_five_percent(spark, sf):
    events = E.parse_lenient(spark.read.parquet(f"{data_dir(sf)}/behavior_messages.parquet"))
    exact = {r[0]: r[1] for r in events.groupBy("behavior").agg(F.count_distinct("user_id")).collect()}
    for row in E.approx_distinct_users(events).collect():
        assert abs(row["users"] - exact[row["behavior"]]) <= 0.05 * exact[row["behavior"]]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_quarantine_raw_text(spark, sf):
    messages = spark.read.parquet(f"{data_dir(sf)}/behavior_messages.parquet")
    got = {(r["partition"], r["offset"]): r["raw"] for r in E.quarantine(messages).collect()}
    for r in messages.select("partition", "offset", "value").collect():
        raw = got[(r["partition"], r["offset"])]
        if r["value"] is None:
            assert raw is None
            continue
        data = bytes(r["value"])
        try:
            assert raw == data.decode("utf-8")
        except UnicodeDecodeError:
            assert "�" in raw and raw.replace("�", "") == data.decode("utf-8", "ignore")


def test_lateness_report_matches_brute_force(spark):
    import datetime as dt

    messages = spark.read.parquet(f"{data_dir('sf0.01')}/behavior_messages.parquet")
    ok = E.classify(messages).where("status = 'ok'").select(
        "partition", "timestamp", bodies.field(F.col("_body"), "ts").alias("ts")).collect()
    expected = {}
    for r in ok:
        ts = (r["ts"] or "").strip()
        event = None
        try:
            event = dt.datetime.strptime(ts, "%Y-%m-%d %H:%M:%S")
        except ValueError:
            if ts.isdigit() and 10 <= len(ts) <= 15:
                event = dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=int(ts))
        counts = expected.setdefault(r["partition"], {"events": 0, "future": 0, "on_time": 0, "late": 0,
                                                      "very_late": 0, "no_event_time": 0})
        counts["events"] += 1
        if event is None:
            counts["no_event_time"] += 1
            continue
        lag = (r["timestamp"] - event).total_seconds()
        key = "future" if lag < 0 else "on_time" if lag <= 10 else "late" if lag <= 3600 else "very_late"
        counts[key] += 1
    report = E.lateness_report(messages).collect()
    got = {r["partition"]: {k: r[k] for k in expected[r["partition"]]} for r in report}
    assert got == expected
    # Percentiles: within one percent of rank of the exact quantiles; the maximum is exact.
    lags = {}
    for r in ok:
        ts = (r["ts"] or "").strip()
        try:
            event = dt.datetime.strptime(ts, "%Y-%m-%d %H:%M:%S")
        except ValueError:
            if not (ts.isdigit() and 10 <= len(ts) <= 15):
                continue
            event = dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=int(ts))
        lags.setdefault(r["partition"], []).append((r["timestamp"] - event).total_seconds())
    for row in report:
        values = sorted(lags[row["partition"]])
        n = len(values)
        for q, col in ((0.5, "p50_lag_seconds"), (0.99, "p99_lag_seconds")):
            lo = values[max(0, int((q - 0.01) * n) - 1)]
            hi = values[min(n - 1, int((q + 0.01) * n))]
            assert lo <= row[col] <= hi, (row["partition"], col)
        assert abs(row["max_lag_seconds"] - values[-1]) < 1e-6


def test_declared_schema_types(spark):
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField("user_id", T.LongType()), T.StructField("qty", T.IntegerType()),
                           T.StructField("note", T.StringType())])
    frame = topic_frame(spark, [b'{"user_id": 7, "qty": "3", "note": 1.5}', b'{"user_id": "x"}'])
    got = [(r["user_id"], r["qty"], r["note"]) for r in E.parse_lenient(frame, schema).orderBy("offset").collect()]
    assert got == [(7, 3, "1.5"), (None, None, None)]


def test_key_partition_conflicts(spark):
    rows = [(b"a", b"{}", "t", 0, 1, None, 0), (b"a", b"{}", "t", 1, 2, None, 0), (b"b", b"{}", "t", 2, 3, None, 0),
            (b"b", b"{}", "t", 2, 4, None, 0), (None, b"{}", "t", 3, 5, None, 0), (None, b"{}", "t", 4, 6, None, 0)]
    got = [tuple(r) for r in E.key_partition_conflicts(spark.createDataFrame(rows, TOPIC_SCHEMA)).collect()]
    assert got == [("t", "a", 2, 2)]


def test_only_bodies_with_rewritten_numbers_are_searched_for_them(spark):
    # Bodies made up for the test.
    texts = ['{"user_id":-0,"item_id":1e400,"category_id":"1.5E3","behavior":[1.50],"ts":2.50}', '{"user_id":"0","item_id":0,"ts":"Infinity"}']
    rows = [(None, bytearray(text, "utf-8"), "t", 0, offset, None, 0) for offset, text in enumerate(texts)]
    events = E.parse_lenient(spark.createDataFrame(rows, TOPIC_SCHEMA)).orderBy("offset")
    assert [tuple(row)[3:] for row in events.collect()] == [
        ("-0", "1e400", "1.5E3", "[1.5]", "2.50"), ("0", "0", None, None, "Infinity"),
    ]
    for_every_message = events.select(F.inline(bodies.parse_once(F.lit(b"{}"), ["ts"])))
    plan = for_every_message._jdf.queryExecution().analyzed().toString()
    assert "RLIKE" not in next(line for line in plan.splitlines() if "inline" in line)


def test_event_times_have_one_form(spark):
    # Times made up for the test.
    times = ["2026-11-02 23:06:26", "2026-02-30 00:00:00", "0000-01-01 00:00:00", "2026-11-02T23:06:26", "2026-11-02", "2026-11-02 24:00:00", "1500"]
    rows = spark.createDataFrame([(time,) for time in times], "ts string").select(F.unix_millis(E.event_time(F.col("ts"))))
    assert [row[0] for row in rows.collect()] == [1793660786000, None, -62167219200000, None, None, None, 1500]
