"""Result comparison: Spark rows against DuckDB rows as multisets of normalized values."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import json
import os

import duckdb

TABLES = ["behavior_messages", "text_messages", "change_events", "table_snapshots", "persons"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v, json_cols=False):
    if v is None:
        return None
    if hasattr(v, "asDict"):
        v = v.asDict(recursive=True)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, bool):
        return v
    return v


def parsed_json(s):
    if s is None:
        return None
    return norm(_drop_nulls(json.loads(s)))


def _drop_nulls(x):
    if isinstance(x, dict):
        return {k: _drop_nulls(v) for k, v in x.items() if v is not None}
    if isinstance(x, list):
        return [_drop_nulls(v) for v in x]
    return x


def multiset(rows, columns, json_columns=()):
    out = collections.Counter()
    for r in rows:
        vals = []
        for i, c in enumerate(columns):
            v = r[i]
            vals.append(parsed_json(v) if c in json_columns else norm(v))
        out[tuple(vals)] += 1
    return out


def assert_same(spark_df, con, sql, json_columns=()):
    columns = spark_df.columns
    got = multiset(spark_df.collect(), columns, json_columns)
    rel = con.execute(sql)
    want_cols = [d[0] for d in rel.description]
    assert want_cols == columns, (want_cols, columns)
    want = multiset(rel.fetchall(), columns, json_columns)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra, e.g. {list(extra)[:3]}"
    )
