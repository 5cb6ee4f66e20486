"""Properties checked on generated inputs: tokens and change replay."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from driftwood.operators import changes as C
from driftwood.operators import words as W
from driftwood.schemas import CHANGE_SCHEMA, SNAPSHOT_SCHEMA, TOPIC_SCHEMA

SLOW = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

# Text drawn from ASCII word characters, separators, accented and dotted letters and CJK.
TEXT = st.text(alphabet=st.sampled_from(list("abcXYZ019_ '.,-\t") + ["é", "İ", "ß", "中", "K"]), max_size=40)


def python_tokens(text: str) -> list[str]:
    return [t for t in re.split(r"[^A-Za-z0-9_]+", text.lower()) if t]


@SLOW
@given(st.lists(TEXT, min_size=1, max_size=8))
def test_tokens_match_python(spark, lines):
    rows = [(None, s.encode(), "t", 0, i, None, 0) for i, s in enumerate(lines)]
    got = {}
    for r in W.word_tokens(spark.createDataFrame(rows, TOPIC_SCHEMA)).collect():
        got.setdefault(r["offset"], []).append((r["position"], r["word"]))
    for i, s in enumerate(lines):
        assert [w for _, w in sorted(got.get(i, []))] == python_tokens(s)


def image(i, v):
    return (i, "u", str(v), None, "pv", None)


# A made-up feed over a few keys: inserts, updates (sometimes changing the key), deletes.
EVENT = st.tuples(st.sampled_from(["c", "u", "d"]), st.integers(0, 4), st.integers(0, 4), st.integers(0, 9))


@SLOW
@given(st.lists(EVENT, max_size=25), st.lists(st.integers(0, 4), unique=True, max_size=4))
def test_replay_equals_sequential_application(spark, events, start_keys):
    start = {k: image(k, 100 + k) for k in start_keys}
    feed, state = [], dict(start)
    for pos, (op, a, b, v) in enumerate(events, start=1):
        if op == "c":
            feed.append(("s.db.t", pos, "c", None, image(a, v), None))
            state[a] = image(a, v)
        elif op == "u":
            feed.append(("s.db.t", pos, "u", image(a, v), image(b, v), None))
            state.pop(a, None)
            state[b] = image(b, v)
        else:
            feed.append(("s.db.t", pos, "d", image(a, v), None, None))
            state.pop(a, None)
    feed_df = spark.createDataFrame(feed + feed[:3], CHANGE_SCHEMA)  # with redeliveries
    snap = spark.createDataFrame([(0, "db.t", *row) for row in start.values()], SNAPSHOT_SCHEMA)
    got = C.replay(C.snapshot_rows(snap, F.lit(0)), 0, feed_df, 10**6)
    assert sorted((r["id"], r["item_id"]) for r in got.collect()) == sorted((k, row[2]) for k, row in state.items())


# Made-up token streams: (partition, offset, word) with a few words and partitions.
TOKENS = st.lists(st.tuples(st.integers(0, 2), st.integers(0, 30), st.sampled_from(["a", "b", "c"])), max_size=40)


@SLOW
@given(TOKENS, st.integers(1, 7))
def test_running_totals_laws(spark, tokens, chunk):
    rows = [("t", p, o, i, w) for i, (p, o, w) in enumerate(tokens)]
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, position int, word string")
    got = [tuple(r) for r in W.running_word_totals(df, chunk_messages=chunk).collect()]
    by_word = {}
    for topic, part, off, pos, word, rc in got:
        by_word.setdefault(word, []).append(((part, off, pos), rc))
    for word, items in by_word.items():
        counts = sorted(rc for _, rc in items)
        assert counts == list(range(1, len(items) + 1))
        for p in {k[0] for k, _ in items}:
            ordered = [rc for k, rc in sorted(items) if k[0] == p]
            assert ordered == sorted(ordered)
    assert len(got) == len(rows)


RENAMES = st.lists(st.tuples(st.integers(0, 3), st.integers(0, 3)).filter(lambda ab: ab[0] != ab[1]), max_size=12)


@SLOW
@given(RENAMES)
def test_key_lineage_follows_every_chain(spark, pairs):
    feed = [("s.db.t", pos, "u", image(a, 0), image(b, 0), None) for pos, (a, b) in enumerate(pairs, start=1)]
    expected = {}
    for pos, (a, b) in enumerate(pairs, start=1):
        cur, p, hops = b, pos, 1
        while True:
            nxt = [(q, y) for q, (x, y) in enumerate(pairs, start=1) if x == cur and q > p]
            if not nxt:
                break
            p, cur = nxt[0]
            hops += 1
        expected[pos] = (a, cur, hops)
    got = {}
    if feed:
        got = {r["pos"]: (r["old_id"], r["final_id"], r["hops"])
               for r in C.key_lineage(spark.createDataFrame(feed, CHANGE_SCHEMA)).collect()}
    assert got == expected


# Made-up message bodies: JSON values, sometimes wrapped in white space or followed by junk.
JSON_VALUES = st.recursive(
    st.none() | st.booleans() | st.integers(-10**6, 10**6) | st.text(alphabet="ab]}[{\\\"' ", max_size=6),
    lambda inner: st.lists(inner, max_size=3) | st.dictionaries(st.sampled_from(["user_id", "ts", "x", "y"]), inner,
                                                                  max_size=3),
    max_leaves=8,
)
SUFFIXES = st.sampled_from(["", " ", "\n", "]", "}", "]}", "] junk }", " {}", ",1", " tail", "}}", "]]"])


@SLOW
@given(st.lists(st.tuples(JSON_VALUES, SUFFIXES, st.sampled_from(["", " ", "\t"])), min_size=1, max_size=10))
def test_body_verdicts_match_python(spark, items):
    import json

    from driftwood.operators import events as E
    from tests.test_bodies import python_status

    values = [(pre + json.dumps(v) + suf).encode() for v, suf, pre in items]
    rows = [(None, v, "t", 0, i, None, 0) for i, v in enumerate(values)]
    got = {r["offset"]: r["status"] for r in E.quarantine(spark.createDataFrame(rows, TOPIC_SCHEMA)).collect()}
    for i, v in enumerate(values):
        assert got[i] == python_status(v)[0], v


@SLOW
@given(st.lists(EVENT, min_size=1, max_size=20), st.lists(st.integers(0, 4), unique=True, max_size=4),
       st.integers(1, 4), st.integers(0, 3))
def test_upsert_table_equals_sequential_application(spark, events, start_keys, batches, replay):
    from driftwood.session import work_dir
    from driftwood.streaming import capture as CAP

    start = {k: image(k, 100 + k) for k in start_keys}
    feed, state = [], dict(start)
    for pos, (op, a, b, v) in enumerate(events, start=1):
        if op == "c":
            feed.append(("s.db.t", pos, "c", None, image(a, v), None))
            state[a] = image(a, v)
        elif op == "u":
            feed.append(("s.db.t", pos, "u", image(a, v), image(b, v), None))
            state.pop(a, None)
            state[b] = image(b, v)
        else:
            feed.append(("s.db.t", pos, "d", image(a, v), None, None))
            state.pop(a, None)
    table = work_dir(spark, "prop-upsert")
    snap = spark.createDataFrame([(0, "db.t", *row) for row in start.values()], SNAPSHOT_SCHEMA)
    CAP.init_table(spark, table, C.snapshot_rows(snap, F.lit(0)), 0)
    size = -(-len(feed) // batches)
    chunks = [feed[i:i + size] for i in range(0, len(feed), size)]
    for batch_id, chunk in enumerate(chunks):
        frame = spark.createDataFrame(chunk + chunk[:1], CHANGE_SCHEMA).select(*C.EVENT_COLUMNS)
        for _ in range(1 + (batch_id == replay % len(chunks))):
            CAP.merge_effects(C.effects(frame), f"query-{batch_id}", table)
    got = sorted((r["id"], r["item_id"]) for r in CAP.current(spark, table).collect())
    assert got == sorted((k, row[2]) for k, row in state.items())


@SLOW
@given(st.lists(st.sampled_from(["hot"] * 40 + ["warm"] * 15 + [f"w{i}" for i in range(60)]), min_size=1,
                max_size=400), st.integers(1, 4))
def test_frequent_words_bounds_with_tiny_summaries(spark, tokens, parts):
    # support 0.2 and tolerance 0.1 leave each partition 20 counters for up to 62 words.
    words = spark.createDataFrame([(w,) for w in tokens], "word string").repartition(parts)
    total = len(tokens)
    exact = {w: tokens.count(w) for w in set(tokens)}
    got = {r["word"]: r["est_count"] for r in W.approx_frequent_words(words, 0.2, 0.1).collect()}
    for w, f in exact.items():
        if f >= 0.2 * total:
            assert w in got
        if f < 0.1 * total:
            assert w not in got
    for w, est in got.items():
        assert abs(est - exact[w]) <= 0.1 * total


@SLOW
@given(st.lists(EVENT, min_size=1, max_size=15))
def test_canal_messages_round_trip(spark, events):
    feed = []
    for pos, (op, a, b, v) in enumerate(events, start=1):
        before = None if op == "c" else (a, None if v % 3 == 0 else "u", str(v), None, "pv", None)
        after = None if op == "d" else (b if op == "u" else a, "u", str(v), str(v) if v % 2 else None, "buy", "t")
        feed.append(("s.db.t", pos, op, before, after, None))
    log = C.changelog(spark.createDataFrame(feed, CHANGE_SCHEMA))
    back = C.canal_to_changelog(C.canal_messages(log))
    want = log.select(F.when(F.col("kind").isin("+I", "+U"), "+I").otherwise("-D").alias("kind"),
                      "id", "user_id", "item_id", "category_id", "behavior", "ts")
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


ROW = st.tuples(st.sampled_from(["x", "y", None]), st.sampled_from(["pv", "buy", None]))
SNAPSHOT = st.dictionaries(st.integers(0, 6), ROW, max_size=6)


@SLOW
@given(SNAPSHOT, SNAPSHOT)
def test_snapshot_diff_matches_dictionaries(spark, old, new):
    def frame(pos, rows):
        data = [(pos, "db.t", k, u, "i", None, b, "t") for k, (u, b) in rows.items()]
        return C.snapshot_rows(spark.createDataFrame(data, SNAPSHOT_SCHEMA), F.lit(pos))

    got = {r["id"]: r["op"] for r in C.snapshot_diff(frame(1, old), frame(2, new)).collect()}
    want = {}
    for k in set(old) | set(new):
        if k not in old:
            want[k] = "c"
        elif k not in new:
            want[k] = "d"
        elif old[k] != new[k]:
            want[k] = "u"
    assert got == want
