"""Change data: capture, changelogs, replay, diffs and key lineage.

The inputs are a change feed (change frame, one row per captured row change, possibly
delivered more than once) and full snapshots of the captured tables taken at known
feed positions. Everything is a DataFrame transform, so the same code serves a batch
backfill and each micro-batch of a stream.

Replaying changes never sorts a table's history in one place. Each event becomes at most
two keyed *effects* (remove the before key, put the after row), and a key's state is
its effect with the greatest (pos, seq). That is one partially aggregated shuffle by
row key, whatever the feed's size, and redelivered events are harmless.

Row shapes are read from the frames themselves: snapshot columns, the feed's image
type and the changelog's columns. Any captured table shape works; the primary key is
the image field named by ``key`` (``id`` by default).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pyspark.sql import types as T

from driftwood.functions import render
from driftwood.schemas import ROW_IMAGE
from driftwood.session import checkpointed

DEFAULT_SERVER = "binlog01"
ID = "id"
TABLE = "source_table"
KEY = [TABLE, ID]
LOG_COLUMNS = [TABLE, "pos", "seq", "kind"]


def key_columns(key: str = ID) -> list[str]:
    """Columns identifying a captured row: its source table and its primary key."""
    return [TABLE, key]


def row_columns(frame: DataFrame, exclude=(TABLE, "snapshot_pos", "pos", "seq", "kind")) -> list[str]:
    """The captured row's own columns of a frame, in order."""
    return [c for c in frame.columns if c not in exclude]


def image_of(columns: list[str]) -> Column:
    """A row image struct of the given columns (never NULL; NULL columns stay NULL)."""
    return F.struct(*[F.col(c) for c in columns])


def _struct_fields(frame: DataFrame, column: str) -> list[str]:
    return frame.schema[column].dataType.fieldNames()


# ---------------------------------------------------------------------------
# Feed basics


def source_table(topic: Column | str = "topic") -> Column:
    """``database.table`` of an event: the topic's last two dot-separated parts."""
    col = F.col(topic) if isinstance(topic, str) else topic
    return F.substring_index(col, ".", -2)


def distinct_events(feed: DataFrame) -> DataFrame:
    """One row per feed position; redeliveries of an event are identical copies.

    Written as an aggregation by position (what ``dropDuplicates`` plans to) because
    ``dropDuplicates`` output breaks ``exceptAll`` further down in Spark 4.1.
    """
    others = [c for c in feed.columns if c != "pos"]
    return feed.groupBy("pos").agg(*[F.first(c).alias(c) for c in others]).select(*feed.columns)


# Position before any feed event: where capture starts when there is no snapshot.
BEFORE_FEED = -(2**63)


def snapshot_positions(snapshots: DataFrame) -> tuple[Column, Column]:
    """Scalar subqueries for the earliest and the latest snapshot position.

    With no snapshot at all, both are the position before the feed, so every event is
    captured and replayed onto an empty table.
    """
    pos = snapshots.select("snapshot_pos")
    before = F.lit(BEFORE_FEED).cast("long")
    return (
        F.coalesce(pos.select(F.min("snapshot_pos")).scalar(), before),
        F.coalesce(pos.select(F.max("snapshot_pos")).scalar(), before),
    )


def snapshot_bounds(snapshots: DataFrame) -> tuple[int, int]:
    """The earliest and the latest snapshot position as numbers.

    One aggregate over one column, run before the job: feed filters on plain numbers
    reach the Parquet scan (row groups and files wholly at or before a snapshot are
    skipped), which a scalar subquery cannot. With no snapshot both are the position
    before the feed.
    """
    lo, hi = snapshots.agg(F.min("snapshot_pos"), F.max("snapshot_pos")).first()
    return (BEFORE_FEED if lo is None else lo, BEFORE_FEED if hi is None else hi)


def snapshot_rows(snapshots: DataFrame, at: Column) -> DataFrame:
    """The rows (source_table and the row's columns) of the snapshot taken at ``at``."""
    return snapshots.where(F.col("snapshot_pos") == at).drop("snapshot_pos")


def snapshot_events(rows: DataFrame, server: str = DEFAULT_SERVER) -> DataFrame:
    """Snapshot rows as read events: topic ``server.database.table``, pos 0, op ``r``."""
    after = image_of(row_columns(rows))
    image_type = rows.select(after.alias("a")).schema["a"].dataType
    return rows.select(
        F.concat(F.lit(server + "."), F.col(TABLE)).alias("topic"),
        F.lit(0).cast("long").alias("pos"),
        F.lit("r").alias("op"),
        F.lit(None).cast(image_type).alias("before"),
        after.alias("after"),
    )


EVENT_COLUMNS = ["topic", "pos", "op", "before", "after"]


def changes_after(feed: DataFrame, start) -> DataFrame:
    """Distinct events with pos greater than ``start`` (a number or a scalar column)."""
    return distinct_events(feed.where(F.col("pos") > start)).select(*EVENT_COLUMNS)


def initial_capture(
    snapshots: DataFrame, feed: DataFrame, server: str = DEFAULT_SERVER, early=None
) -> DataFrame:
    """The earliest snapshot as read events, then every distinct event after its position.

    Events at or before the snapshot position are already in it and are left out, so
    there is neither a gap nor an overlap. ``early`` is that position if already known
    (see :func:`snapshot_bounds`); otherwise a scalar subquery finds it.
    """
    if early is None:
        early, _ = snapshot_positions(snapshots)
    return snapshot_events(snapshot_rows(snapshots, early), server).unionByName(
        changes_after(feed, early)
    )


def table_filter(events: DataFrame, databases, tables) -> DataFrame:
    """Events whose source table is listed and whose database is listed (exact match)."""
    src = source_table(F.col("topic"))
    database = F.substring_index(src, ".", 1)
    return events.where(database.isin(list(databases)) & src.isin(list(tables)))


def counts_per_table_op(feed: DataFrame) -> DataFrame:
    """Distinct events per (source_table, op)."""
    return feed.groupBy(source_table(F.col("topic")).alias("source_table"), "op").agg(
        F.count_distinct("pos").alias("events")
    )


# ---------------------------------------------------------------------------
# Changelog and its encodings


def changelog(events: DataFrame) -> DataFrame:
    """Typed changelog rows: ``r``/``c`` give +I, ``u`` gives -U then +U, ``d`` gives -D.

    Columns: source_table, pos, seq, kind, then the row's columns.
    """
    op = F.col("op")

    def entry(seq, kind, img):
        return F.struct(F.lit(seq).alias("seq"), F.lit(kind).alias("kind"), img.alias("img"))

    rows = F.when(op.isin("r", "c"), F.array(entry(0, "+I", F.col("after")))).when(
        op == "u", F.array(entry(0, "-U", F.col("before")), entry(1, "+U", F.col("after")))
    ).when(op == "d", F.array(entry(0, "-D", F.col("before"))))
    return events.select(
        source_table(F.col("topic")).alias(TABLE), "pos", F.inline(rows)
    ).select(TABLE, "pos", "seq", "kind", "img.*")


def event_json(events: DataFrame) -> DataFrame:
    """Each whole event as one JSON object of topic, pos, op, before and after."""
    return events.select(
        render.event_json(F.col("topic"), F.col("pos"), F.col("op"), F.col("before"), F.col("after"))
        .alias("value")
    )


def flatten(events: DataFrame) -> DataFrame:
    """Each event as ``{operation, data, database, table}`` JSON."""
    return events.select(
        render.flattened_event(F.col("topic"), F.col("op"), F.col("after")).alias("value")
    )


def canal_messages(log: DataFrame, key: str = ID) -> DataFrame:
    """Canal JSON message per changelog row, keyed by the row's primary key, with its
    (pos, seq, kind)."""
    return log.select(
        TABLE,
        F.col(key).cast("string").alias("key"),
        render.canal_value(image_of(row_columns(log)), F.col("kind")).alias("value"),
        "pos",
        "seq",
        "kind",
    )


def in_key_order(messages: DataFrame, partitions: int | None = None) -> DataFrame:
    """Co-locate each key's messages and order them by (pos, seq) inside a partition.

    A topic writer then emits every key's messages in feed order, as a single ordered
    writer would, while keys spread over all tasks.
    """
    keys = [F.col("source_table"), F.col("key")]
    spread = messages.repartition(partitions, *keys) if partitions else messages.repartition(*keys)
    return spread.sortWithinPartitions("source_table", "key", "pos", "seq")


def compacted(messages: DataFrame) -> DataFrame:
    """What a compacted topic keeps: each key's last message by (pos, seq).

    A key whose last message is a DELETE keeps a tombstone (NULL value), as log
    compaction does until tombstones expire. One partially aggregated shuffle by key.
    """
    last = F.max_by(F.struct("value", "kind"), F.struct("pos", "seq"))
    return messages.groupBy("source_table", "key").agg(last.alias("m")).select(
        "source_table", "key", F.when(F.col("m.kind").isin("+I", "+U"), F.col("m.value")).alias("value")
    )


def canal_to_changelog(messages: DataFrame, row_schema: T.StructType = ROW_IMAGE,
                       value: str = "value") -> DataFrame:
    """Canal JSON messages back to changelog rows (kind and the row's columns).

    ``row_schema`` declares the captured row. INSERT rows become +I and DELETE rows -D.
    An UPDATE gives -U for each old row (changed fields from ``old``, the rest from
    ``data``) and +U for the new one.
    """
    fields = row_schema.fieldNames()
    schema = T.StructType([
        T.StructField("data", T.ArrayType(row_schema)),
        T.StructField("old", T.ArrayType(row_schema)),
        T.StructField("type", T.StringType()),
    ])
    msg = F.from_json(F.col(value).cast("string"), schema).alias("m")
    parsed = messages.select(msg)
    typ = F.upper(F.col("m.type"))
    data = F.col("m.data")
    olds = F.col("m.old")
    merged_old = F.transform(
        data,
        lambda d, i: F.struct(*[F.coalesce(F.get(olds, i)[f], d[f]).alias(f) for f in fields]),
    )

    def tagged(arr, kind):
        return F.transform(arr, lambda r: F.struct(F.lit(kind).alias("kind"), r.alias("r")))

    rows = (
        F.when(typ == "INSERT", tagged(data, "+I"))
        .when(typ == "DELETE", tagged(data, "-D"))
        .when(typ == "UPDATE", F.concat(tagged(merged_old, "-U"), tagged(data, "+U")))
    )
    return parsed.select(F.inline(rows)).select("kind", "r.*")


# ---------------------------------------------------------------------------
# Replay, net changes and consistency


def effects(events: DataFrame, key: str = ID) -> DataFrame:
    """Keyed effects of events: ``u``/``d`` remove the before key (seq 0), ``r``/``c``/``u``
    put the after row under its key (seq 1). Columns: source_table, key, pos, seq, live, row.
    """
    op = F.col("op")
    image_type = events.schema["after"].dataType

    def effect(img, seq, live, keep):
        return F.struct(
            img[key].alias(key),
            F.lit(seq).alias("seq"),
            F.lit(live).alias("live"),
            (img if live else F.lit(None).cast(image_type)).alias("row"),
            keep.alias("keep"),
        )

    both = F.array(
        effect(F.col("before"), 0, False, op.isin("u", "d")),
        effect(F.col("after"), 1, True, op.isin("r", "c", "u")),
    )
    return (
        events.select(
            source_table(F.col("topic")).alias(TABLE),
            "pos",
            F.inline(F.filter(both, lambda e: e["keep"])),
        )
        .where(F.col(key).isNotNull())
        .drop("keep")
    )


def _start_effects(rows: DataFrame, start, key: str) -> DataFrame:
    return rows.select(
        TABLE,
        key,
        F.lit(start).cast("long").alias("pos"),
        F.lit(-1).alias("seq"),
        F.lit(True).alias("live"),
        image_of(row_columns(rows)).alias("row"),
    )


def key_states(start_rows: DataFrame, start, events: DataFrame, upto, key: str = ID) -> DataFrame:
    """Per row key touched by the start snapshot or the events in (start, upto]:
    ``start_row`` (NULL if absent at start), ``end_row`` (NULL if absent at the end) and
    ``touched`` (whether any event changed the key)."""
    keys = key_columns(key)
    window = events.where((F.col("pos") > start) & (F.col("pos") <= upto))
    eff = effects(window, key).select(*keys, "pos", "seq", "live", "row")
    all_effects = _start_effects(start_rows, start, key).unionByName(eff)
    last = F.max_by(F.struct("live", "row"), F.struct("pos", "seq"))
    states = all_effects.groupBy(*keys).agg(
        last.alias("last"),
        F.max(F.when(F.col("seq") == -1, F.col("row"))).alias("start_row"),
        F.max(F.col("seq") >= 0).alias("touched"),
    )
    return states.select(
        *keys,
        "start_row",
        F.when(F.col("last.live"), F.col("last.row")).alias("end_row"),
        "touched",
    )


def replay(start_rows: DataFrame, start, events: DataFrame, upto, key: str = ID) -> DataFrame:
    """Table state after applying events with start < pos <= upto onto ``start_rows``."""
    states = key_states(start_rows, start, events, upto, key)
    values = [f for f in _struct_fields(states, "end_row") if f != key]
    return states.where(F.col("end_row").isNotNull()).select(
        *key_columns(key), *[F.col(f"end_row.{f}").alias(f) for f in values]
    )


def row_history(start_rows: DataFrame, start, events: DataFrame, key: str = ID) -> DataFrame:
    """Every version a row has had since ``start``: its values, ``valid_from`` and ``valid_to``.

    A version ends where the row is removed or gets other values; events that change nothing
    start none. ``valid_to`` is NULL for versions that are still valid.
    """
    keys = key_columns(key)
    changes = effects(events.where(F.col("pos") > start), key).select(*keys, "pos", "seq", "live", "row")
    every = _start_effects(start_rows, start, key).unionByName(changes)
    states = every.groupBy(*keys, "pos").agg(F.max_by(F.struct("live", "row"), "seq").alias("state"))
    in_order = Window.partitionBy(*keys).orderBy("pos")
    before = F.lag("state").over(in_order)
    turns = states.withColumn("before", before).where(~F.col("state").eqNullSafe(F.col("before")))
    versions = turns.withColumn("valid_to", F.lead("pos").over(in_order)).where("state.live")
    values = [f for f in row_columns(start_rows) if f != key]
    return versions.select(*keys, *[F.col(f"state.row.{f}").alias(f) for f in values], F.col("pos").alias("valid_from"), "valid_to")


def canal_effects(messages: DataFrame, row_schema: T.StructType = ROW_IMAGE, key: str = ID) -> DataFrame:
    """Keyed effects of Canal messages, in the form of :func:`effects`, ordered by offset.

    An UPDATE removes the row with the earlier key if that changed, then puts the new row.
    Messages of other types and without a value change nothing; undeclared columns are ignored.
    """
    text_row = T.StructType([T.StructField(f, T.StringType()) for f in row_schema.fieldNames()])
    schema = T.StructType(
        [T.StructField(f, T.StringType()) for f in ("type", "database", "table")]
        + [T.StructField(f, T.ArrayType(text_row)) for f in ("data", "old")]
    )
    parsed = messages.select("offset", F.from_json(F.col("value").cast("string"), schema).alias("m"))
    kind = F.upper("m.type")
    rows = parsed.where(kind.isin("INSERT", "UPDATE", "DELETE")).select(
        F.concat_ws(".", "m.database", "m.table").alias(TABLE),
        F.col("offset").alias("pos"),
        kind.alias("kind"),
        F.col("m.old").alias("old"),
        F.posexplode("m.data").alias("i", "new"),
    )
    key_type = row_schema[key].dataType
    row = F.struct(*[F.col("new")[f.name].try_cast(f.dataType).alias(f.name) for f in row_schema.fields])
    nothing = F.lit(None).cast(row_schema)
    puts = F.col("kind") != "DELETE"
    old_key = F.when(F.col("kind") == "UPDATE", F.get("old", F.col("i"))[key])
    both = F.array(
        F.struct(old_key.try_cast(key_type).alias(key), (2 * F.col("i")).alias("seq"), F.lit(False).alias("live"), nothing.alias("row")),
        F.struct(F.col("new")[key].try_cast(key_type).alias(key), (2 * F.col("i") + 1).alias("seq"), puts.alias("live"),
                 F.when(puts, row).otherwise(nothing).alias("row")),
    )
    return rows.select(TABLE, "pos", F.inline(both)).where(F.col(key).isNotNull())


def rows_differ(a: Column, b: Column, fields) -> Column:
    """Whether any of ``fields`` differs between two row images, NULL equal to NULL."""
    out = F.lit(False)
    for f in fields:
        out = out | ~a[f].eqNullSafe(b[f])
    return out


def classify_change(before: Column, after: Column, fields) -> Column:
    """``c``, ``d`` or ``u`` for a key's old and new row; NULL when nothing changed."""
    return (
        F.when(before.isNull() & after.isNotNull(), F.lit("c"))
        .when(before.isNotNull() & after.isNull(), F.lit("d"))
        .when(before.isNotNull() & rows_differ(before, after, fields), F.lit("u"))
    )


def net_changes(start_rows: DataFrame, start, events: DataFrame, upto, key: str = ID) -> DataFrame:
    """One net change per touched row key between ``start`` and ``upto``."""
    states = key_states(start_rows, start, events, upto, key).where(F.col("touched"))
    values = [f for f in _struct_fields(states, "start_row") if f != key]
    before, after = F.col("start_row"), F.col("end_row")
    return states.select(
        *key_columns(key),
        classify_change(before, after, values).alias("op"),
        before.alias("before"),
        after.alias("after"),
    ).where(F.col("op").isNotNull())


def bucket_digests(rows: DataFrame, bucket: Column) -> DataFrame:
    """One digest per bucket of rows, whatever their order: two sums of independent 64-bit row hashes."""
    # NULLs don't change a hash, so which columns are NULL is hashed as well.
    values = [F.col(c) for c in rows.columns] + [F.col(c).isNull() for c in rows.columns]
    sums = [F.sum(F.xxhash64(F.lit(salt), *values).cast("decimal(20,0)")) for salt in (1, 2)]
    return rows.groupBy(bucket.alias("_bucket")).agg(F.struct(F.count("*"), *sums).alias("digest"))


def unequal_buckets(old_rows: DataFrame, new_rows: DataFrame, bucket: Column) -> DataFrame:
    """The buckets whose rows aren't the same in both tables."""
    new_rows = new_rows.select(*old_rows.columns)
    old, new = (bucket_digests(rows, bucket).withColumnRenamed("digest", name) for rows, name in ((old_rows, "old"), (new_rows, "new")))
    return old.join(new, "_bucket", "full_outer").where(~F.col("old").eqNullSafe(F.col("new"))).select("_bucket")


def snapshot_diff(old_rows: DataFrame, new_rows: DataFrame, key: str = ID, buckets: int = 1 << 14) -> DataFrame:
    """Net change events between two snapshots, keyed by (source_table, key).

    Rows fall into ``buckets`` by the hash of their key. Both snapshots are first reduced to a
    digest per bucket, and only rows of buckets that differ are shuffled and joined: equal
    snapshots move nothing but digests.
    """
    keys = key_columns(key)
    bucket = F.pmod(F.xxhash64(*keys), F.lit(buckets))
    # At most one small row per bucket.
    unequal = F.broadcast(unequal_buckets(old_rows, new_rows, bucket))

    def changed(rows: DataFrame, name: str) -> DataFrame:
        found = rows.withColumn("_bucket", bucket).join(unequal, "_bucket", "left_semi")
        return found.select(*keys, image_of(row_columns(rows)).alias(name))

    values = [c for c in row_columns(old_rows) if c != key]
    joined = changed(old_rows, "old").join(changed(new_rows, "new"), keys, "full_outer")
    op = classify_change(F.col("old"), F.col("new"), values)
    return joined.select(
        *keys, op.alias("op"), F.col("old").alias("before"), F.col("new").alias("after")
    ).where(F.col("op").isNotNull())


def consistency_issues(replayed: DataFrame, expected: DataFrame, key: str = ID) -> DataFrame:
    """Keys where a replayed table and an expected snapshot disagree:
    ``missing`` (only expected), ``extra`` (only replayed) or ``different``."""
    keys = key_columns(key)
    values = [c for c in row_columns(expected) if c != key]
    got = replayed.select(*keys, image_of(values).alias("got"))
    want = expected.select(*keys, image_of(values).alias("want"))
    joined = got.join(want, keys, "full_outer")
    issue = (
        F.when(F.col("got").isNull(), F.lit("missing"))
        .when(F.col("want").isNull(), F.lit("extra"))
        .when(rows_differ(F.col("got"), F.col("want"), values), F.lit("different"))
    )
    return joined.select(*keys, issue.alias("issue")).where(F.col("issue").isNotNull())


# ---------------------------------------------------------------------------
# Key lineage


def renames(events: DataFrame, key: str = ID) -> DataFrame:
    """Updates that change the primary key: pos, source_table, old_id, new_id."""
    u = distinct_events(events.where((F.col("op") == "u")))
    return u.where(F.col("before")[key] != F.col("after")[key]).select(
        "pos",
        source_table(F.col("topic")).alias(TABLE),
        F.col("before")[key].alias("old_id"),
        F.col("after")[key].alias("new_id"),
    )


def next_renames(ren: DataFrame) -> DataFrame:
    """For each rename a -> b at pos p, the pos of the first rename out of b after p.

    Arrivals at and departures from each key are merged in one window per key, read in
    descending pos: the nearest later departure is the last one already seen.
    """
    arrivals = ren.select("source_table", F.col("new_id").alias("k"), "pos", F.lit(None).cast("long").alias("dep"))
    departures = ren.select("source_table", F.col("old_id").alias("k"), "pos", F.col("pos").alias("dep"))
    w = (
        Window.partitionBy("source_table", "k")
        .orderBy(F.col("pos").desc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    marked = arrivals.withColumn("arrive", F.lit(True)).unionByName(
        departures.withColumn("arrive", F.lit(False))
    )
    nxt = marked.withColumn("nxt", F.last("dep", ignorenulls=True).over(w)).where("arrive")
    return ren.join(nxt.select("source_table", F.col("pos"), "nxt"), ["source_table", "pos"])


def key_lineage(events: DataFrame, key: str = ID, lineage_checkpoint=None) -> DataFrame:
    """Every rename mapped to the key its chain finally reaches, with the hop count.

    Chains are followed by pointer jumping: each round joins the renames whose chain goes on
    with the rename their pointer names, doubling the distance covered, so a chain of length L
    takes about log2(L) rounds. Finished renames are only looked up, never moved again.
    ``lineage_checkpoint`` (default: a reliable checkpoint into the shared checkpoint folder)
    cuts the plan between rounds.
    """
    cut = lineage_checkpoint or checkpointed
    state = cut(
        next_renames(renames(events, key)).select(
            "pos", "source_table", "old_id",
            F.col("new_id").alias("final_id"), F.lit(1).alias("hops"), "nxt",
        )
    )
    finished, open_ones = state.where(F.col("nxt").isNull()), state.where(F.col("nxt").isNotNull())
    while not open_ones.isEmpty():
        target = finished.unionByName(open_ones).select(
            F.col("pos").alias("t_pos"),
            F.col("final_id").alias("t_final"),
            F.col("hops").alias("t_hops"),
            F.col("nxt").alias("t_nxt"),
        )
        state = cut(
            open_ones.join(target, open_ones["nxt"] == target["t_pos"]).select(
                "pos", "source_table", "old_id",
                F.col("t_final").alias("final_id"),
                (F.col("hops") + F.col("t_hops")).alias("hops"),
                F.col("t_nxt").alias("nxt"),
            )
        )
        finished = finished.unionByName(state.where(F.col("nxt").isNull()))
        open_ones = state.where(F.col("nxt").isNotNull())
    return finished.select("pos", "source_table", "old_id", "final_id", F.col("hops").cast("int"))
