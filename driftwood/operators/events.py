"""Behaviour events carried as JSON bodies in a topic.

Parsing never leaves the JVM: the body is decoded, validated and parsed once, and the
declared fields are read from the result. Every aggregate here is
algebraic, so the map side combines before the shuffle and a key holding a tenth of
all messages costs one partial row per task.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from driftwood.functions import bodies
from driftwood.functions.text import decoded
from driftwood.schemas import EVENT_FIELDS, EVENT_SCHEMA

ID_COLUMNS = ["topic", "partition", "offset"]


def classify(messages: DataFrame, schema: T.StructType = EVENT_SCHEMA) -> DataFrame:
    """Topic frame plus ``status`` (ok / empty / malformed) and the declared fields in ``_body``.

    Each body is decoded and parsed exactly once (see ``bodies.parse_once``).
    """
    parsed = messages.select("*", F.inline(bodies.parse_once(F.col("value"), schema.fieldNames())))
    return parsed.withColumn("status", bodies.status_of(F.col("_body")))


def _fields(schema: T.StructType, body: str = "_body") -> list:
    return [bodies.field(F.col(body), f.name, f.dataType).alias(f.name) for f in schema.fields]


def parse_lenient(messages: DataFrame, schema: T.StructType = EVENT_SCHEMA) -> DataFrame:
    """One row per well-formed message: topic, partition, offset and the declared fields
    (by default the five event fields, as strings).

    Malformed bodies and empty values are skipped.
    """
    return classify(messages, schema).where(F.col("status") == bodies.STATUS_OK).select(
        *ID_COLUMNS, *_fields(schema)
    )


def parse_strict(messages: DataFrame, schema: T.StructType = EVENT_SCHEMA) -> DataFrame:
    """As :func:`parse_lenient`, but a malformed body fails the job.

    The check is a filter, so it runs even when the caller only counts rows.
    """
    checked = classify(messages, schema).where(
        F.when(
            F.col("status") == bodies.STATUS_MALFORMED,
            F.raise_error(
                F.concat(
                    F.lit("malformed message body at "),
                    F.col("topic"),
                    F.lit("/"),
                    F.col("partition").cast("string"),
                    F.lit("@"),
                    F.col("offset").cast("string"),
                )
            ),
        ).otherwise(F.col("status") == bodies.STATUS_OK)
    )
    return checked.select(*ID_COLUMNS, *_fields(schema))


def quarantine(messages: DataFrame, schema: T.StructType = EVENT_SCHEMA) -> DataFrame:
    """Every message with status, its raw text and, for well-formed ones, the declared fields."""
    ok = F.col("status") == bodies.STATUS_OK
    return classify(messages, schema).select(
        *ID_COLUMNS,
        "status",
        decoded("value").alias("raw"),
        *[F.when(ok, c).alias(f.name) for c, f in zip(_fields(schema), schema.fields)],
    )


def counts_by(events: DataFrame, *keys: str, name: str = "events") -> DataFrame:
    """Number of events per key value; NULL is a group of its own."""
    return events.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def approx_distinct_users(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-NULL users per behaviour value."""
    return events.groupBy("behavior").agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("users")
    )


# JSON type of a value, from the name its variant schema starts with.
_NUMBER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "DECIMAL", "FLOAT", "DOUBLE")


def _json_type(schema_name):
    return (
        F.when(schema_name == "STRING", F.lit("string"))
        .when(schema_name == "BOOLEAN", F.lit("boolean"))
        .when(schema_name == "VOID", F.lit("null"))
        .when(schema_name.startswith("OBJECT"), F.lit("object"))
        .when(schema_name.startswith("ARRAY"), F.lit("array"))
        .when(F.split(schema_name, r"\(").getItem(0).isin(*_NUMBER_TYPES), F.lit("number"))
        .otherwise(F.lower(schema_name))
    )


def field_type_report(messages: DataFrame, declared=tuple(EVENT_FIELDS)) -> DataFrame:
    """Per top-level field name and JSON type, how many well-formed messages carry it.

    A repeated name counts once, with its last value, so each (message, field) pair is
    counted once without a de-duplicating shuffle.
    """
    objects = classify(messages).where(F.col("status") == bodies.STATUS_OK)
    fields = objects.select(
        F.inline(bodies.typed_fields(F.col("value").cast("string")))
    ).select(F.col("key").alias("field"), _json_type(F.schema_of_variant("value")).alias("json_type"))
    return fields.groupBy("field", "json_type").agg(
        F.count(F.lit(1)).alias("messages")
    ).withColumn("declared", F.col("field").isin(*declared))


def skewed_keys(messages: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Keys holding at least ``min_share`` of all messages (NULL keys count in the total)."""
    total = messages.select(F.count(F.lit(1))).scalar()
    per_partition = (
        messages.where(F.col("key").isNotNull())
        .groupBy("key", "partition")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_key = per_partition.groupBy("key").agg(
        F.sum("n").alias("messages"), F.count(F.lit(1)).alias("partitions")
    )
    return per_key.where(F.col("messages") >= total * F.lit(min_share)).select(
        decoded("key").alias("key"),
        "messages",
        (F.col("messages") / total).cast("double").alias("share"),
        "partitions",
    )


def key_partition_conflicts(messages: DataFrame) -> DataFrame:
    """Message keys found in more than one topic partition, with counts.

    Per-key order only holds when a producer sends each key to one partition, so any row
    here is a key whose messages can be read out of order. NULL keys are not checked.
    """
    per_partition = messages.where(F.col("key").isNotNull()).groupBy("topic", "key", "partition").agg(
        F.count(F.lit(1)).alias("n")
    )
    per_key = per_partition.groupBy("topic", "key").agg(
        F.count(F.lit(1)).alias("partitions"), F.sum("n").alias("messages")
    )
    return per_key.where(F.col("partitions") > 1).select(
        "topic", decoded("key").alias("key"), "partitions", "messages"
    )


def drop_retries(messages: DataFrame) -> DataFrame:
    """Keep the first of each group of byte-equal (topic, partition, key, value) messages.

    Both aggregates keep fixed-width buffers, so the de-duplication is a hash aggregation
    with map-side combining rather than a sort of every message.
    """
    first = messages.groupBy("topic", "partition", "key", "value").agg(
        F.min("offset").alias("offset"), F.min_by("timestamp", "offset").alias("timestamp")
    )
    return first.select("key", "value", "topic", "partition", "offset", "timestamp")


COPY_OF = ["topic", "partition", "copy"]


def without_quick_repeats(messages: DataFrame, seconds: int, last_kept: DataFrame | None = None) -> DataFrame:
    """Messages without those that repeat an earlier one within ``seconds``.

    Copies are equal in topic, partition, key and value. In offset order, one is dropped if its
    timestamp is at most ``seconds`` before or after that of the last kept copy. ``last_kept`` has
    the ``topic``, ``partition``, ``copy`` and timestamp ``at`` of copies kept earlier. Returns, for
    each message and its copies, ``kept``: the offsets and timestamps of those that stay, ``newest``:
    the timestamp of the last one, and ``known``: whether ``last_kept`` has the message.
    """
    text = [F.coalesce(F.hex(name), F.lit("-")) for name in ("key", "value")]
    place = F.struct("offset", F.unix_micros("timestamp").alias("at"))
    copies = messages.groupBy("topic", "partition", "key", "value").agg(F.sort_array(F.collect_list(place)).alias("copies"))
    copies = copies.withColumn("copy", F.unhex(F.sha2(F.concat_ws("|", *text), 256)))
    if last_kept is None:
        copies = copies.withColumn("at", F.lit(None).cast("long"))
    else:
        copies = copies.join(last_kept.select(*COPY_OF, F.unix_micros("at").alias("at")), COPY_OF, "left")

    def next_copy(kept, one):
        last = F.coalesce(F.try_element_at(kept, F.lit(-1))["at"], F.col("at"))
        drop = F.coalesce(F.abs(one["at"] - last) <= seconds * 1_000_000, F.lit(False))
        return F.when(drop, kept).otherwise(F.array_append(kept, one))

    none = F.slice("copies", 1, 0)
    return copies.select(
        *COPY_OF, "key", "value", F.aggregate("copies", none, next_copy).alias("kept"),
        F.element_at("copies", -1)["at"].alias("newest"), F.col("at").isNotNull().alias("known"),
    )


def partition_offset_ranges(messages: DataFrame) -> DataFrame:
    """Per topic partition: count, offset range, missing offsets and time range."""
    return messages.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    ).select(
        "topic", "partition", "messages", "min_offset", "max_offset",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("messages")).alias("missing"),
        "first_ts", "last_ts",
    )


def utc_date(ts) -> F.Column:
    """``yyyy-MM-dd`` UTC date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int")).cast("string")


def event_time(ts) -> F.Column:
    """Event time of a ``ts`` field: ``yyyy-MM-dd HH:mm:ss`` in UTC, or epoch milliseconds."""
    in_utc = F.concat(ts, F.lit("Z"))
    as_text = F.try_to_timestamp(in_utc, F.lit("yyyy-MM-dd HH:mm:ssX"))
    as_millis = F.when(ts.rlike(r"\A[0-9]{1,15}\z"), F.timestamp_millis(ts.try_cast("long")))
    # A cast reads the usual form at less cost than a pattern, but takes other forms too.
    usual = ts.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z")
    return F.when(usual, in_utc.try_cast("timestamp")).otherwise(F.coalesce(as_text, as_millis))


def _is(behavior: str):
    return F.lower(F.trim("behavior")) == behavior


def sessions(messages: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Visits per user: first and last event time, number of events and of purchases.

    Neighbouring events at most ``gap_minutes`` apart belong to one visit; retries count once.
    All of a user's events in one span of that length are one visit, so they are added up
    before the shuffle, and even the busiest user has only one row a span to put in order.
    """
    timed = parse_lenient(drop_retries(messages)).withColumn("at", event_time(F.col("ts")))
    span = F.floor(F.unix_millis("at") / (gap_minutes * 60_000))
    spans = timed.where("user_id is not null and at is not null").groupBy("user_id", span.alias("span")).agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.count("*").alias("events"), F.count_if(_is("buy")).alias("purchases")
    )
    in_order = Window.partitionBy("user_id").orderBy("span")
    pause = F.unix_millis("first") - F.unix_millis(F.lag("last").over(in_order))
    begins = F.coalesce(pause > gap_minutes * 60_000, F.lit(True)).cast("int")
    numbered = spans.withColumn("begins", begins).withColumn("session", F.sum("begins").over(in_order))
    return numbered.groupBy("user_id", "session").agg(
        F.min("first").alias("session_start"), F.max("last").alias("session_end"),
        F.sum("events").alias("events"), F.sum("purchases").alias("purchases"),
    ).drop("session")


def hourly_views(messages: DataFrame) -> DataFrame:
    """Views per UTC hour of their event time and item."""
    views = parse_lenient(messages).withColumn("at", event_time(F.col("ts"))).where(_is("pv") & F.col("item_id").isNotNull())
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("at") / 3600) * 3600)
    return views.where("at is not null").groupBy(hour.alias("hour_start"), "item_id").agg(F.count("*").alias("views"))


def total_views(views: DataFrame) -> DataFrame:
    """Views per hour and item from partial counts."""
    return views.groupBy("hour_start", "item_id").agg(F.sum("views").alias("views"))


def top_items(views: DataFrame, ranks: int = 3) -> DataFrame:
    """The most viewed items of every hour, ties included."""
    rank = F.rank().over(Window.partitionBy("hour_start").orderBy(F.desc("views")))
    return views.withColumn("item_rank", rank.cast("long")).where(F.col("item_rank") <= ranks)


def by_day(messages: DataFrame, schema: T.StructType = EVENT_SCHEMA) -> DataFrame:
    """One row per well-formed message: topic, partition, offset, ``day`` (UTC date of the message) and the declared fields."""
    day = utc_date(F.col("timestamp")).cast("date")
    return classify(messages, schema).where(F.col("status") == bodies.STATUS_OK).select(*ID_COLUMNS, day.alias("day"), *_fields(schema))


def of_days(messages: DataFrame, days: Collection[date]) -> DataFrame:
    """Messages of the given UTC days, as a filter on plain instants that reaches the scan."""
    wanted = F.lit(False)
    for day in days:
        first = datetime(day.year, day.month, day.day, tzinfo=timezone.utc)
        wanted = wanted | ((F.col("timestamp") >= F.lit(first)) & (F.col("timestamp") < F.lit(first + timedelta(days=1))))
    return messages.where(wanted)


def cart_history(messages: DataFrame) -> DataFrame:
    """What :func:`abandoned_carts` needs of events: ``kind``, ``user_id``, ``item_id`` and event time ``at``.

    Cart and buy events stay apart, all others leave only their latest time.
    """
    timed = parse_lenient(messages).withColumn("at", event_time(F.col("ts"))).where("user_id is not null and item_id is not null and at is not null")
    kind = F.when(_is("cart"), "cart").when(_is("buy"), "buy").otherwise("other")
    rows = timed.select(kind.alias("kind"), "user_id", "item_id", "at")
    cart, other = F.col("kind") == "cart", F.col("kind") == "other"
    return merged_carts(rows.select("kind", F.when(~other, F.col("user_id")).alias("user_id"), F.when(cart, F.col("item_id")).alias("item_id"), "at"))


def merged_carts(rows: DataFrame) -> DataFrame:
    """Equal cart and buy events once, and the latest of all others."""
    apart = F.when(F.col("kind") != "other", F.col("at"))
    return rows.groupBy("kind", "user_id", "item_id", apart.alias("apart")).agg(F.max("at").alias("at")).drop("apart")


def abandoned_carts(history: DataFrame, hours: int = 24) -> DataFrame:
    """Cart events whose user bought nothing from then until ``hours`` later, once that time is over.

    A purchase counts from the very moment of the cart event to exactly ``hours`` later. Each
    hour of a user is put in order by itself, and purchases of later hours are known by the
    first one of each hour, so no task holds all events of a busy user.
    """
    latest = history.select(F.max("at")).scalar()
    rows = history.where(F.col("kind") != "other").withColumn("hour", F.floor(F.unix_seconds("at") / 3600))
    buy = F.when(F.col("kind") == "buy", F.col("at"))

    coming = Window.partitionBy("user_id").orderBy("hour").rowsBetween(1, Window.unboundedFollowing)
    later = rows.groupBy("user_id", "hour").agg(F.min(buy).alias("first_buy")).withColumn("later_buy", F.min("first_buy").over(coming))
    # Equal times are peers in a range, so a purchase at the same moment is seen.
    onward = Window.partitionBy("user_id", "hour").orderBy("at").rangeBetween(Window.currentRow, Window.unboundedFollowing)
    carts = rows.withColumn("same_hour", F.min(buy).over(onward)).where(F.col("kind") == "cart")
    next_buy = F.coalesce("same_hour", "later_buy")
    span = F.make_dt_interval(hours=F.lit(hours))
    found = carts.join(later.select("user_id", "hour", "later_buy"), ["user_id", "hour"])
    bought = F.coalesce(next_buy <= F.col("at") + span, F.lit(False))
    return found.where(~bought & (F.col("at") + span <= latest)).select("user_id", "item_id", F.col("at").alias("carted_at"))


SLOT_SECONDS = 600


def visits(messages: DataFrame) -> DataFrame:
    """Per UTC day, the first ten-minute slot of every user, and every slot with an event (without a user)."""
    timed = parse_lenient(messages).withColumn("at", event_time(F.col("ts"))).where("user_id is not null and at is not null")
    slot = F.floor(F.unix_seconds("at") / SLOT_SECONDS)
    users = F.explode(F.array("user_id", F.lit(None)))
    return first_visits(timed.select(slot.alias("slot"), users.alias("user_id")))


def first_visits(rows: DataFrame) -> DataFrame:
    """The first slot of a day per user, and each slot once."""
    day = F.floor(F.col("slot") * SLOT_SECONDS / 86400)
    marks = F.when(F.col("user_id").isNull(), F.col("slot"))
    return rows.groupBy("user_id", day.alias("day"), marks.alias("mark")).agg(F.min("slot").alias("slot")).select("slot", "user_id")


def visitors_so_far(first: DataFrame) -> DataFrame:
    """Per slot, how many different users its day has had by the slot's end."""
    day = F.floor(F.col("slot") * SLOT_SECONDS / 86400)
    new = first.groupBy("slot").agg(F.count("user_id").alias("new"))
    so_far = F.sum("new").over(Window.partitionBy(day).orderBy("slot"))
    return new.select(F.timestamp_seconds(F.col("slot") * SLOT_SECONDS).alias("slot_start"), so_far.alias("visitors"))


# Upper bounds, in seconds, of the lateness classes (message time minus event time).
LATENESS_CLASSES = [("on_time", 10), ("late", 3600)]


def lateness_report(messages: DataFrame) -> DataFrame:
    """Per topic partition: how far event times lag the message timestamps.

    For well-formed events: counts per lateness class (``future`` when the event time is
    after the message time, ``on_time`` up to 10 s, ``late`` up to an hour,
    ``very_late`` beyond, ``no_event_time`` when ``ts`` is missing or unreadable) and
    approximate median, 99th percentile and maximum lateness in seconds, from which a
    watermark delay can be chosen.
    """
    parsed = classify(messages).where(F.col("status") == bodies.STATUS_OK).select(
        "topic", "partition", "timestamp",
        event_time(bodies.field(F.col("_body"), "ts")).alias("event_time"),
    )
    lag = (F.unix_micros(F.col("timestamp")) - F.unix_micros(F.col("event_time"))) / 1e6
    cls = F.when(F.col("event_time").isNull(), F.lit("no_event_time")).when(lag < 0, F.lit("future"))
    for name, bound in LATENESS_CLASSES:
        cls = cls.when(lag <= bound, F.lit(name))
    cls = cls.otherwise(F.lit("very_late"))
    rows = parsed.select("topic", "partition", lag.alias("lag"), cls.alias("cls"))
    names = ["future"] + [n for n, _ in LATENESS_CLASSES] + ["very_late", "no_event_time"]
    return rows.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("events"),
        *[F.count(F.when(F.col("cls") == n, 1)).alias(n) for n in names],
        F.percentile_approx("lag", 0.5).alias("p50_lag_seconds"),
        F.percentile_approx("lag", 0.99).alias("p99_lag_seconds"),
        F.max("lag").alias("max_lag_seconds"),
    )
