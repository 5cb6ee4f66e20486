"""Change feeds whose tables have different columns.

A row image is a list of named fields (``name``, ``number``, ``text``), so no column needs to be
known in advance. A field's value is its number if set, else its text, else NULL. Events with
equal ``pos`` are one event and may arrive in any order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftwood.functions import render
from driftwood.operators.changes import TABLE, distinct_events, source_table


def value_of(field: Column) -> Column:
    """A field's value as text, numbers in plain decimal."""
    return F.coalesce(field["number"].cast("string"), field["text"])


def field(image: Column, name: str) -> Column:
    """The value of one named field of a row image; NULL if the image or the field is missing."""
    return value_of(F.get(F.filter(image, lambda f: f["name"] == name), 0))


def number(image: Column, name: str) -> Column:
    """The number of one named field of a row image; NULL if it holds none."""
    return F.get(F.filter(image, lambda f: f["name"] == name), 0)["number"]


def flatten(feed: DataFrame) -> DataFrame:
    """Each event's ``pos`` and ``{operation, data, database, table}`` as JSON in ``value``."""
    typed = F.transform(
        F.filter("after", lambda f: f["number"].isNotNull() | f["text"].isNotNull()),
        lambda f: F.struct(
            f["name"].alias("key"),
            F.when(f["number"].isNotNull(), f["number"].cast("variant")).otherwise(f["text"].cast("variant")).alias("value"),
        ),
    )
    none = F.array().cast("array<struct<key:string,value:variant>>")
    body = F.struct(
        render.operation_name(F.col("op")).alias("operation"),
        F.map_from_entries(F.coalesce(typed, none)).alias("data"),
        F.split_part("topic", F.lit("."), F.lit(2)).alias("database"),
        F.split_part("topic", F.lit("."), F.lit(3)).alias("table"),
    )
    return distinct_events(feed).select("pos", F.to_json(body).alias("value"))


def position_range(feed: DataFrame, ranges: int) -> Column:
    """Which of at most ``ranges`` equal parts of the feed ``pos`` lies in."""
    low, high = feed.agg(F.min("pos"), F.max("pos")).first()
    low, high = low or 0, high or 0
    width = (high - low) // ranges + 1
    return F.call_function("div", F.col("pos") - F.lit(low), F.lit(width))


def row_versions(feed: DataFrame, table: str, fields: list[str]) -> DataFrame:
    """``row_id``, ``pos`` and the given fields of a table's rows after each of their events.

    The fields are NULL where the event deleted the row.
    """
    events = distinct_events(feed.where(source_table() == table).select("pos", "op", "row_id", "after"))
    after = F.when(F.col("op") != "d", F.col("after"))
    return events.select("row_id", "pos", *[field(after, name).alias(name) for name in fields])


def as_of(rows: DataFrame, key: str, versions: DataFrame, fields: list[str], part: Column) -> DataFrame:
    """Add ``fields`` of the version that row ``key`` had just before each row's ``pos``.

    ``part`` cuts the positions into ranges. Each range in which a key is looked up also gets the
    key's newest version from before it, so a lookup meets the versions of one range only,
    however many the key has, and no task holds more than a range of a busy key.
    """
    versions = versions.select(F.col("row_id").alias("_row"), part.alias("_part"), F.struct("pos", *fields).alias("_version"))
    asked = rows.where(F.col(key).isNotNull()).select(F.col(key).alias("_row"), part.alias("_part")).distinct()
    # One row per key and range, so a key's window is as short as the number of ranges.
    newest = versions.groupBy("_row", "_part").agg(F.max_by("_version", "_version.pos").alias("_version"))
    parts = newest.withColumn("_asked", F.lit(False)).unionByName(asked.withColumn("_asked", F.lit(True)), allowMissingColumns=True)
    earlier = Window.partitionBy("_row").orderBy("_part").rangeBetween(Window.unboundedPreceding, -1)
    carried = parts.withColumn("_version", F.last("_version", ignorenulls=True).over(earlier)).where("_asked").drop("_asked")

    known = versions.unionByName(carried.where(F.col("_version").isNotNull()))
    within = Window.partitionBy("_row", "_part").orderBy("_version.pos")
    known = known.withColumn("_until", F.lead("_version.pos").over(within))
    valid = (F.col("pos") > F.col("_version.pos")) & (F.col("_until").isNull() | (F.col("pos") <= F.col("_until")))
    looked_up = rows.withColumn("_key_part", part).join(
        known, (F.col(key) == F.col("_row")) & (F.col("_key_part") == F.col("_part")) & valid, "left"
    )
    return looked_up.select(*rows.columns, *[F.col("_version")[name].alias(name) for name in fields])


def orders_as_placed(feed: DataFrame, orders: str = "shop.orders", items: str = "shop.items", users: str = "shop.users",
                     ranges: int = 1000) -> DataFrame:
    """Every new order with its item's price and title and its buyer's city at that time.

    ``ranges`` is the number of parts into which versions are cut by position (see :func:`as_of`).
    """
    part = position_range(feed, ranges)
    after = F.col("after")
    placed = distinct_events(feed.where((source_table() == orders) & (F.col("op") == "c")).select("pos", "row_id", "after"))
    placed = placed.select(
        F.col("row_id").alias("order_id"),
        "pos",
        field(after, "item_id").try_cast("long").alias("item_id"),
        field(after, "user_id").try_cast("long").alias("user_id"),
        field(after, "amount").alias("amount"),
    )
    priced = as_of(placed, "item_id", row_versions(feed, items, ["price", "title"]), ["price", "title"], part)
    return as_of(priced, "user_id", row_versions(feed, users, ["city"]), ["city"], part)


def newest_rows(events: DataFrame) -> DataFrame:
    """Per row, the state after its event with the highest ``pos``: ``live`` and ``after``."""
    last = F.max_by(F.struct("live", "after"), "pos")
    return events.groupBy(TABLE, "row_id").agg(F.max("pos").alias("pos"), last.alias("last")).select(TABLE, "row_id", "pos", "last.*")


def row_states(feed: DataFrame) -> DataFrame:
    """Every event as the state that it leaves its row in."""
    live = (F.col("op") != "d") & F.col("after").isNotNull()
    return feed.select(source_table().alias(TABLE), "row_id", "pos", live.alias("live"), "after")


def with_schema_version(feed: DataFrame, events_per_range: int = 1_000_000) -> DataFrame:
    """Distinct events that have an image, with ``schema_version``.

    An event's columns are the names in its image after the change, or before it if there is
    none. A table's first event by ``pos`` starts version 1; each whose columns differ from the
    previous event's starts the next. Changes of columns are counted inside ranges of positions
    and added up over the ranges, so a table's history never lies in one task.
    """
    image = F.coalesce("after", "before")
    events = distinct_events(feed.select(source_table().alias(TABLE), "pos", "op", "row_id", "before", "after").where(image.isNotNull()))
    columns = F.array_sort(F.array_distinct(F.transform(image, lambda f: f["name"])))
    part = position_range(feed, feed.count() // events_per_range + 1)
    events = events.select("*", columns.alias("_columns"), part.alias("_part"))

    within = Window.partitionBy(TABLE, "_part").orderBy("pos")
    changed = F.coalesce(F.col("_columns") != F.lag("_columns").over(within), F.lit(False))
    events = events.withColumn("_changed", changed.cast("int"))
    parts = events.groupBy(TABLE, "_part").agg(
        F.min_by("_columns", "pos").alias("first"), F.max_by("_columns", "pos").alias("last"), F.sum("_changed").alias("inside")
    )
    in_order = Window.partitionBy(TABLE).orderBy("_part")
    starts_new = F.coalesce(F.col("first") != F.lag("last").over(in_order), F.lit(True)).cast("int")
    parts = parts.withColumn("starts_new", starts_new)
    up_to_here = F.sum(F.col("starts_new") + F.col("inside")).over(in_order) - F.col("inside")
    parts = parts.select(TABLE, "_part", up_to_here.alias("_base"))

    version = F.col("_base") + F.sum("_changed").over(within.rowsBetween(Window.unboundedPreceding, 0))
    return events.join(parts, [TABLE, "_part"]).withColumn("schema_version", version.cast("int")).drop("_columns", "_part", "_changed", "_base")


def changelog(versioned: DataFrame) -> DataFrame:
    """Changelog rows of :func:`with_schema_version` events, each with its ``image``; a missing image gives none."""
    op = F.col("op")

    def entry(seq, kind, image):
        return F.struct(F.lit(seq).alias("seq"), F.lit(kind).alias("kind"), F.col(image).alias("image"))

    entries = (
        F.when(op.isin("r", "c"), F.array(entry(0, "+I", "after")))
        .when(op == "u", F.array(entry(0, "-U", "before"), entry(1, "+U", "after")))
        .when(op == "d", F.array(entry(0, "-D", "before")))
    )
    rows = versioned.select(TABLE, "pos", "row_id", "schema_version", F.inline(entries))
    return rows.where(F.col("image").isNotNull()).select(TABLE, "pos", "seq", "kind", "row_id", "schema_version", "image")


def _live(states: DataFrame, table: str) -> DataFrame:
    return states.where((F.col(TABLE) == table) & F.col("live"))


def wide_orders(states: DataFrame, orders: str = "shop.orders", items: str = "shop.items", users: str = "shop.users") -> DataFrame:
    """Every live order with its buyer's name and city and its item's title and price, as they are now."""
    after = F.col("after")
    placed = _live(states, orders).select(
        F.col("row_id").alias("order_id"), number(after, "user_id").alias("user_id"), number(after, "item_id").alias("item_id"),
        field(after, "amount").alias("amount"), field(after, "status").alias("status"),
    )
    buyer = _live(states, users).select(F.col("row_id").alias("user_id"), *[field(after, name).alias(name) for name in ("name", "city")])
    item = _live(states, items).select(F.col("row_id").alias("item_id"), *[field(after, name).alias(name) for name in ("title", "price")])
    wide = placed.join(buyer, "user_id", "left").join(item, "item_id", "left")
    return wide.select(*placed.columns, "name", "city", "title", "price")


def item_sales(states: DataFrame, orders: str = "shop.orders") -> DataFrame:
    """Per item of the live orders: their number, different buyers, revenue and largest amount.

    An amount is a text of up to 15 digits with or without two decimals; others don't count.
    """
    after = F.col("after")
    text = F.get(F.filter(after, lambda f: f["name"] == "amount"), 0)["text"]
    amount = F.when(text.rlike(r"\A[0-9]{1,15}(\.[0-9]{2})?\z"), text).try_cast("decimal(17,2)")
    sold = _live(states, orders).select(number(after, "item_id").alias("item_id"), number(after, "user_id").alias("user_id"), amount.alias("amount"))
    return sold.where(F.col("item_id").isNotNull()).groupBy("item_id").agg(
        F.count("*").alias("orders"), F.count_distinct("user_id").alias("buyers"),
        F.sum("amount").cast("decimal(38,2)").alias("revenue"), F.max("amount").cast("decimal(38,2)").alias("largest_order"),
    )
