"""Schemas of the frames the library reads and writes.

Topic frame: the columns of Spark's Kafka source, so a Kafka topic and a folder of
topic messages stored as Parquet are interchangeable.

Change frame: one row per captured row change, ``topic`` naming
``server.database.table``, ``pos`` the feed position, ``op`` one of
``r`` (snapshot read), ``c``, ``u``, ``d`` and the row images before and after.

Changelog frame: ``pos``, ``seq`` and ``kind`` (``+I``, ``-U``, ``+U``, ``-D``) followed
by the row's own columns, ordered by ``(pos, seq)``.
"""

from __future__ import annotations

from pyspark.sql import types as T

TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# The five string columns of a user-behaviour event, in declared order.
EVENT_FIELDS = ["user_id", "item_id", "category_id", "behavior", "ts"]

EVENT_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in EVENT_FIELDS])

# A captured row: primary key ``id`` and the five event fields.
ROW_FIELDS = ["id"] + EVENT_FIELDS

ROW_IMAGE = T.StructType(
    [T.StructField("id", T.LongType())] + [T.StructField(f, T.StringType()) for f in EVENT_FIELDS]
)

CHANGE_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("pos", T.LongType()),
        T.StructField("op", T.StringType()),
        T.StructField("before", ROW_IMAGE),
        T.StructField("after", ROW_IMAGE),
        T.StructField("commit_ts", T.TimestampType()),
    ]
)

# As a change frame, of tables with different columns: an image is a list of named fields.
FIELDS_IMAGE = T.ArrayType(
    T.StructType(
        [T.StructField("name", T.StringType()), T.StructField("number", T.LongType()), T.StructField("text", T.StringType())]
    )
)

MIXED_CHANGE_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("pos", T.LongType()),
        T.StructField("op", T.StringType()),
        T.StructField("row_id", T.LongType()),
        T.StructField("before", FIELDS_IMAGE),
        T.StructField("after", FIELDS_IMAGE),
        T.StructField("commit_ts", T.TimestampType()),
    ]
)

SNAPSHOT_SCHEMA = T.StructType(
    [T.StructField("snapshot_pos", T.LongType()), T.StructField("source_table", T.StringType())]
    + list(ROW_IMAGE.fields)
)

PERSON_SCHEMA = T.StructType(
    [T.StructField("name", T.StringType()), T.StructField("age", T.IntegerType())]
)
