"""Helpers shared by the corpus operators: stored intermediate tables and task-side batches."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from contextlib import suppress

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftwood.session import ship_package, work_dir

BATCH_BYTES = 4 << 20


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write `df` as Parquet below the shared checkpoint folder and read it back.

    It cuts the lineage like a checkpoint, survives lost executors, and lets the planner
    see the table's real size when it chooses how to join it.
    """
    path = work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_bytes(name: str = "text") -> Column:
    """A text column as UTF-8 bytes, null as empty, so that tasks never decode it needlessly."""
    return F.coalesce(F.col(name).cast("binary"), F.lit(b""))


def doc_texts(docs: DataFrame) -> DataFrame:
    """Only `doc_id` (long) and `text` (bytes) of documents."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_bytes().alias("text"))


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about `limit` bytes of `column`, or one longer row."""
    for batch in batches:
        start = size = 0
        values = batch[column]
        if pa.types.is_list(values.type):
            lengths = pc.multiply(pc.list_value_length(values), 4)
        else:
            lengths = pc.binary_length(values)
        for row, length in enumerate(pc.fill_null(lengths, 0).to_pylist()):
            if size and size + length > limit:
                yield batch.slice(start, row - start)
                start, size = row, 0
            size += length
        if start < batch.num_rows:
            yield batch.slice(start)


def release_memory() -> None:
    """Give freed memory back: idle Python workers count towards their executor's limit."""
    pa.default_memory_pool().release_unused()
    with suppress(AttributeError, OSError):  # only glibc has it
        ctypes.CDLL(None).malloc_trim(0)


def map_slices(df: DataFrame, column: str, schema: str, transform: Callable) -> DataFrame:
    """`mapInArrow` over slices of bounded size.

    `transform` is called once per task and returns the function that turns one
    `RecordBatch` into a dictionary of columns.
    """
    ship_package(df.sparkSession)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = transform()
        for batch in slices(batches, column):
            out = step(batch)
            if out is not None:
                yield out
            release_memory()

    return df.mapInArrow(task, schema)


def open_output(uri: str) -> pa.NativeFile:
    """Create a file in a folder that all executors share, given by path or URI."""
    files, path = pyarrow.fs.FileSystem.from_uri(uri)
    files.create_dir(path.rpartition("/")[0], recursive=True)
    return files.open_output_stream(path, compression=None)


def open_input(uri: str) -> pa.NativeFile:
    """Open such a file for reading at any place."""
    files, path = pyarrow.fs.FileSystem.from_uri(uri)
    return files.open_input_file(path)
