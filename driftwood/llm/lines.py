"""Removal of lines that many documents share, with two Bloom filters.

Tasks hash every document's distinct lines into a filter of hashes seen once and one of hashes
seen twice. The merged second filter tells which lines may repeat; only those are shuffled and
counted exactly. The filters have a fixed largest size, so a corpus too large for it sends more
lines to the exact count but loses none.

A line's key is the line without ASCII white space at both ends, with A-Z in lower case. A
null or empty text is one empty line. Every row counts as a document of its own, so repeated
rows count repeatedly; all columns are kept.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftwood.llm.common import map_slices, release_memory, slices, stored, text_bytes
from driftwood.session import ship_package

PROBES = 4
BITS_PER_LINE = 16
LARGEST_FILTER_BITS = 1 << 28
SHARD_BYTES = 1 << 16
BROADCAST_KEYS = 1_000_000


def line_keys(text: bytes) -> list[bytes]:
    """The key of every line of a text."""
    return [line.strip().lower() for line in text.split(b"\n")]


def positions(keys: list[bytes], bits: int) -> np.ndarray:
    """The bits of every key, one row each."""
    digests = np.frombuffer(b"".join([xxhash.xxh3_128_digest(key) for key in keys]), dtype=np.uint64).reshape(-1, 2)
    steps = np.arange(PROBES, dtype=np.uint64)
    return (digests[:, :1] + steps * (digests[:, 1:] | np.uint64(1))) % np.uint64(bits)


def contains(bloom: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Which keys a filter may hold."""
    found = bloom[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8) & 1
    return found.all(axis=1)


def insert(bloom: np.ndarray, places: np.ndarray) -> None:
    """Add keys to a filter."""
    flat = places.ravel()
    np.bitwise_or.at(bloom, flat >> np.uint64(3), np.uint8(1) << (flat & np.uint64(7)).astype(np.uint8))


def repeated_lines(docs: DataFrame, least_length: int = 1) -> np.ndarray:
    """The merged filter of line keys that may stand in two documents or more."""
    newlines = F.length("text") - F.length(F.translate("text", "\n", "")) + 1
    count = docs.select(F.sum(newlines)).first()[0] or 1
    bits = min(LARGEST_FILTER_BITS, 8 * SHARD_BYTES * -(-count * BITS_PER_LINE // (8 * SHARD_BYTES)))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice = np.zeros(bits // 8, dtype=np.uint8), np.zeros(bits // 8, dtype=np.uint8)
        for batch in slices(batches, "text"):
            # Equal keys of one slice meet here, those of earlier slices in the filter.
            found = Counter(key for text in batch["text"].to_pylist() for key in set(line_keys(text)) if len(key) >= least_length)
            if not found:
                continue
            places = positions(list(found), bits)
            copies = np.fromiter(found.values(), dtype=np.int64, count=len(found))
            insert(twice, places[(copies > 1) | contains(once, places)])
            insert(once, places)
        for shard, start in enumerate(range(0, len(once), SHARD_BYTES)):
            part = slice(start, start + SHARD_BYTES)
            if once[part].any():
                row = {"shard": [shard], "once": [once[part].tobytes()], "twice": [twice[part].tobytes()]}
                yield pa.RecordBatch.from_pydict(row)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Rows come ordered by shard; one pair of shards is held at a time.
        current, once, twice = None, None, None
        done: list[tuple[int, bytes]] = []
        for batch in batches:
            for shard, a, b in zip(*(column.to_pylist() for column in batch.columns)):
                a, b = np.frombuffer(a, dtype=np.uint8), np.frombuffer(b, dtype=np.uint8)
                if shard != current:
                    if current is not None:
                        done.append((current, twice.tobytes()))
                    current, once, twice = shard, a, b
                else:
                    once, twice = once | a, twice | b | (once & a)
        if current is not None:
            done.append((current, twice.tobytes()))
            yield pa.RecordBatch.from_pydict({"shard": [s for s, _ in done], "twice": [t for _, t in done]})

    texts = docs.select(text_bytes().alias("text"))
    parts = texts.mapInArrow(task, "shard long, once binary, twice binary")
    merged = parts.repartition("shard").sortWithinPartitions("shard").mapInArrow(merge, "shard long, twice binary")
    bloom = np.zeros(bits // 8, dtype=np.uint8)
    for row in merged.collect():
        bloom[row.shard * SHARD_BYTES : (row.shard + 1) * SHARD_BYTES] = np.frombuffer(row.twice, dtype=np.uint8)
    return bloom


def shared_lines(docs: DataFrame, least_documents: int = 10, least_length: int = 1) -> DataFrame:
    """`key`, `documents` and `first_doc_id` of every line key in at least so many documents."""
    spark = docs.sparkSession
    ship_package(spark)
    bloom = spark.sparkContext.broadcast(repeated_lines(docs, least_length))

    def suspects():
        def step(batch):
            found_ids, found = [], []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                keys = [key for key in set(line_keys(text)) if len(key) >= least_length]
                found += keys
                found_ids += [doc_id] * len(keys)
            if not found:
                return None
            keep = pa.array(contains(bloom.value, positions(found, 8 * len(bloom.value))))
            columns = [pa.array(found, pa.binary()), pa.array(found_ids, pa.int64())]
            return pa.RecordBatch.from_arrays(columns, names=["key", "doc_id"]).filter(keep)

        return step

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_bytes().alias("text"))
    repeats = map_slices(rows, "text", "key binary, doc_id long", suspects).groupBy("key")
    counted = repeats.agg(F.count("*").alias("documents"), F.min("doc_id").alias("first_doc_id"))
    return counted.where(F.col("documents") >= least_documents)


def dropper(dropped: dict[bytes, int | None] | None, keep_first: bool):
    """A column function from text, id and, without `dropped`, the text's own dropped keys.

    It returns the text that stays and the numbers of lines before and dropped.
    """

    def clean(text: bytes, doc_id: int, drop: dict[bytes, int | None]) -> tuple[str, int, int]:
        lines, kept, seen = text.split(b"\n"), [], set()
        for line, key in zip(lines, line_keys(text)):
            first = keep_first and key not in seen and drop.get(key) == doc_id
            if first or key not in drop:
                kept.append(line)
                seen.add(key)
        return b"\n".join(kept).decode("utf-8", "replace"), len(lines), len(lines) - len(kept)

    @F.pandas_udf("text string, n_lines long, n_dropped long")
    def apply(text: pd.Series, doc_id: pd.Series, own: pd.Series) -> pd.DataFrame:
        ids = [None if pd.isna(i) else int(i) for i in doc_id]
        if dropped is not None:
            rows = [clean(t, i, dropped) for t, i in zip(text, ids)]
        else:
            rows = [clean(t, i, {r["key"]: r["first_doc_id"] for r in o} if o is not None else {}) for t, i, o in zip(text, ids, own)]
        release_memory()
        return pd.DataFrame(rows, columns=["text", "n_lines", "n_dropped"])

    return apply


def drop_shared_lines(
    docs: DataFrame,
    least_documents: int = 10,
    least_length: int = 1,
    keep_first: bool = False,
    broadcast_keys: int = BROADCAST_KEYS,
    result: str = "_lines",
) -> DataFrame:
    """Drop the lines that at least `least_documents` documents share.

    Returns the documents with a further column named `result`: a struct of `text` (the lines
    that stay), `n_lines` (before) and `n_dropped`. With `keep_first`, the first such line of
    the document with the smallest id stays. Up to `broadcast_keys` dropped keys go to every
    task; more are joined to their documents by id.
    """
    spark = docs.sparkSession
    shared = stored(shared_lines(docs, least_documents, least_length), "shared-lines")
    size = shared.agg(F.count("*"), F.sum(F.length("key"))).first()
    text, doc_id = text_bytes(), F.col("doc_id").cast("long")
    if size[0] <= broadcast_keys and (size[1] or 0) <= 100 * broadcast_keys:
        keys = {bytes(row.key): row.first_doc_id for row in shared.select("key", "first_doc_id").toLocalIterator()}
        return docs.withColumn(result, dropper(keys, keep_first)(text, doc_id, F.lit(None).cast("string")))

    def lines():
        def step(batch):
            texts = batch["text"].to_pylist()
            keys = [sorted(set(line_keys(text))) for text in texts]
            ids = [i for i, found in zip(batch["_doc_id"].to_pylist(), keys) for _ in found]
            return pa.RecordBatch.from_pydict({"_doc_id": pa.array(ids, pa.int64()), "key": [k for found in keys for k in found]})

        return step

    rows = map_slices(docs.select(doc_id.alias("_doc_id"), text.alias("text")), "text", "_doc_id long, key binary", lines)
    own = rows.distinct().join(shared.select("key", "first_doc_id"), "key").groupBy("_doc_id")
    own = own.agg(F.collect_list(F.struct("key", "first_doc_id")).alias("_dropped_keys"))
    joined = docs.join(own, doc_id.eqNullSafe(F.col("_doc_id")), "left")
    return joined.withColumn(result, dropper(None, keep_first)(text, doc_id, F.col("_dropped_keys"))).drop("_doc_id", "_dropped_keys")
