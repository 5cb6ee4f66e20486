"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint has 64 bits, each set if more than half of the text's shingle hashes have it set.
Two fingerprints that differ in at most three bits differ in at most one bit of their upper or
of their lower half. So each half is looked up in a table of halves together with all halves one
bit away, and the matches' complete distance is checked.

Only different fingerprints are compared: equal ones, however many, are one row. Null and
empty texts have fingerprint zero, linked like any other. Rows that repeat a document id are
one document. A null id never names a group unless the group has no other, and documents
without an id are never dropped.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftwood.llm.common import doc_texts, map_slices, stored
from driftwood.llm.components import components

SHINGLE_WORDS = 3
MOST_BITS = 3
HASH_SEED = 42
BLOCK_SHINGLES = 1 << 16


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of a text's shingles, repeats included.

    A-Z become lower case and ASCII white space separates words; a text shorter than a
    shingle is one shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    width = min(shingle_words, len(words))
    starts, ends = starts[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist()
    digest, set_bits = xxhash.xxh64_digest, np.zeros(64, dtype=np.int64)
    for block in range(0, len(starts), BLOCK_SHINGLES):
        pairs = zip(starts[block : block + BLOCK_SHINGLES], ends[block : block + BLOCK_SHINGLES])
        hashes = b"".join([digest(joined[i:j], HASH_SEED) for i, j in pairs])
        bits = np.unpackbits(np.frombuffer(hashes, dtype=np.uint8).reshape(-1, 8), axis=1)
        set_bits += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * set_bits > len(starts)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """`doc_id` and `bits` (the fingerprint as a signed long) of every document."""

    def task():
        def step(batch):
            bits = [fingerprint(text, shingle_words) for text in batch["text"].to_pylist()]
            return pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(bits, pa.int64())], names=["doc_id", "bits"])

        return step

    return map_slices(doc_texts(docs), "text", "doc_id long, bits long", task)


def close_pairs(distinct: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """Pairs `a`, `b` of the different fingerprints in `bits` that differ in few enough bits.

    A pair can come twice. Exact for up to three bits: of two halves, one then has at most one
    differing bit.
    """
    if not 0 <= most_bits <= 3:
        raise ValueError("most_bits must be between 0 and 3")
    halves = distinct.select(
        "bits",
        F.explode(F.array(*[F.struct(F.lit(i).alias("half"), F.shiftrightunsigned("bits", 32 * i).bitwiseAND(0xFFFFFFFF).alias("value")) for i in (0, 1)])).alias("part"),
    ).select("bits", "part.half", "part.value")
    # Of two halves that differ in one bit, one has it set: clearing set bits finds every pair.
    cleared = F.expr("transform(sequence(0, 31), i -> value & ~shiftleft(1L, i))")
    ball = F.array_distinct(F.concat(F.array("value"), cleared))
    looked_up = halves.select(F.col("bits").alias("a"), "half", F.col("value").alias("own"), F.explode(ball).alias("value"))
    table = halves.select(F.col("bits").alias("b"), "half", "value")
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= most_bits
    once = (F.col("own") != table["value"]) | (F.col("a") < F.col("b"))
    keys = (looked_up["half"] == table["half"]) & (looked_up["value"] == table["value"])
    return looked_up.join(table, keys & near & once).select("a", "b")


def groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, most_bits: int = MOST_BITS) -> DataFrame:
    """`doc_id`, `bits` and `component_id` of every document.

    `component_id` is the smallest document id that chains of close fingerprints reach.
    """
    found = stored(fingerprints(docs, shingle_words), "fingerprints")
    distinct = found.groupBy("bits").agg(F.min("doc_id").alias("first_id"))
    distinct = stored(distinct, "distinct-fingerprints")
    linked = components(close_pairs(distinct.select("bits"), most_bits))
    # A fingerprint without links is its own root.
    rooted = distinct.join(linked, distinct["bits"] == linked["node"], "left")
    rooted = rooted.select("bits", "first_id", F.coalesce("root", "bits").alias("root"))
    ids = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = stored(rooted.join(ids, "root").select("bits", "component_id"), "named-fingerprints")
    return found.join(named, "bits").select("doc_id", "bits", "component_id")


def keep_one(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, most_bits: int = MOST_BITS) -> DataFrame:
    """The documents without those that have a near-duplicate with a smaller id."""
    others = groups(docs, shingle_words, most_bits).where("doc_id <> component_id")
    others = stored(others.select(F.col("doc_id").alias("_dropped_id")).distinct(), "near-duplicates")
    return docs.join(others, F.col("doc_id").cast("long") == F.col("_dropped_id"), "left_anti")
