"""Passages that documents share, by content-defined chunks.

A gear hash rolls over a text's bytes and ends a chunk where some of its bits are zero. It sees
only the last 16 bytes, so an insertion changes the chunks around it and no others, and the
same passage falls into the same chunks wherever it stands. Chunks with equal digests repeat;
neighbouring repeated chunks make a passage, reported if it has enough words or, as many scripts
put no spaces between words, enough bytes.

The first occurrence of a chunk, by document id and place, is the original of all others; the
chunks of one passage may have theirs in different places. A passage's first and last words may
be missed, up to a chunk each. Null and empty texts have no chunks. Rows that
repeat a document id are told apart only by their text: equal ones are the same occurrence.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from driftwood.llm.common import doc_texts, map_slices, stored

SHORTEST_CHUNK = 20
LONGEST_CHUNK = 512
ZERO_BITS = 5
LEAST_WORDS = 25
LEAST_BYTES = 400

GEAR = np.random.default_rng(42).integers(1 << 16, size=256, dtype=np.uint16)


def chunk_ends(data: bytes) -> list[int]:
    """Where the chunks of a text end."""
    if not data:
        return []
    # The sum of the last 16 gears, each shifted by its distance, built up by doubling.
    rolling = GEAR[np.frombuffer(data, dtype=np.uint8)]
    for width in (1, 2, 4, 8):
        shifted = rolling[:-width] << np.uint16(width)
        rolling[width:] += shifted
    cuts = np.flatnonzero(rolling >> np.uint16(16 - ZERO_BITS) == 0) + 1
    ends, last = [], 0
    for cut in [*cuts.tolist(), len(data)]:
        while cut - last > LONGEST_CHUNK:
            last += LONGEST_CHUNK
            ends.append(last)
        if cut - last >= SHORTEST_CHUNK or cut == len(data) > last:
            ends.append(cut)
            last = cut
    return ends


def chunks(docs: DataFrame) -> DataFrame:
    """`doc_id`, `start`, `size` (bytes), `words` and `digest` of every chunk."""

    def task():
        def step(batch):
            ids, starts, sizes, words, digests = [], [], [], [], []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                start = 0
                for end in chunk_ends(text):
                    part = text[start:end]
                    starts.append(start)
                    sizes.append(end - start)
                    words.append(part.count(b" ") + part.count(b"\n") + part.count(b"\t"))
                    digests.append(xxhash.xxh3_128_digest(part))
                    start = end
                ids += [doc_id] * (len(starts) - len(ids))
            kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary())
            columns = [pa.array(c, kind) for c, kind in zip((ids, starts, sizes, words, digests), kinds)]
            return pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "size", "words", "digest"])

        return step

    return map_slices(doc_texts(docs), "text", "doc_id long, start long, size int, words int, digest binary", task)


def repeated_passages(docs: DataFrame, least_words: int = LEAST_WORDS, least_bytes: int = LEAST_BYTES) -> DataFrame:
    """Every passage of a document that stands earlier, in another document or the same.

    Returns `doc_id`, `start`, `size` (in bytes), `words`, and `original_doc_id` and
    `original_start`, where its first chunk first occurs.
    """
    found = stored(chunks(docs), "chunks")
    place = F.struct("doc_id", "start")
    # Counts and minima are taken before the shuffle, so a chunk in every document is cheap.
    repeated = found.groupBy("digest").agg(F.min(place).alias("original"), F.count("*").alias("copies"))
    repeated = stored(repeated.where("copies > 1").select("digest", "original"), "repeated-chunks")
    later = found.join(repeated, "digest").where(~place.eqNullSafe(F.col("original")))
    in_order = Window.partitionBy("doc_id").orderBy("start")
    follows = F.lag(F.col("start") + F.col("size")).over(in_order).eqNullSafe(F.col("start"))
    runs = later.withColumn("begins", (~follows).cast("int")).withColumn("run", F.sum("begins").over(in_order))
    passages = runs.groupBy("doc_id", "run").agg(
        F.min(F.struct("start", "original")).alias("first"), F.sum("size").alias("size"), F.sum("words").alias("words")
    )
    return passages.where((F.col("words") >= least_words) | (F.col("size") >= least_bytes)).select(
        "doc_id",
        "first.start",
        "size",
        "words",
        F.col("first.original.doc_id").alias("original_doc_id"),
        F.col("first.original.start").alias("original_start"),
    )
