"""Document fingerprints from spot signatures.

Common words are spread evenly over running text and rare in menus and other boilerplate. Each
is an anchor; the content words that follow it make a signature, and a text's set of signatures
is its fingerprint. Two fingerprints are alike by the Jaccard index of their sets, which the
sets' lengths alone bound: `similar` partitions sets by length, so that pairs whose lengths differ
too much never meet, and compares those that share one of their rarest signatures.

A text without anchors has one signature made of all its words. Null and empty texts have the
empty fingerprint, which equals itself and is unlike all others.
"""

from __future__ import annotations

import base64
import math
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftwood.llm.common import doc_texts, map_slices, slices, stored, text_bytes
from driftwood.session import ship_package

# Common words of English, French, German and Spanish.
ANCHORS = (
    "a an and are as at be by for from in is it of on or that the this to was with "
    "au avec dans de des du elle en est et il la le les ne pas par pour que qui se sur un une "
    "als auf das dem den der des die ein eine er es ich im ist mit nicht sich sie und von zu "
    "al como con del el es la las lo los no para por se su una y"
).split()
CHAIN_WORDS = 2

_SPACED = bytes(32 if i < 128 and not chr(i).isalnum() else i for i in range(256))
_ANCHOR_HASHES = np.unique(np.array([crc32(word.encode()) for word in ANCHORS], dtype=np.uint64))
_MAYBE_ANCHOR = np.isin(np.arange(1 << 16), _ANCHOR_HASHES & np.uint64(0xFFFF))


def signatures(text: str, chain_words: int = CHAIN_WORDS) -> np.ndarray:
    """The sorted, distinct 32-bit signatures of a text."""
    words = text.lower().encode("utf-8", "replace").translate(_SPACED).split()
    hashes = np.fromiter(map(crc32, words), dtype=np.uint64, count=len(words))
    anchor = _MAYBE_ANCHOR[hashes & np.uint64(0xFFFF)]
    anchor[anchor] = np.isin(hashes[anchor], _ANCHOR_HASHES)
    content = hashes[~anchor]
    following = np.cumsum(~anchor)[anchor]
    following = following[following + chain_words <= len(content)]
    if not len(following):
        return np.array([crc32(b" ".join(words))] if words else [], dtype="<u4")
    value = hashes[anchor][: len(following)]
    for step in range(chain_words):
        value = (value ^ content[following + step]) * np.uint64(0x9E3779B97F4A7C15)
    return np.unique((value >> np.uint64(32)).astype("<u4"))


def fingerprint(found: np.ndarray) -> str:
    """Signatures as text."""
    return base64.b64encode(found.tobytes()).decode()


def likeness(a: np.ndarray, b: np.ndarray, at_least: float = 0.0) -> float:
    """Jaccard index of two signature sets, or 0 where it can't reach `at_least`."""
    short, long = sorted((len(a), len(b)))
    if not long:
        return 1.0
    if not short or short < at_least * long:
        return 0.0
    both = len(np.intersect1d(a, b, assume_unique=True))
    found = both / (short + long - both)
    return found if found >= at_least else 0.0


def edited(text: str, following: str) -> str:
    """The text with its second half replaced by the start of the following one."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def next_documents(docs: DataFrame) -> DataFrame:
    """Documents laid out so that each is followed by the next one, in descending `doc_id`.

    Returns `doc_id`, `text` and `extra`, in partitions that are sorted runs. Each run ends
    with the row that begins the next one, marked `extra`; the last one's is the very first
    document. Equal ids are ordered by text, null ids come last.
    """
    spark = docs.sparkSession
    doc_id = F.col("doc_id").cast("long")
    rows = docs.select(doc_id.alias("doc_id"), text_bytes().alias("text"), F.coalesce(doc_id, F.lit(-(1 << 63))).alias("at"))
    # Doubles choose the runs only: ids above 2^53 that share one fall into the same run.
    rows = rows.withColumn("rank", F.col("at").cast("double"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = rows.approxQuantile("rank", [i / parts for i in range(1, parts)], 0.2 / parts) if parts > 1 else []
    splits = [float("-inf"), *(sorted(set(cuts)) or [0.0]), float("inf")]
    rows = Bucketizer(splits=splits, inputCol="rank", outputCol="run").transform(rows).drop("rank")
    # One row per run: its first document. Empty runs have none, so the run before looks further.
    heads = sorted(rows.groupBy("run").agg(F.max("at").alias("at")).collect(), key=lambda head: -head.run)
    if not heads:
        return rows.select("doc_id", "text", F.lit(False).alias("extra"))
    following = [(head.run, after.at) for head, after in zip(heads, [*heads[1:], heads[0]])]
    following = spark.createDataFrame(following, "run double, at long")
    extra = rows.drop("run").join(F.broadcast(following), "at").select("doc_id", "text", "at", "run")
    laid_out = rows.withColumn("extra", F.lit(False)).unionByName(extra.withColumn("extra", F.lit(True)))
    laid_out = laid_out.repartitionById(len(splits) - 1, F.col("run").cast("int"))
    laid_out = laid_out.sortWithinPartitions("extra", F.desc("at"), "text")
    return laid_out.select("doc_id", "text", "extra")


def compare_with_edits(docs: DataFrame, chain_words: int = CHAIN_WORDS) -> DataFrame:
    """Fingerprint every document and the same text with its second half replaced.

    The replacement is the start of the next document in descending `doc_id`. Returns `doc_id`,
    `n_chars`, `edited_sha256`, `fingerprint`, `edited_fingerprint`, and the fingerprint's
    likeness to the edited text's (`near_edited`) and the next document's (`near_next`).
    """
    import hashlib

    ship_package(docs.sparkSession)

    def task(batches):
        waiting = None
        for batch in chain(slices(batches, "text"), [None]):
            rows = []
            for doc_id, text, extra in zip(*(c.to_pylist() for c in batch.columns)) if batch else [(None, None, True)]:
                text = None if text is None else text.decode("utf-8", "replace")
                found = None if text is None else signatures(text, chain_words)
                if waiting and text is not None:
                    own_id, own, own_found = waiting
                    change = edited(own, text)
                    changed = signatures(change, chain_words)
                    rows.append(
                        {
                            "doc_id": own_id,
                            "n_chars": len(own),
                            "edited_sha256": hashlib.sha256(change.encode()).hexdigest(),
                            "fingerprint": fingerprint(own_found),
                            "edited_fingerprint": fingerprint(changed),
                            "near_edited": likeness(own_found, changed),
                            "near_next": likeness(own_found, found),
                        }
                    )
                waiting = None if extra else (doc_id, text, found)
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema=kinds)

    kinds = pa.schema(
        {"doc_id": pa.int64(), "n_chars": pa.int64(), "edited_sha256": pa.string(), "fingerprint": pa.string()}
        | {"edited_fingerprint": pa.string(), "near_edited": pa.float64(), "near_next": pa.float64()}
    )
    schema = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return next_documents(docs).mapInArrow(task, schema)


def similar(docs: DataFrame, at_least: float = 0.8) -> tuple[DataFrame, DataFrame]:
    """All documents whose fingerprints are alike.

    Returns `doc_id` and `group`, the smallest id with the same fingerprint, of every document; and
    the pairs `a`, `b` of groups with a `likeness` of `at_least` or more. Null ids belong to no group.
    """
    kinds = pa.schema({"doc_id": pa.int64(), "found": pa.list_(pa.int64())})

    def task():
        def step(batch):
            found = [signatures(text.decode("utf-8", "replace")).tolist() for text in batch["text"].to_pylist()]
            return pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, pa.list_(pa.int64()))], schema=kinds)

        return step

    prints = stored(map_slices(doc_texts(docs.where("doc_id IS NOT NULL")), "text", "doc_id long, found array<long>", task), "fingerprints")
    same = F.sha2(F.array_join("found", " "), 256)
    heads = prints.groupBy(same.alias("same")).agg(F.min("doc_id").alias("group"), F.first("found").alias("found"))
    heads = stored(heads.withColumn("size", F.size("found")), "fingerprint-groups")
    members = prints.select("doc_id", same.alias("same")).join(heads.select("same", "group"), "same").select("doc_id", "group")

    # Two sets this alike share one of the rarest signatures of each, as many as here remain.
    each = heads.select("group", "size", F.explode("found").alias("signature"))
    common = each.groupBy("signature").agg(F.count("*").alias("sets"))
    remaining = F.col("size") - F.ceil(F.col("size") * at_least - 1e-9).cast("int") + 1
    rare = each.join(common, "signature").groupBy("group", "size").agg(F.collect_list(F.struct("sets", "signature")).alias("all"))
    rare = rare.select("group", "size", F.explode(F.slice(F.sort_array("all"), 1, remaining)).alias("one"))
    # Lengths rise by 1 / at_least from one partition to the next, so alike sets lie in the same or the next.
    part = F.floor(F.log("size") / math.log(1 / at_least))
    rare = stored(rare.select("group", "size", F.col("one.signature").alias("signature"), part.alias("part")), "rare-signatures")
    small = rare.select(F.col("group").alias("a"), F.col("size").alias("size_a"), "signature", F.explode(F.array("part", F.col("part") + 1)).alias("part"))
    large = rare.select(F.col("group").alias("b"), F.col("size").alias("size_b"), "signature", "part")
    longer = (F.col("size_a") < F.col("size_b")) | ((F.col("size_a") == F.col("size_b")) & (F.col("a") < F.col("b")))
    met = small.join(large, ["signature", "part"]).where(longer & (F.col("size_a") >= at_least * F.col("size_b"))).select("a", "b").distinct()
    one, other = (heads.select(F.col("group").alias(name), F.col("found").alias(f"found_{name}")) for name in "ab")
    both = F.size(F.array_intersect("found_a", "found_b"))
    met = met.join(one, "a").join(other, "b").withColumn("likeness", both / (F.size("found_a") + F.size("found_b") - both))
    return members, met.where(F.col("likeness") >= at_least).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "likeness")
