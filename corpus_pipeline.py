"""Prepares a corpus of documents for training a language model, stage by stage.

Every stage takes the documents that the one before kept. Its result is written to a table of
its own, so a lost executor or a failed stage never repeats earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.llm import bpe, decontaminate, lines, simhash, toxicity
from driftwood.llm.common import stored
from driftwood.llm.jobs import SCORE_THRESHOLD, table, tokenizer


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that a lexicon learned from the labelled ones rejects."""
    lexicon = toxicity.learn(docs, table(spark, tables_dir, "labels"))
    return toxicity.reject(docs, lexicon, SCORE_THRESHOLD)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep lines that ten documents or more share only where they first occur."""
    cleaned = lines.drop_shared_lines(docs, keep_first=True)
    changed = F.col("_lines.n_dropped") > 0
    columns = {"text": F.when(changed, F.col("_lines.text")).otherwise(F.col("text"))}
    if "n_chars" in docs.columns:
        length = F.length("_lines.text").cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = F.when(changed, length).otherwise(F.col("n_chars"))
    return cleaned.withColumns(columns).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.keep_one(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontaminate.drop_contaminated(docs, table(spark, tables_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, with digests of the ids and of the text decoded from them."""
    return bpe.round_trip(docs, tokenizer("byte_bpe_50k.tiktoken"), with_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("byte_level_bpe", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table of a folder."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name)
    return docs
