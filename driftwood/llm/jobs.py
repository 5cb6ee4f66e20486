"""Jobs of the corpus operators over a folder of tables.

Each takes a SparkSession and the folder, works on whole tables, and returns one row per
document or page.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.llm import bpe, chunks, decontaminate, html_text, lines, quality, simhash, spotsigs, token_files, toxicity, warc
from driftwood.session import table_path

SCORE_THRESHOLD = 0.3


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def tokenizer(name: str) -> str:
    """A tokenizer's file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold_of(folds: int) -> Column:
    """A document's fold for holding rows out of learning, from its id alone."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def byte_bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode every document with byte-level BPE, with digests of ids and bytes."""
    return bpe.round_trip(table(spark, tables_dir, "documents"), tokenizer("byte_bpe_50k.tiktoken"))


def web_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every page into Zstandard web archives, storing equal payloads once, and read them."""
    return warc.read(warc.write(table(spark, tables_dir, "pages")))


def token_id_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents' token ids to binary files in `doc_id` order and read them back."""
    files = token_files.write(table(spark, tables_dir, "documents"), tokenizer("word_bpe_49k.json"))
    return token_files.read(files).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document's toxicity; a quarter of the ids is held out of learning."""
    docs = table(spark, tables_dir, "documents")
    held_out = fold_of(4) == 2
    lexicon = toxicity.learn(docs, table(spark, tables_dir, "labels").where(~held_out))
    return (
        toxicity.scored(docs, lexicon)
        .withColumn("held_out", held_out)
        .withColumn("predicted", (F.col("score") >= SCORE_THRESHOLD).cast("int"))
        .select("doc_id", "held_out", "score", "predicted")
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents whose SimHash fingerprints differ in at most three bits."""
    return simhash.groups(table(spark, tables_dir, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def shared_line_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop lines that ten documents or more share; digests of the texts that stay."""
    return lines.drop_shared_lines(table(spark, tables_dir, "documents")).select(
        "doc_id", "_lines.n_lines", "_lines.n_dropped", F.sha2(F.col("_lines.text").cast("binary"), 256).alias("kept_sha256")
    )


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item found in a document, exactly or with few words changed."""
    return decontaminate.matches(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document's quality; a fifth of the ids is held out of learning."""
    docs = table(spark, tables_dir, "documents")
    held_out = fold_of(5) == 0
    model = quality.learn(docs, table(spark, tables_dir, "labels").where(~held_out))
    return (
        quality.scored(docs, model)
        .withColumn("held_out", held_out)
        .withColumn("predicted", (F.col("score") >= SCORE_THRESHOLD).cast("int"))
        .select("doc_id", "held_out", "score", "predicted")
    )


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every passage of 25 words or more that already stands in another place of the corpus."""
    return chunks.repeated_passages(table(spark, tables_dir, "documents"))


def edited_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much every document's fingerprint changes when half its text is replaced."""
    return spotsigs.compare_with_edits(table(spark, tables_dir, "documents"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page, without what its site's template adds."""
    return html_text.main_text(table(spark, tables_dir, "pages"))
