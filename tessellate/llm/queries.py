"""The operators applied to whole tables: each function takes a session and a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessellate.llm import (
    decontamination, fill_in_middle, language, line_dedup, mixing, near_duplicates, quality, token_files, toxicity, whitening,
)
from tessellate.session import read_table, scratch_path


def benchmark_hits(spark: SparkSession, tables: str) -> DataFrame:
    """Per document, how much of it repeats benchmark passages, and a digest of which items."""
    found = decontamination.find_contamination(
        read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark")
    )
    return found.select(
        "doc_id", "n_words", "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Per document, the words that a mix of all sources by weight takes from it."""
    mixed = mixing.mix_sources(read_table(spark, tables, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "copies")


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Per document, its group of near duplicates and whether it is the one to keep."""
    found = near_duplicates.find_near_duplicates(read_table(spark, tables, "documents"))
    return found.select(
        "doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")
    )


def checked_token_files(spark: SparkSession, documents: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Write ``documents`` as token files and return where each lies in them, with a checksum.

    ``tokenizer`` is a file of the tokenizers library, by default one in the folder TOKENIZER_DIR.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    path = scratch_path(spark, "token-files")
    token_files.write_token_files(documents, path, tokenizer, end_id=2)
    return token_files.document_checksums(spark, path).withColumnRenamed("n_ids", "n_tokens")


def token_checksums(spark: SparkSession, tables: str) -> DataFrame:
    """The folder's documents as token files, read back."""
    return checked_token_files(spark, read_table(spark, tables, "documents"))


def _held_out(doc_id: Column) -> Column:
    """Every fifth document, by a checksum of its id, is never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def toxicity_model(spark: SparkSession, tables: str) -> toxicity.ToxicityModel:
    """A model of the folder's toxicity labels, without the held-out ones."""
    labels = read_table(spark, tables, "labels").select("doc_id", "toxic").where(~_held_out(F.col("doc_id")))
    return toxicity.fit_toxicity(read_table(spark, tables, "documents"), labels)


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Per document, how likely its text would be labelled toxic."""
    model = toxicity_model(spark, tables)
    scored = read_table(spark, tables, "documents").select(
        "doc_id", _held_out(F.col("doc_id")).alias("held_out"), model.score(F.col("text")).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def page_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Per page its likeliest language and how likely it is."""
    return language.identify_languages(read_table(spark, tables, "pages"), read_table(spark, tables, "documents"))


def repeated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """All lines that repeat an earlier one, with where that is."""
    return line_dedup.find_repeated_lines(read_table(spark, tables, "documents"))


def filled_middles(spark: SparkSession, tables: str) -> DataFrame:
    """Per document, digests of its fill-in-middle form and of the text rebuilt from that."""
    made = fill_in_middle.fill_in_middle(read_table(spark, tables, "documents"))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", digest(F.col("output")).alias("output_sha256"),
        digest(fill_in_middle.restored_text(F.col("output"), F.col("form"))).alias("restored_sha256"),
    )


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Per document the counts that quality rules go by, and whether they keep it."""
    judged = quality.judge_quality(read_table(spark, tables, "documents"), read_table(spark, tables, "labels"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        F.col("stratum").alias("lang"), "noise", "cutoff",
    )


def whitened_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """All embeddings in terms of their eight leading components.

    A ``deviation`` too large for 64 bits, as over many millions of vectors, is null.
    """
    found = whitening.whiten(read_table(spark, tables, "embeddings"))
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))
