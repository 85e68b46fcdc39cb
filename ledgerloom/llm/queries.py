"""Each corpus operator applied to the whole tables of a corpus folder.

The folder holds ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id,
quality, toxic) and ``benchmark`` (item_id, text) as Parquet tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.decontamination import find_benchmark_text
from ledgerloom.llm.domain_scores import score_documents
from ledgerloom.llm.exact_dedup import mark_exact_copies
from ledgerloom.llm.language_id import identify_language
from ledgerloom.llm.licenses import find_licenses
from ledgerloom.llm.line_dedup import repeated_lines
from ledgerloom.llm.packing import pack_documents
from ledgerloom.llm.phrases import mine_phrases
from ledgerloom.llm.quality import rate_quality
from ledgerloom.llm.secrets import find_secrets
from ledgerloom.llm.simhash import group_near_copies
from ledgerloom.llm.token_counts import count_tokens


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def trusted_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Documents labelled as good and not toxic."""
    return read(spark, folder, "labels").where("quality = 1 and toxic = 0").select("doc_id")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Surface counts, likelihood-ratio score and verdict of every document."""
    return rate_quality(read(spark, folder, "documents"), trusted_ids(spark, folder)).select(
        "document.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        "kept", "score",
    )


def benchmark_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages found in every document."""
    found = find_benchmark_text(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
    return found.select(
        "document.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def sequence_packing(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of at most 1,024 tokens, one row per piece."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(read(spark, folder, "documents"), tokenizer).select(
        "document.doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def simhash_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return group_near_copies(read(spark, folder, "documents")).select(
        "document.doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def repeated_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of every document that repeat an earlier line of the corpus, copies and near copies."""
    return repeated_lines(read(spark, folder, "documents")).select(
        "document.doc_id", "n_lines", F.size("removed").cast("long").alias("n_removed"), "removed"
    )


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts of the known shapes and the places of all."""
    def count(kind: str):
        return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    def places(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.stop)), ",")

    base = F.filter("spans", lambda s: s.kind.isin("assign", "access", "hex"))
    return find_secrets(read(spark, folder, "documents")).select(
        "document.doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(places(base).cast("binary"), 256).alias("base_sha256"), places("spans").alias("spans"),
    )


def language_identification(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from two thirds of the labelled ones."""
    documents = read(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    return identify_language(documents, documents.where(~held_out)).select(
        "document.doc_id", held_out.alias("held_out"), F.col("language").alias("lang_pred"), "score"
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-entropy difference of every document between trusted text and the corpus."""
    return score_documents(read(spark, folder, "documents"), trusted_ids(spark, folder)).select(
        "document.doc_id", "n_words", "target_loss", "background_loss", "score"
    )


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in every document."""
    return find_licenses(read(spark, folder, "documents")).select("document.doc_id", "license", "dice", "matches")


def token_count(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document under a unigram model."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return count_tokens(read(spark, folder, "documents"), vocabulary).select("document.doc_id", "n_tokens")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Group of equal texts of every document, and the one that stays."""
    return mark_exact_copies(read(spark, folder, "documents")).select(
        "document.doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Phrases of every language whose words keep together more often than chance."""
    documents = read(spark, folder, "documents").withColumn("lang", F.coalesce("lang", F.lit("und")))
    return mine_phrases(documents).withColumnRenamed("part", "lang")
