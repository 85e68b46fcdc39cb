"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame. ``run`` writes the
result of every stage to the shared folder and hands the stored table to the next one,
so a lost executor never costs more than the current stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.decontamination import find_benchmark_text
from ledgerloom.llm.line_dedup import remove_repeated_lines
from ledgerloom.llm.packing import pack_documents
from ledgerloom.llm.quality import rate_quality
from ledgerloom.llm.queries import read, trusted_ids
from ledgerloom.llm.simhash import group_near_copies
from ledgerloom.llm.storage import store


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, unchanged."""
    return rate_quality(docs, trusted_ids(spark, sf_dir), carry=docs.columns).where("kept").select("document.*")


def lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without lines that repeat an earlier one."""
    cleaned = remove_repeated_lines(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return group_near_copies(docs, carry=docs.columns).where("first").select("document.*")


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    found = find_benchmark_text(docs, read(spark, sf_dir, "benchmark"), carry=docs.columns)
    return found.where("n_hit = 0").select("document.*")


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, packed into training sequences."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(docs, tokenizer).select(
        "document.doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"
    )


STAGES = [
    ("quality rules", quality),
    ("line deduplication", lines),
    ("near-duplicates", near_copies),
    ("benchmark decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in order over the whole ``documents`` table."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
