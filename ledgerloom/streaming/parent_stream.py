"""The parent's fact files as a file stream, each file name loaded once."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from ledgerloom.plans.pipeline import ParentFactLoader, parent_fact
from ledgerloom.sources.warehouse import Warehouse
from ledgerloom.streaming.landing_stream import run_until_caught_up, watch

PARENT_FACT_SCHEMA = StructType([
    StructField("date", StringType()), StructField("product_code", StringType()),
    StructField("customer_code", StringType()), StructField("sold_quantity", StringType()),
    StructField("file_name", StringType()), StructField("file_modified", TimestampType())])


def stream_parent_fact(spark: SparkSession, path: str, wh: Warehouse, max_files_per_trigger: int | None = None) -> None:
    """Load newly arrived parent fact files under ``path`` into the parent fact table.

    The stream checkpoint and the load log together make a restart load nothing twice.
    """
    run_until_caught_up(watch(spark, path, PARENT_FACT_SCHEMA, max_files_per_trigger), ParentFactLoader(wh),
                        wh.path("state", "parent_fact_checkpoint"))


def load_new_files(spark: SparkSession, path: str, wh: Warehouse, max_files_per_trigger: int | None = None):
    """Append the parent fact files that arrived under ``path`` since the last run,
    with ``date``, ``customer_code`` and ``sold_quantity`` cast, skipping every file
    name loaded before; returns the parent fact table."""
    stream_parent_fact(spark, path, wh, max_files_per_trigger)
    return parent_fact(wh)
