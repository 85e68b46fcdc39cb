"""File-delivery handling: a file name may be delivered more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deliveries(df: DataFrame, name: str = "file_name", modified: str = "file_modified") -> DataFrame:
    """One row per delivery ``(name, modified)`` with its row count.

    The count is a partial aggregate, so a large file never moves as rows.
    """
    return df.groupBy(name, modified).agg(F.count(F.lit(1)).alias("rows"))


def first_deliveries(df: DataFrame, name: str = "file_name", modified: str = "file_modified") -> DataFrame:
    """One row per file name: its earliest delivery time."""
    return df.groupBy(name).agg(F.min(modified).alias(modified))
