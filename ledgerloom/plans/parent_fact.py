"""The parent's own monthly fact files: each file name loaded once, with typed columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.plans.orders import FACT_COLUMNS, first_delivery_lines


def cast_fact_rows(rows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed fact rows: a value that does not convert becomes null; the row stays.

    ``keep`` names extra columns carried through unchanged (such as ``file_name``).
    """
    return rows.select(
        F.col("date").try_cast("date").alias("date"),
        F.col("product_code"),
        F.col("customer_code").try_cast("bigint").alias("customer_code"),
        F.col("sold_quantity").try_cast("bigint").alias("sold_quantity"),
        *keep,
    )


def load_parent_fact(raw: DataFrame) -> DataFrame:
    """Rows of each file name's earliest delivery, cast; repeats are kept and rows
    from different files are never merged."""
    return cast_fact_rows(first_delivery_lines(raw)).select(*FACT_COLUMNS)
