"""Landing CSV text: file deliveries held as lines ``(file_name, file_modified,
line_no, line)``, with line 1 the header.

A delivery is taken when it is the earliest of its file name (and no earlier
delivery of the name was seen before) and its header equals the declared columns.
Taken lines are split as CSV by Spark's own CSV parser (``from_csv``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Declared columns of a child order file, in file order.
ORDER_FILE_COLUMNS = ("order_id", "order_placement_date", "customer_id", "product_id", "order_qty")

# A quoted CSV field once its doubled quotes are gone; a quote inside an unquoted field is text.
_QUOTED_FIELD = r'(^|,)"[^"]*"'

DELIVERY = ["file_name", "file_modified"]


def field_count(line: Column | str) -> Column:
    """Number of CSV fields in a line: commas outside quoted fields, plus one."""
    line = F.col(line) if isinstance(line, str) else line
    return F.size(F.split(F.regexp_replace(F.replace(line, F.lit('""'), F.lit("")), _QUOTED_FIELD, "$1"), ",", -1))


def split_fields(line: Column | str, columns: Sequence[str]) -> Column:
    """Struct of the CSV fields of a line, kept as untrimmed text; empty gives null."""
    line = F.col(line) if isinstance(line, str) else line
    schema = ", ".join(f"`{c}` string" for c in columns)
    return F.from_csv(line, schema, {"escape": '"', "mode": "PERMISSIVE"})


def delivery_log(lines: DataFrame, columns: Sequence[str] = ORDER_FILE_COLUMNS,
                 seen: DataFrame | None = None) -> DataFrame:
    """Status of each delivery: ``skipped_repeat``, ``refused_header`` or ``loaded``.

    One row per ``(file_name, file_modified)`` with ``status`` and ``data_lines``
    (non-empty lines after the first). ``seen`` holds file names taken in earlier
    runs (column ``file_name``); a delivery of such a name is a repeat.
    The work is two small aggregates over the lines: one row per delivery.
    """
    header = ",".join(columns)
    per_delivery = lines.groupBy(*DELIVERY).agg(
        F.min_by("line", "line_no").alias("_first_line"),
        F.count(F.when((F.col("line_no") > 1) & (F.col("line") != ""), 1)).alias("data_lines"),
    )
    first = per_delivery.groupBy("file_name").agg(F.min("file_modified").alias("_first_at"))
    log = per_delivery.join(first, "file_name")
    repeat = F.col("file_modified") > F.col("_first_at")
    if seen is not None:
        log = log.join(seen.select("file_name").distinct().withColumn("_seen", F.lit(True)), "file_name", "left")
        repeat = repeat | F.col("_seen").isNotNull()
    status = (
        F.when(repeat, F.lit("skipped_repeat"))
        .when(F.col("_first_line") != F.lit(header), F.lit("refused_header"))
        .otherwise(F.lit("loaded"))
    )
    return log.select(*DELIVERY, status.alias("status"), F.col("data_lines").cast("bigint"))


def taken_lines(lines: DataFrame, log: DataFrame) -> DataFrame:
    """Non-empty data lines (after the header) of the loaded deliveries, with their
    field count. Deliveries are few next to lines, so the log side is small."""
    loaded = log.filter(F.col("status") == "loaded").select(*DELIVERY)
    return (
        lines.filter((F.col("line_no") > 1) & (F.col("line") != ""))
        .join(loaded, DELIVERY, "left_semi")
        .withColumn("field_count", field_count("line"))
    )


def parse_lines(taken: DataFrame, columns: Sequence[str] = ORDER_FILE_COLUMNS) -> tuple[DataFrame, DataFrame]:
    """Split taken lines into bronze rows (exactly the declared number of fields) and
    malformed lines (any other count), each computed from the same field count."""
    good = taken.filter(F.col("field_count") == len(columns))
    rows = good.select(split_fields("line", columns).alias("_r"), *DELIVERY, "line_no").select(
        *[F.col(f"_r.{c}").alias(c) for c in columns], *DELIVERY, "line_no"
    )
    malformed = taken.filter(F.col("field_count") != len(columns)).select(
        "file_name", "file_modified", "line_no", "line", F.col("field_count").cast("int")
    )
    return rows, malformed


def file_accounting(log: DataFrame, rows: DataFrame, malformed: DataFrame) -> DataFrame:
    """The delivery log with ``loaded_rows`` and ``malformed_lines`` per delivery
    (both 0 unless loaded), so every data line is accounted for."""
    r = rows.groupBy(*DELIVERY).agg(F.count(F.lit(1)).alias("loaded_rows"))
    m = malformed.groupBy(*DELIVERY).agg(F.count(F.lit(1)).alias("malformed_lines"))
    return (
        log.join(r, DELIVERY, "left")
        .join(m, DELIVERY, "left")
        .select(
            *DELIVERY, "status", "data_lines",
            F.coalesce("loaded_rows", F.lit(0)).cast("bigint").alias("loaded_rows"),
            F.coalesce("malformed_lines", F.lit(0)).cast("bigint").alias("malformed_lines"),
        )
    )
