"""Reading source tables and CSV files; writing layer tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from pyspark.sql.utils import AnalysisException


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Scan a Parquet table (a file or a folder of files)."""
    return spark.read.parquet(path)


# Declared schemas of the extract tables: raw text columns stay strings, lineage
# and the parent's gold tables carry their types.
SOURCE_SCHEMAS = {
    "order_lines": "order_id string, order_placement_date string, customer_id string, product_id string, "
                   "order_qty string, file_name string, file_size bigint, file_modified timestamp",
    "landing_text": "file_name string, file_modified timestamp, line_no int, line string",
    "child_customers": "customer_id string, customer_name string, city string",
    "city_overrides": "customer_id string, city string",
    "city_spellings": "spelling string, city string",
    "category_divisions": "category string, division string",
    "child_products": "product_name string, product_id string, category string",
    "child_prices": "product_id string, month string, gross_price string",
    "parent_customers": "customer_code bigint, customer string, market string, platform string, channel string",
    "parent_products": "product_code string, division string, category string, product string, variant string",
    "parent_prices": "product_code string, price_inr bigint, year int",
    "parent_fact": "date string, product_code string, customer_code string, sold_quantity string, file_name string, "
                   "file_modified timestamp",
}


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Scan ``<source_dir>/<name>.parquet``; a known extract table is read with its
    declared schema, so no pass over the files infers one."""
    path = f"{source_dir.rstrip('/')}/{name}.parquet"
    schema = SOURCE_SCHEMAS.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str | None = None,
             corrupt_col: str | None = None) -> DataFrame:
    """Read a header CSV file or folder; quoted fields may hold commas and doubled quotes.

    With ``schema`` the columns are declared (no inference pass over the data);
    without it types are inferred. ``corrupt_col`` keeps unparseable records in
    that column (it must be part of ``schema``).
    """
    reader = spark.read.option("header", True).option("escape", '"').option("mode", "PERMISSIVE")
    if corrupt_col:
        reader = reader.option("columnNameOfCorruptRecord", corrupt_col)
    if schema is None:
        return reader.option("inferSchema", True).csv(path)
    return reader.schema(schema).csv(path)


def with_file_lineage(df: DataFrame) -> DataFrame:
    """Add each row's source file name, size and modification time."""
    return df.select(
        "*",
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_size").alias("file_size"),
        F.col("_metadata.file_modification_time").alias("file_modified"),
    )


def split_malformed(spark: SparkSession, path: str, schema: StructType, corrupt_col: str = "_corrupt_record"):
    """Read a CSV with a declared schema and divert records that do not parse.

    Returns (good rows without the corrupt column, bad rows with the raw record).
    The parsed rows are materialised by a cache first, because Spark refuses a query
    that reads only the corrupt-record column of a raw CSV scan.
    """
    full = StructType(list(schema.fields) + [StructField(corrupt_col, StringType(), True)])
    parsed = read_csv(spark, path, full, corrupt_col).cache()
    good = parsed.filter(F.col(corrupt_col).isNull()).drop(corrupt_col)
    bad = parsed.filter(F.col(corrupt_col).isNotNull())
    return good, bad


def overwrite_table(df: DataFrame, path: str, partition_by: list[str] | None = None, gather: bool = True) -> None:
    """Replace a table's contents. The source must not read the same path. ``gather`` is
    off for rows that already lie together by ``partition_by``."""
    if partition_by and gather:
        df = _gathered(df, partition_by)
    w = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def _gathered(df: DataFrame, partition_by: list[str]) -> DataFrame:
    """Rows of one table partition brought together in tasks of an even size, so the
    number of files grows with the data and not with the number of tasks."""
    return df.hint("rebalance", *[F.col(c) for c in partition_by])


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str], gather: bool = True) -> None:
    """Replace only the partitions present in ``df`` (dynamic partition overwrite).

    Re-running the same write gives the same table, which makes batch retries safe.
    ``gather`` is as in :func:`overwrite_table`.
    """
    w = (_gathered(df, partition_by) if gather else df).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    w.partitionBy(*partition_by).parquet(path)


def schema_drift(actual: StructType, declared: StructType) -> list[str]:
    """Differences between two schemas by column name, order and type."""
    a = [(f.name, f.dataType.simpleString()) for f in actual.fields]
    d = [(f.name, f.dataType.simpleString()) for f in declared.fields]
    if a == d:
        return []
    problems = []
    an, dn = dict(a), dict(d)
    for name in dn:
        if name not in an:
            problems.append(f"missing column {name}")
        elif an[name] != dn[name]:
            problems.append(f"column {name} is {an[name]}, declared {dn[name]}")
    for name in an:
        if name not in dn:
            problems.append(f"extra column {name}")
    if not problems:
        problems.append("column order differs")
    return problems


def append_strict(df: DataFrame, path: str, declared: StructType, partition_by: list[str] | None = None) -> None:
    """Append a batch after checking it against the declared schema.

    A Parquet path accepts an extra column silently, so the check is explicit.
    """
    drift = schema_drift(df.schema, declared)
    if drift:
        raise ValueError(f"refusing append to {path}: " + "; ".join(drift))
    w = df.write.mode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when a table folder exists at ``path``.

    Only the path is resolved (a declared schema means no file is opened and no
    Spark job runs); a folder left without data files reads as an empty table.
    """
    try:
        spark.read.schema("_probe int").parquet(path)
        return True
    except AnalysisException:
        return False


def stage_batch(df: DataFrame, path: str) -> DataFrame:
    """Store only the current batch and read it back, so later steps no longer depend
    on the source files (which may be archived) and the batch is computed once."""
    spark = df.sparkSession
    overwrite_table(df, path)
    return spark.read.parquet(path)


def publish_view(df: DataFrame, name: str, global_view: bool = False) -> DataFrame:
    """Expose a relation to SQL users under ``name`` (session or global temp view)."""
    if global_view:
        df.createOrReplaceGlobalTempView(name)
    else:
        df.createOrReplaceTempView(name)
    return df


def write_quarantine(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Append rejected rows (with their ``reasons``) to a quarantine table."""
    if partition_by:
        overwrite_partitions(df, path, partition_by)
    else:
        df.write.mode("append").parquet(path)
