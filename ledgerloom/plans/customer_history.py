"""Every past version of the child's customers, kept from its dated CSV extracts.

Each run takes the files that no earlier run took, reads them as CSV (a quoted line break
belongs to its field), and compares each customer with the version stored last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.operators.deliveries import first_deliveries
from ledgerloom.operators.modeling import fill_from_overrides
from ledgerloom.plans.customers import base_customers
from ledgerloom.sources.warehouse import Warehouse, materialize

FIELDS = ("customer_id", "customer_name", "city")
FILE = ("file_name", "file_modified")
HISTORY = "customer_code bigint, version int, customer_name string, city string, valid_from timestamp, valid_to timestamp"


def read_extracts(wh: Warehouse, folder: str, files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(records, malformed records) of the CSV files in ``files``, which lie under
    ``folder`` in one folder each, ``file_name=<name>/file_modified=<time>``. A record
    without exactly the declared fields is malformed; an empty field is null."""
    lineage = "file_name string, file_modified timestamp"
    schema = ", ".join(f"{c} string" for c in FIELDS) + f", malformed string, {lineage}"
    records = (
        wh.spark.read.schema(schema)
        .options(header=True, multiLine=True, escape='"', mode="PERMISSIVE", columnNameOfCorruptRecord="malformed",
                 basePath=folder, enforceSchema=True)
        .csv(folder).join(files, list(FILE), "left_semi")
    )
    stored = wh.overwrite(records, "bronze", "customer_extract")
    good = stored.filter("malformed is null").select(*[F.nullif(F.col(c), F.lit("")).alias(c) for c in FIELDS], *FILE)
    return good, stored.filter("malformed is not null").select("malformed", *FILE)


def new_files(wh: Warehouse, folder: str) -> DataFrame:
    """The files under ``folder`` whose name no earlier run saw: the earliest delivery of
    each name, and whether it ``fits``, that is, starts with the declared header."""
    texts = wh.spark.read.schema("value string, file_name string, file_modified timestamp").option("basePath", folder).text(
        folder, wholetext=True)
    header = F.regexp_extract("value", r"^([^\r\n]*)", 1) == ",".join(FIELDS)
    found = texts.select(*FILE, header.alias("fits"))
    seen = wh.read("state", "customer_files", "file_name string, file_modified timestamp, fits boolean").select("file_name")
    return found.join(first_deliveries(found), list(FILE), "left_semi").join(seen, "file_name", "left_anti")


def keep_history(wh: Warehouse, folder: str, spellings: DataFrame, overrides: DataFrame) -> DataFrame:
    """Bring the stored history up to date with the extracts that landed under ``folder``
    and return it: ``customer_code``, ``version`` (from 1), ``customer_name``, ``city``,
    ``valid_from`` and ``valid_to`` (null for the version in force).

    Files apply by ``file_modified``, then ``file_name``; a run must not come before an
    older file. Malformed records go to quarantine. A customer with two different rows in
    one file is listed for review and stays as it was, as does one that a file lacks.
    """
    files = materialize(new_files(wh, folder))
    records, malformed = read_extracts(wh, folder, files.filter("fits"))
    run = wh.current_version("gold", "customer_history") or 0
    wh.overwrite_batch(malformed, "quarantine", "customer_extract", run)

    cleaned = fill_from_overrides(base_customers(records, spellings, keep=FILE), overrides, "customer_id", "city")
    value = F.struct("customer_name", "city")
    per_file = materialize(cleaned.groupBy(F.col("customer_id").cast("bigint").alias("customer_code"), *FILE).agg(
        F.min(value).alias("value"), F.max(value).alias("other")))
    same = F.col("value").eqNullSafe(F.col("other"))
    wh.overwrite_batch(per_file.filter(~same), "quarantine", "customers_in_two_versions", run)

    stored = wh.read_current("gold", "customer_history")
    stored = wh.spark.createDataFrame([], HISTORY) if stored is None else stored
    in_force = stored.filter("valid_to is null").select(
        "customer_code", value.alias("value"), F.col("valid_from").alias("file_modified"), F.lit(None).cast("string").alias("file_name"),
        "version")
    by_arrival = Window.partitionBy("customer_code").orderBy(F.col("version").isNull(), "file_modified", "file_name")
    states = in_force.unionByName(per_file.filter(same).drop("other"), allowMissingColumns=True).withColumns(
        {"before": F.lag("value").over(by_arrival), "first": F.row_number().over(by_arrival) == 1})
    versions = states.filter(F.col("first") | ~F.col("value").eqNullSafe(F.col("before"))).select(
        "customer_code",
        (F.coalesce(F.first("version").over(by_arrival), F.lit(1)) + F.row_number().over(by_arrival) - 1).alias("version"),
        "value.*", F.col("file_modified").alias("valid_from"), F.lead("file_modified").over(by_arrival).alias("valid_to"))
    history = wh.write_version(stored.filter("valid_to is not null").unionByName(versions), "gold", "customer_history")
    # Written last: a run that fails before takes the same files again.
    wh.overwrite_batch(files, "state", "customer_files", run)
    return history
