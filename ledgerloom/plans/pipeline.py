"""The stored pipeline: bronze, silver, quarantine and gold tables in a warehouse.

* Order lines go to silver partitioned by ``batch_id`` and ``order_month`` (the
  backfill is batch ``-1``); a batch that runs again replaces all that it wrote.
* The child fact is partitioned by month and recomputed from all silver lines of
  the months a batch touches, so late lines land in their own month and nothing is
  double-counted. The parent's fact lives in its own table and is never rewritten by
  child loads.
* Lines are never taken out of stored batches. Withdrawn files, released order ids and
  repaired product ids are recorded as state, which every read of silver and quarantine
  applies, so a correction that is cut off can simply run again. Once order ids of some
  form are released, or a product id is repaired, later loads take such lines as valid too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DateType, IntegerType, LongType, StringType, StructField, StructType, TimestampType

from ledgerloom.plans import orders as ords
from ledgerloom.plans.parent_fact import cast_fact_rows
from ledgerloom.operators.deliveries import first_deliveries
from ledgerloom.plans.rules import OrderRules
from ledgerloom.operators.merge import row_changes
from ledgerloom.sources.tables import overwrite_table, schema_drift
from ledgerloom.sources.warehouse import Warehouse, materialize

BACKFILL_BATCH = -1


def released_batch(batch_id):
    """The silver batch that holds the lines released from a batch's quarantine."""
    return -3 - batch_id


SILVER_TABLE_SCHEMA = StructType(ords.SILVER_SCHEMA.fields + [
    StructField("order_month", DateType()), StructField("batch_id", IntegerType())])

FACT_SCHEMA = StructType([
    StructField("date", DateType()), StructField("product_code", StringType()),
    StructField("customer_code", LongType()), StructField("sold_quantity", LongType())])

PRODUCT_MONTH_SCHEMA = StructType([
    StructField("date", DateType()), StructField("product_code", StringType()),
    StructField("sold_quantity", LongType()), StructField("lines", LongType())])

REJECT_SCHEMA = StructType(
    [StructField(c, StringType()) for c in ords.TEXT_FIELDS]
    + [StructField("file_name", StringType()), StructField("reasons", ArrayType(StringType())),
       StructField("batch_id", IntegerType())])


def write_silver(wh: Warehouse, silver: DataFrame, rejects: DataFrame, batch_id: int) -> None:
    """Store a batch's silver lines and rejects, replacing what the batch stored before."""
    drift = schema_drift(silver.schema, ords.SILVER_SCHEMA)
    if drift:
        raise ValueError("refusing silver batch: " + "; ".join(drift))
    # Sorted lines repeat their neighbour's month, product and customer, so they take little room
    # in the files and wherever they are moved later.
    lines = ords.with_order_month(silver).withColumn("_share", ords.product_share())
    by_month = ords.dealt_out(lines, silver, "order_month", "_share").drop("_share").sortWithinPartitions(
        "order_month", "product_code", "customer_code")
    wh.overwrite_batch(by_month, "silver", "orders", batch_id, ["order_month"], gather=False)
    wh.overwrite_batch(rejects, "quarantine", "orders", batch_id)


def write_checked(wh: Warehouse, checked: DataFrame, batch_id: int) -> None:
    """Write checked order lines to silver and quarantine. They are staged once, so
    the dedup, parsing and lookup do not run again for the second write; the trimmed
    fields are not stored beside the original ones. Lines of one product lie together, so
    that its long code packs well when they are moved."""
    by_product = checked.select(*ords.CHECKED_COLUMNS).sortWithinPartitions("product_code", "_date")
    staged = ords.trimmed(wh.overwrite(by_product, "staging", "checked_orders"))
    silver, rejects = ords.split_checked(staged)
    write_silver(wh, silver, rejects, batch_id)
    patterns, repairs = released_patterns(wh), repaired_products(wh)
    if patterns or repairs is not None:
        accepted = _forgiven(staged, patterns, repairs).filter("_forgiven").withColumns({
            "reasons": F.array().cast("array<string>"), "product_code": F.coalesce("product_code", "_repaired_code")})
        wh.overwrite_batch(ords.with_order_month(ords.split_checked(accepted)[0]), "silver", "orders",
                           released_batch(batch_id), ["order_month"])


def _without_withdrawn(wh: Warehouse, lines: DataFrame) -> DataFrame:
    if not wh.exists("state", "withdrawn_files"):
        return lines
    return lines.join(wh.read("state", "withdrawn_files", "file_name string"), "file_name", "left_anti")


def silver_lines(wh: Warehouse) -> DataFrame:
    """Silver order lines of all batches, without those of withdrawn files."""
    return _without_withdrawn(wh, wh.read("silver", "orders", SILVER_TABLE_SCHEMA))


def order_rejects(wh: Warehouse) -> DataFrame:
    """Quarantined order lines, without those that a correction made valid and those of
    withdrawn files."""
    rejects = _without_withdrawn(wh, wh.read("quarantine", "orders", REJECT_SCHEMA))
    patterns, repairs = released_patterns(wh), repaired_products(wh)
    if not patterns and repairs is None:
        return rejects
    return _forgiven(rejects, patterns, repairs).filter("not _forgiven").select(*rejects.columns)


def released_patterns(wh: Warehouse) -> list[str]:
    """Forms of order ids that the business accepted beside the regular one."""
    return sorted(r[0] for r in wh.read("state", "released_order_ids", "pattern string").collect())


def repaired_products(wh: Warehouse) -> DataFrame | None:
    """Products whose corrupt catalogue id was repaired (``malformed_id``, ``product_id``,
    ``product_code``), or None if there never was one."""
    return wh.read_current("state", "repaired_products")


def _forgiven(lines: DataFrame, patterns: list[str], repairs: DataFrame | None) -> DataFrame:
    """Checked or quarantined lines with ``_forgiven``: whether they fail, but only on an
    order id that matches one of ``patterns`` or on a product among ``repairs``, whose code
    is ``_repaired_code``."""
    known = F.lit(None).cast("string")
    if repairs is not None:
        codes = repairs.select(F.col("product_id").alias("_repaired_id"), F.col("product_code").alias("_code"))
        lines = lines.join(codes, F.trim("product_id") == F.col("_repaired_id"), "left")
        known = F.col("_code")
    matches = F.lit(False)
    for pattern in patterns:
        matches = matches | F.coalesce(F.trim("order_id").rlike(pattern), F.lit(False))
    excused = F.array(F.when(matches, F.lit("order_id")), F.when(known.isNotNull(), F.lit("product_unknown")))
    fails = F.size("reasons") > 0
    return lines.withColumns({"_repaired_code": known,
                              "_forgiven": fails & (F.size(F.array_except("reasons", excused)) == 0)})


def _take_forgiven(wh: Warehouse, lookup: DataFrame, patterns: list[str], repairs: DataFrame | None) -> DataFrame:
    """Bring the quarantined lines that these corrections make valid into silver and
    recompute their months; the silver lines taken from quarantine so far."""
    rejects = _without_withdrawn(wh, wh.read("quarantine", "orders", REJECT_SCHEMA))
    accepted = _forgiven(rejects, patterns, repairs).filter("_forgiven").select(*rejects.drop("reasons").columns)
    if repairs is not None:
        lookup = lookup.unionByName(repairs.select(*lookup.columns)).distinct()
    rules = OrderRules(order_id_pattern="|".join([OrderRules().order_id_pattern, *patterns]))
    silver = ords.split_checked(ords.check_orders(accepted, lookup, rules), keep=("batch_id",))[0]
    wh.overwrite_partitions(ords.with_order_month(silver).withColumn("batch_id", released_batch(F.col("batch_id"))),
                            "silver", "orders", ["batch_id", "order_month"])
    released = silver_lines(wh).filter(F.col("batch_id") < BACKFILL_BATCH)
    refresh_months(wh, _months(released))
    return released


def batch_months(wh: Warehouse, batch_id: int) -> list:
    """Order months that a batch's lines fall in, released ones included (bounded by the
    calendar)."""
    return _months(wh.read("silver", "orders", SILVER_TABLE_SCHEMA).filter(
        F.col("batch_id").isin(batch_id, released_batch(batch_id))))


def _months(silver: DataFrame) -> list:
    return [r[0] for r in silver.select("order_month").distinct().collect()]


def refresh_months(wh: Warehouse, months: list | None = None, fact: DataFrame | None = None) -> None:
    """Recompute the child fact and the product-month quantities of ``months`` from
    all silver lines of those months (partition-pruned reads), replacing those months
    only; a month left without lines becomes empty. Without ``months`` both tables are
    rewritten whole. ``fact`` is the monthly fact of these lines, if it is stored already."""
    silver = silver_lines(wh)
    if months is not None:
        if not months:
            return
        silver = silver.filter(F.col("order_month").isin(months))
        emptied = set(months) - set(_months(silver))
    products = silver.groupBy(F.col("order_month").alias("date"), "product_code").agg(
        F.sum("quantity").cast("bigint").alias("sold_quantity"), F.count(F.lit(1)).alias("lines"))
    fact = ords.monthly_fact_by_month(silver) if fact is None else fact
    for rows, table, gather in ((fact, "fact_orders_child", False), (products, "product_month_child", True)):
        if months is None:
            overwrite_table(rows, wh.path("gold", table), ["date"], gather)
        else:
            wh.overwrite_partitions(rows, "gold", table, ["date"], gather)
            for month in emptied:
                overwrite_table(rows.drop("date").limit(0), f"{wh.path('gold', table)}/date={month}")


def release_order_ids(wh: Warehouse, lookup: DataFrame, pattern: str) -> DataFrame:
    """Accept quarantined lines whose only fault is an order id that matches
    ``pattern``: they join the silver lines, and their months are recomputed. Forms
    released before stay accepted, and releasing again changes nothing.

    Returns the fact rows that gain a line: ``released_lines`` and the quantity before
    and after.
    """
    before = materialize(child_fact(wh))
    patterns = sorted({*released_patterns(wh), pattern})
    released = _take_forgiven(wh, lookup, patterns, repaired_products(wh))
    wh.overwrite(wh.spark.createDataFrame([(p,) for p in patterns], "pattern string"), "state", "released_order_ids")

    # Released lines and both versions of the fact meet in one sum per fact row, so each is moved once.
    row, after = ["date", "product_code", "customer_code"], child_fact(wh)
    gained = released.filter(F.col("order_id").rlike(pattern)).withColumnRenamed("order_month", "date")
    rows = gained.select(*row, F.lit(1).alias("_line")).unionByName(
        before.withColumnRenamed("sold_quantity", "before_quantity"), allowMissingColumns=True).unionByName(
        after.withColumnRenamed("sold_quantity", "after_quantity"), allowMissingColumns=True)
    dealt = ords.dealt_out(rows.withColumn("_share", ords.product_share()), rows, "date", "_share")
    return dealt.groupBy("_share", *row).agg(
        F.count("_line").alias("released_lines"), F.max("before_quantity").alias("before_quantity"),
        F.max("after_quantity").alias("after_quantity")).filter("released_lines > 0").drop("_share")


def take_repaired_products(wh: Warehouse, lookup: DataFrame, repairs: DataFrame) -> DataFrame:
    """Accept quarantined lines whose product was unknown only because its catalogue id
    was corrupt: they join the silver lines, and their months are recomputed. ``repairs``
    is as :func:`repaired_products` gives it; earlier repairs stay.

    Returns ``product_id`` with its ``released_lines`` and ``released_quantity``.
    """
    earlier = repaired_products(wh)
    every = repairs if earlier is None else materialize(earlier.unionByName(repairs).distinct())
    released = _take_forgiven(wh, lookup, released_patterns(wh), every)
    wh.write_version(every, "state", "repaired_products")
    return released.join(repairs.select("product_id"), "product_id", "left_semi").groupBy("product_id").agg(
        F.count(F.lit(1)).alias("released_lines"), F.sum("quantity").cast("bigint").alias("released_quantity"))


def withdraw_files(wh: Warehouse, files: DataFrame) -> DataFrame:
    """Take the lines of the named files (``file_name``) out of silver and quarantine
    and correct the months of the child fact that they touch, as if the files had never
    arrived. Bronze stays.

    Returns the fact rows that changed, with the quantity before and after.
    """
    names = materialize(files.select("file_name").distinct())
    months = _months(wh.read("silver", "orders", SILVER_TABLE_SCHEMA).join(names, "file_name", "left_semi"))
    touched = F.col("date").isin(months)
    before = materialize(child_fact(wh).filter(touched))
    if wh.exists("state", "withdrawn_files"):
        names = materialize(names.union(wh.read("state", "withdrawn_files", "file_name string")).distinct())
    wh.overwrite(names, "state", "withdrawn_files")
    refresh_months(wh, months)
    changes = row_changes(before, child_fact(wh).filter(touched), ["date", "product_code", "customer_code"], "sold_quantity")
    return changes.withColumnsRenamed({"before_sold_quantity": "before_quantity", "after_sold_quantity": "after_quantity"})


def child_fact(wh: Warehouse) -> DataFrame:
    return wh.read("gold", "fact_orders_child", FACT_SCHEMA).select(*ords.FACT_COLUMNS)


def run_backfill(wh: Warehouse, order_lines: DataFrame, lookup: DataFrame,
                 rules: OrderRules = OrderRules()) -> DataFrame:
    """Backfill the child's order history: bronze with lineage, silver, quarantine,
    the child monthly gold table, then the child fact over all silver lines.

    Returns the backfill's monthly rows. A rerun replaces all that an earlier run
    stored, so it gives the same tables as a first run on its input.
    """
    bronze = wh.overwrite(order_lines, "bronze", "order_lines")
    write_checked(wh, ords.check_orders(ords.deduplicated_lines(bronze), lookup, rules), BACKFILL_BATCH)
    silver, is_backfill = silver_lines(wh), F.col("batch_id") == BACKFILL_BATCH
    monthly = wh.overwrite(ords.monthly_fact_by_month(silver.filter(is_backfill)), "gold", "child_monthly_backfill")
    refresh_months(wh, fact=monthly if silver.filter(~is_backfill).isEmpty() else None)
    return monthly


PARENT_LOG_SCHEMA = StructType([
    StructField("file_name", StringType()), StructField("file_modified", TimestampType()),
    StructField("batch_id", IntegerType())])


class ParentFactLoader:
    """Load parent fact deliveries; each file name once.

    Usable as a ``foreachBatch`` handler: a batch's earliest delivery of each file
    name that no other batch loaded is cast and stored as the batch's rows by month
    (so a retry rewrites the same rows), then recorded in the load log. Streamed
    batches are numbered from 0 up, others from -1 down.
    """

    def __init__(self, wh: Warehouse):
        self.wh = wh

    def load(self, batch: DataFrame) -> None:
        """Load a batch that no stream numbers, as the one after the last recorded."""
        lowest = self.wh.read("state", "parent_fact_log", PARENT_LOG_SCHEMA).agg(F.min("batch_id")).first()[0]
        self(batch, min(lowest or 0, 0) - 1)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        log = self.wh.read("state", "parent_fact_log", PARENT_LOG_SCHEMA)
        loaded = log.filter(F.col("batch_id") != batch_id).select("file_name")
        first = materialize(first_deliveries(batch).join(loaded, "file_name", "left_anti"))
        rows = batch.join(first, ["file_name", "file_modified"], "left_semi")
        self.wh.overwrite_batch(cast_fact_rows(rows), "gold", "fact_orders_parent", batch_id, ["date"])
        self.wh.overwrite_batch(first, "state", "parent_fact_log", batch_id)


def parent_fact(wh: Warehouse) -> DataFrame:
    return wh.read("gold", "fact_orders_parent", StructType(FACT_SCHEMA.fields + [
        StructField("batch_id", IntegerType())])).select(*ords.FACT_COLUMNS)


def gold_fact(wh: Warehouse) -> DataFrame:
    """The gold fact: parent rows and child rows, kept apart by ``origin``."""
    return parent_fact(wh).withColumn("origin", F.lit("parent")).unionByName(
        child_fact(wh).withColumn("origin", F.lit("child")))
