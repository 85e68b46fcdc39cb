"""Order lines: validate and type the child's order lines (silver), quarantine the
rest with every reason, and roll them up to the monthly fact (gold)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from ledgerloom.functions.dates import ORDER_DATE_FORMATS, date_format_name, month_start, parse_date
from ledgerloom.functions.numbers import is_decimal_text, to_whole_number
from ledgerloom.functions.text import strip_weekday
from ledgerloom.operators.deliveries import first_deliveries
from ledgerloom.operators.modeling import rollup_monthly
from ledgerloom.operators.quality import dedupe_rows, failed_checks, mark_invalid
from ledgerloom.sources.warehouse import materialize
from ledgerloom.plans.products import id_is_valid
from ledgerloom.plans.rules import OrderRules
from ledgerloom.sources.landing import ORDER_FILE_COLUMNS

TEXT_FIELDS = list(ORDER_FILE_COLUMNS)

SILVER_COLUMNS = ["order_id", "order_date", "customer_code", "product_id", "product_code", "quantity", "file_name"]

SILVER_SCHEMA = StructType([
    StructField("order_id", StringType()),
    StructField("order_date", DateType()),
    StructField("customer_code", LongType()),
    StructField("product_id", StringType()),
    StructField("product_code", StringType()),
    StructField("quantity", LongType()),
    StructField("file_name", StringType()),
])

# What a check leaves to store of a line; the trimmed fields follow from the original ones.
CHECKED_COLUMNS = [*TEXT_FIELDS, "file_name", "_date", "product_code", "reasons"]

FACT_COLUMNS = ["date", "product_code", "customer_code", "sold_quantity"]

# Most tasks, and so files, that a write of order lines or of their fact gives one month.
MONTH_SHARES = 64

# Order lines that one task holds when it drops copies, sorts or sums, and the tasks that a step may
# have for it where the session asks for no more.
LINES_PER_TASK = 500_000
MOST_TASKS = 200


def dealt_out(lines: DataFrame, stored: DataFrame, *by: str) -> DataFrame:
    """``lines`` dealt out by the columns ``by``, to so many tasks that the memory of one does
    not grow with the table. ``stored`` is the stored table they come from, which is quick to count.

    Spark joins small tasks by their packed size, down to about one a core. Order lines pack to a
    tenth, so for many lines that leaves tasks too large to hold them in memory.
    """
    spark = lines.sparkSession
    tasks = stored.count() // LINES_PER_TASK
    if tasks <= spark.sparkContext.defaultParallelism:
        return lines.repartition(*by)
    return lines.repartition(min(tasks, max(MOST_TASKS, int(spark.conf.get("spark.sql.shuffle.partitions")))), *by)


def without_copies(lines: DataFrame, stored: DataFrame) -> DataFrame:
    """Lines with exact duplicate rows dropped; ``stored`` is as in :func:`dealt_out`.

    Copies are rare, so lines are dealt out as they are read: looking for copies before that
    would hold all lines that a task reads in memory, and drop hardly any.
    """
    return dedupe_rows(dealt_out(lines, stored, *lines.columns))


def first_delivery_lines(bronze: DataFrame) -> DataFrame:
    """Rows of each file name's earliest delivery.

    The per-file earliest time is one row per file. It is computed once and stored
    in the checkpoint folder, so Spark knows its true size: while it is small the
    order lines are filtered where they are read, without a shuffle.
    """
    first = materialize(first_deliveries(bronze))
    return bronze.join(first, ["file_name", "file_modified"], "left_semi").select(*bronze.columns)


def deduplicated_lines(bronze: DataFrame) -> DataFrame:
    """Earliest deliveries with exact duplicate rows (all columns) dropped."""
    return without_copies(first_delivery_lines(bronze), bronze)


def trimmed(df: DataFrame) -> DataFrame:
    """Lines with their text fields trimmed beside the original ones (``_t_<field>``)."""
    return df.select("*", *[F.trim(F.col(c)).alias(f"_t_{c}") for c in TEXT_FIELDS])


def order_date_text(c) -> F.Column:
    """The date text with padding and a leading weekday removed."""
    return strip_weekday(c)


def field_checks(rules: OrderRules = OrderRules()) -> dict[str, F.Column]:
    """Pattern rules on the trimmed fields (no catalogue lookup)."""
    oid, pid, cid, qty = (F.col(f"_t_{c}") for c in ("order_id", "product_id", "customer_id", "order_qty"))
    return {
        "order_id": id_is_valid(oid, rules.order_id_pattern),
        "product_id": id_is_valid(pid, rules.product_id_pattern),
        "customer_id": id_is_valid(cid, rules.customer_id_pattern),
        "order_qty": is_decimal_text(qty),
    }


def check_orders(lines: DataFrame, lookup: DataFrame, rules: OrderRules = OrderRules()) -> DataFrame:
    """Every deduplicated order line with its trimmed fields, parsed date, product
    code and ``reasons`` (the failed checks, in the order ``order_id``,
    ``product_id``, ``customer_id``, ``order_qty``, ``order_date``,
    ``product_unknown``; empty for a valid line).

    ``lookup`` holds the valid catalogue products (``product_id``, ``product_code``).
    """
    codes = lookup.select(F.col("product_id").alias("_pid"), "product_code")
    t = trimmed(lines).withColumn("_date", parse_date(order_date_text(F.col("order_placement_date")), ORDER_DATE_FORMATS))
    t = t.join(codes, F.col("_t_product_id") == F.col("_pid"), "left")
    fc = field_checks(rules)
    checks = [
        ("order_id", fc["order_id"]),
        ("product_id", fc["product_id"]),
        ("customer_id", fc["customer_id"]),
        ("order_qty", fc["order_qty"]),
        ("order_date", F.col("_date").isNotNull()),
        ("product_unknown", ~fc["product_id"] | F.col("product_code").isNotNull()),
    ]
    return t.withColumn("reasons", failed_checks(checks))


def split_checked(checked: DataFrame, keep: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """(silver lines, quarantine) from :func:`check_orders` output; every line lands
    on exactly one side. Quarantine rows keep the original five fields and
    ``file_name`` with their ``reasons``. Silver lines also carry the columns in
    ``keep``."""
    valid = checked.filter(F.size("reasons") == 0)
    silver = valid.select(
        F.col("_t_order_id").alias("order_id"),
        F.col("_date").alias("order_date"),
        F.col("_t_customer_id").try_cast("bigint").alias("customer_code"),
        F.col("_t_product_id").alias("product_id"),
        "product_code",
        to_whole_number(F.col("_t_order_qty")).alias("quantity"),
        "file_name", *keep,
    )
    quarantine = checked.filter(F.size("reasons") > 0).select(*TEXT_FIELDS, "file_name", "reasons")
    return silver, quarantine


def clean_orders(lines: DataFrame, lookup: DataFrame,
                 rules: OrderRules = OrderRules()) -> tuple[DataFrame, DataFrame]:
    """(silver lines, quarantine) from deduplicated order lines; see
    :func:`check_orders` and :func:`split_checked`."""
    return split_checked(check_orders(lines, lookup, rules))


def marked_lines(lines: DataFrame, rules: OrderRules = OrderRules(), sentinel: str = "INVALID") -> DataFrame:
    """Lines with each failing id or quantity (trimmed) replaced by ``sentinel``."""
    t = trimmed(lines)
    fc = field_checks(rules)
    marked = mark_invalid(t.select("*"), {f"_t_{k}": v for k, v in fc.items()}, sentinel)
    return marked.select(
        F.col("_t_order_id").alias("order_id"), "order_placement_date", F.col("_t_customer_id").alias("customer_id"),
        F.col("_t_product_id").alias("product_id"), F.col("_t_order_qty").alias("order_qty"), "file_name",
    )


def date_formats(lines: DataFrame) -> DataFrame:
    """Lines per order-date spelling (the first format that parses, ``null`` or ``unparsed``)."""
    fmt = date_format_name(order_date_text(F.col("order_placement_date")), ORDER_DATE_FORMATS)
    return lines.groupBy(fmt.alias("format")).agg(F.count(F.lit(1)).alias("lines"))


def orphan_products(lines: DataFrame, lookup: DataFrame, rules: OrderRules = OrderRules()) -> DataFrame:
    """Well-formed product ids with no catalogue product, with their lines and files."""
    pid = F.trim(F.col("product_id"))
    codes = lookup.select(F.col("product_id").alias("_pid"))
    t = lines.filter(id_is_valid(pid, rules.product_id_pattern)).withColumn("_id", pid)
    orphans = t.join(codes, F.col("_id") == F.col("_pid"), "left_anti")
    return orphans.groupBy(F.col("_id").alias("product_id")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("file_name").alias("files"))


def monthly_fact(silver: DataFrame) -> DataFrame:
    """Silver lines rolled up to (month, product, customer); late lines count in
    their own order month."""
    return rollup_monthly(silver, "order_date", ["product_code", "customer_code"], "quantity").select(*FACT_COLUMNS)


def product_share() -> F.Column:
    """The share of the products, of :data:`MONTH_SHARES`, that a line's product is in."""
    return F.pmod(F.hash("product_code"), F.lit(MONTH_SHARES))


def monthly_fact_by_month(silver: DataFrame) -> DataFrame:
    """:func:`monthly_fact` for a table stored by month: each month's rows lie in a few
    tasks. Lines are dealt out once, by month and share of the products, which serves both
    the sums and the files. Rows are sorted, so that they pack well."""
    lines = silver.select(month_start("order_date").alias("date"), product_share().alias("_share"), "product_code",
                          "customer_code", "quantity")
    return dealt_out(lines, silver, "date", "_share").groupBy("date", "_share", "product_code", "customer_code").agg(
        F.sum("quantity").cast("bigint").alias("sold_quantity")).select(*FACT_COLUMNS).sortWithinPartitions(
        "date", "product_code", "customer_code")


def increment_changes(before: DataFrame, added: DataFrame) -> DataFrame:
    """Monthly groups that the ``added`` silver lines insert or change, with the
    quantity before and after. One pass over all lines: both quantities are
    conditional sums of the same aggregate."""
    new = F.col("_added")
    lines = before.withColumn("_added", F.lit(False)).unionByName(added.withColumn("_added", F.lit(True)))
    groups = lines.groupBy(month_start("order_date").alias("date"), "product_code", "customer_code").agg(
        F.count_if(~new).alias("_lines_before"),
        F.sum(F.when(~new, F.col("quantity"))).cast("bigint").alias("before_quantity"),
        F.sum("quantity").cast("bigint").alias("after_quantity"))
    change = F.when(F.col("_lines_before") == 0, F.lit("insert")).when(
        ~F.col("before_quantity").eqNullSafe(F.col("after_quantity")), F.lit("update"))
    return groups.select("date", "product_code", "customer_code", change.alias("change_type"), "before_quantity",
                         "after_quantity").filter(F.col("change_type").isNotNull())


def with_order_month(silver: DataFrame) -> DataFrame:
    return silver.withColumn("order_month", month_start("order_date"))
