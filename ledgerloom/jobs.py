"""Ready-to-run jobs over a folder of source tables.

Each job is a function of ``(spark, source_dir)`` returning a DataFrame. Reports and
audits compose :class:`ledgerloom.plans.model.StarModel` (one optimised plan, no
storage); the layer pipelines (dimensions, backfill, increments, parent load,
streams) write bronze, silver, quarantine and gold tables to a fresh
:class:`ledgerloom.sources.warehouse.Warehouse` under the session's checkpoint
folder and return what they stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators.deliveries import deliveries
from ledgerloom.operators.merge import upsert_actions
from ledgerloom.operators.quality import describe_columns, row_counts, sorted_preview
from ledgerloom.plans import customers as cust
from ledgerloom.plans import feed
from ledgerloom.plans import order_reports as orep
from ledgerloom.plans import orders as ords
from ledgerloom.plans import pipeline as pipe
from ledgerloom.plans import prices as prc
from ledgerloom.plans import products as prod
from ledgerloom.plans import reports as rep
from ledgerloom.plans.model import SourceTables, StarModel
from ledgerloom.plans import repairs
from ledgerloom.plans.view import total_groups
from ledgerloom.plans.standing import load_increments, load_whole, open_warehouse
from ledgerloom.sources.tables import publish_view
from ledgerloom.sources.warehouse import Warehouse, materialize
from ledgerloom.streaming import landing_stream as lstream
from ledgerloom.streaming import parent_stream as pstream


def _model(spark: SparkSession, source_dir: str) -> StarModel:
    return StarModel(spark, source_dir)


# Dimensions (pure forms used by the change reports) ----------------------------------

def customer_upsert_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """What the customer upsert does to each parent dimension row."""
    m = _model(spark, source_dir)
    cols = ["customer", "market", "platform", "channel"]
    a = upsert_actions(m.t.parent_customers, m.child_customers, ["customer_code"], cols)
    return a.select("customer_code", "action", "old_customer", "new_customer")


def product_upsert_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """What the product upsert does to each parent product row."""
    m = _model(spark, source_dir)
    a = upsert_actions(m.t.parent_products, m.child_products, ["product_code"], ["division", "category", "product", "variant"])
    return a.select("product_code", "action")


def price_upsert_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """What the yearly price upsert does to each product and year."""
    m = _model(spark, source_dir)
    a = upsert_actions(m.t.parent_prices, m.child_prices, ["product_code", "year"], ["price_inr"])
    return a.select("product_code", "year", "action", F.col("old_price_inr").alias("old_price"),
                    F.col("new_price_inr").alias("new_price"))


def customer_city_review(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned customers whose city is still unknown, for business review."""
    return cust.city_review(_model(spark, source_dir).customers_clean)


def customers_sorted_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first twenty cleaned customers by name, code and city."""
    c = _model(spark, source_dir).customers_clean.select(
        F.col("customer_id").try_cast("bigint").alias("customer_code"), "customer_name", "city")
    top = sorted_preview(c, ["customer_name", "customer_code", "city"], 20)
    return top.select(F.col("position").cast("int"), "customer_code", "customer_name", "city")


def customer_key_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer ids whose cleaned rows disagree (name or city after fixes and
    overrides), every version listed, so they can be fixed before the customer
    dimension build stops on them."""
    c = _model(spark, source_dir).customers_filled
    conflicts = cust.key_conflicts(c, ["customer_id"])
    return conflicts.select(F.col("customer_id").try_cast("bigint").alias("customer_code"), "customer_name", "city",
                            "versions")


def product_key_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product ids whose cleaned catalogue rows disagree, every version listed, so
    they can be fixed before the product dimension build stops on them."""
    s = _model(spark, source_dir).products_silver
    conflicts = cust.key_conflicts(s.select("product_id", "product_code", *prod.DIM_COLUMNS[1:]), ["product_id"])
    return conflicts.select("product_id", "product_code", "division", "category", "product", "variant", "versions")


def city_spellings_seen(spark: SparkSession, source_dir: str) -> DataFrame:
    """City spellings in the extract, their customers and mapped city."""
    t = SourceTables(spark, source_dir)
    return cust.spellings_seen(t.child_customers, t.city_spellings)


def customer_names_multi_city(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store names found in exactly two distinct cities."""
    return cust.names_in_cities(_model(spark, source_dir).customers_base, 2)


def names_with_city_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Two-city store names that also have a customer with no city."""
    return cust.names_with_gaps(_model(spark, source_dir).customers_base, 2)


def product_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalogue rows with a malformed product id, with original values, as stored."""
    wh, m = _stored(spark, source_dir)
    return wh.overwrite(m.product_quarantine, "quarantine", "products")


def price_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rejected price rows with every reason, as stored."""
    wh, m = _stored(spark, source_dir)
    return wh.overwrite(m.price_quarantine, "quarantine", "prices")


def latest_price_reference_mode(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly price pick over the single latest month of each year."""
    return prc.latest_month_rows(_model(spark, source_dir).prices_kept)


def price_key_dedupe(spark: SparkSession, source_dir: str) -> DataFrame:
    """One price per product and month: the largest."""
    return prc.price_per_month(_model(spark, source_dir).prices_kept)


def price_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min and max of the cleaned monthly prices."""
    return describe_columns(_model(spark, source_dir).prices_kept, "price_inr")


def price_year_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Year-over-year change of each merged yearly price."""
    return rep.price_year_changes(_model(spark, source_dir).dim_prices)


# Order lines -------------------------------------------------------------------------

def order_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rejected backfill order lines with all their reasons, as the load stored them."""
    wh, m = _stored(spark, source_dir)
    pipe.write_checked(wh, m.order_lines_checked, pipe.BACKFILL_BATCH)
    return pipe.order_rejects(wh).drop("batch_id")


def marked_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines with each failing field replaced by a sentinel."""
    return ords.marked_lines(_model(spark, source_dir).order_lines_deduped)


def orphan_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Well-formed product ids with no catalogue product."""
    m = _model(spark, source_dir)
    return ords.orphan_products(m.order_lines_deduped, m.product_lookup)


def date_format_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines per order-date spelling."""
    return ords.date_formats(_model(spark, source_dir).order_lines_deduped)


def dedupe_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines with exact duplicate rows (lineage included) removed."""
    lines = SourceTables(spark, source_dir).order_lines
    return ords.without_copies(lines, lines)


def cross_file_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines repeated across different files."""
    lines = _model(spark, source_dir).order_lines_first
    return (
        lines.groupBy(*ords.TEXT_FIELDS)
        .agg(F.count_distinct("file_name").alias("files"), F.count(F.lit(1)).alias("rows"))
        .filter(F.col("files") > 1)
    )


def file_lineage_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and recorded size per order file delivery."""
    return SourceTables(spark, source_dir).order_lines.groupBy("file_name", "file_modified").agg(
        F.count(F.lit(1)).alias("rows"), F.max("file_size").alias("file_size"))


def redelivered_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Files delivered more than once in any landing feed."""
    t = SourceTables(spark, source_dir)
    out = None
    for name in ("order_lines", "landing_text", "parent_fact"):
        d = deliveries(getattr(t, name)).groupBy("file_name").agg(
            F.count(F.lit(1)).alias("deliveries"), F.min("file_modified").alias("first_modified"),
            F.max("file_modified").alias("last_modified"))
        d = d.filter(F.col("deliveries") > 1).select(F.lit(name).alias("source"), "*")
        out = d if out is None else out.unionByName(d)
    return out


def load_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order file: deliveries, raw, duplicate, rejected and valid rows."""
    m = _model(spark, source_dir)
    files = deliveries(m.t.order_lines).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("deliveries"), F.min_by("rows", "file_modified").alias("raw_rows"))
    checked = m.order_lines_checked.groupBy("file_name").agg(
        F.count_if(F.size("reasons") > 0).alias("rejected_rows"), F.count_if(F.size("reasons") == 0).alias("valid_rows"))
    duplicates = F.col("raw_rows") - F.col("rejected_rows") - F.col("valid_rows")
    return files.join(checked, "file_name").select(
        "file_name", "deliveries", "raw_rows", duplicates.alias("duplicate_rows"), "rejected_rows", "valid_rows")


def stage_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row and distinct-row counts at each stage of the order backfill. The distinct raw
    lines are stored once with their number of copies, and the checked lines once; every
    stage is counted from these."""
    m = _model(spark, source_dir)
    lines = m.t.order_lines
    distinct = materialize(ords.dealt_out(lines, lines, *lines.columns).groupBy(*lines.columns).agg(F.count(F.lit(1)).alias("copies")))
    deduplicated = ords.first_delivery_lines(distinct)
    checked = ords.check_orders(deduplicated.drop("copies"), m.product_lookup, m.order_rules)
    checked = ords.trimmed(materialize(checked.select(*ords.CHECKED_COLUMNS)))
    silver, rejects = ords.split_checked(checked)
    one, rows = F.count(F.lit(1)), F.coalesce(F.sum("copies"), F.lit(0))
    stages = [("bronze", distinct.agg(rows.alias("rows"), one.alias("distinct_rows"))),
              ("first_delivery", deduplicated.agg(rows.alias("rows"), one.alias("distinct_rows"))),
              ("deduplicated", deduplicated.agg(one.alias("rows"), one.alias("distinct_rows"))),
              # A product id has one code, so the code tells no lines apart.
              ("valid", row_counts(silver.drop("product_code"))), ("rejected", row_counts(rejects)),
              # One row per month, product and customer.
              ("gold", ords.monthly_fact_by_month(silver).agg(one.alias("rows"), one.alias("distinct_rows")))]
    out = None
    for name, counts in stages:
        c = counts.select(F.lit(name).alias("stage"), "rows", "distinct_rows")
        out = c if out is None else out.unionByName(c)
    return out


# Increments (pure forms) -------------------------------------------------------------

def hot_customer_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines, quantity and line share per customer over all silver lines."""
    per = _model(spark, source_dir).all_silver.groupBy("customer_code").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").cast("bigint").alias("quantity"))
    return per.withColumn("line_share", (F.col("lines") / per.agg(F.sum("lines")).scalar()).cast("double"))


def late_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines that arrive in a later month's file than their order month."""
    s = _model(spark, source_dir).all_silver
    fm = F.try_to_date(F.regexp_extract("file_name", r"^orders_([0-9]{4}_[0-9]{2})_[0-9]{2}", 1), "yyyy_MM")
    t = s.select(fm.alias("file_month"), F.trunc("order_date", "month").alias("order_month"), "quantity")
    return t.filter(F.col("order_month") < F.col("file_month")).groupBy("file_month", "order_month").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").cast("bigint").alias("quantity"))


def order_basket_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, lines and average basket per order month."""
    s = _model(spark, source_dir).all_silver
    g = s.groupBy(F.trunc("order_date", "month").alias("month")).agg(
        F.count_distinct("order_id").alias("orders"), F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("_qty"))
    return g.select("month", "orders", "lines", (F.col("lines") / F.col("orders")).cast("double").alias("avg_lines"),
                    (F.col("_qty") / F.col("orders")).cast("double").alias("avg_quantity"))


def order_row_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly groups the increments inserted or updated."""
    m = _model(spark, source_dir)
    return ords.increment_changes(m.silver_orders, m.increment_silver)


def inconsistent_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders whose lines disagree on customer or order date."""
    return orep.inconsistent_orders(_model(spark, source_dir).all_silver)


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product pairs that share orders, with their lift."""
    return orep.products_bought_together(_model(spark, source_dir).all_silver)


# Gold fact and view reports ----------------------------------------------------------

def sales_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """The wide reporting view, also published as the SQL view ``sales_view``."""
    return publish_view(_model(spark, source_dir).sales_view, "sales_view")


def _view_report(fn, *dimensions: str):
    """A job that runs a report over the sales view with just the dimensions it reads."""
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return fn(_model(spark, source_dir).sales_with(*dimensions))
    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


quarterly_sales = _view_report(rep.quarterly_sales, "calendar", "prices")
category_performance = _view_report(rep.category_performance, "products", "prices")
customer_orders = _view_report(rep.customer_orders, "customers", "prices")
division_revenue = _view_report(rep.division_revenue, "products", "prices")
channel_revenue_rollup = _view_report(rep.channel_revenue_rollup, "customers", "prices")
monthly_revenue_trend = _view_report(rep.monthly_revenue_trend, "prices")
top_products_per_division = _view_report(rep.top_products_per_division, "products", "prices")
customer_revenue_rank = _view_report(rep.customer_revenue_rank, "customers", "prices")
customer_revenue_rank_dense = _view_report(rep.customer_revenue_rank_dense, "customers", "prices")
product_revenue_share = _view_report(rep.product_revenue_share, "products", "prices")
quarterly_division_pivot = _view_report(rep.quarterly_division_pivot, "calendar", "products", "prices")
running_customer_revenue = _view_report(rep.running_customer_revenue, "prices")
unpriced_facts = _view_report(rep.unpriced_facts, "prices")


def revenue_change_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Volume and price part of each product's revenue change from 2024 to 2025."""
    m = _model(spark, source_dir)
    return rep.revenue_change_drivers(m.gold_fact, m.dim_prices, m.dim_products)


def revenue_at_month_price(spark: SparkSession, source_dir: str) -> DataFrame:
    """The child's sales at the price in force in the order month and at the yearly price."""
    m = _model(spark, source_dir)
    return rep.revenue_at_month_price(m.child_fact, prc.price_per_month(m.prices_kept), m.dim_prices)


def customer_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer retention by first month."""
    return rep.customer_cohorts(_model(spark, source_dir).gold_fact)


def product_month_quantity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly quantity and customers per product."""
    return rep.product_month_quantity(_model(spark, source_dir).gold_fact)


def revenue_by_origin(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly quantity and revenue of parent and child sales."""
    m = _model(spark, source_dir)
    return rep.revenue_by_origin(m.gold_fact, m.dim_prices)


def unknown_customer_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows whose customer is missing from the dimension."""
    m = _model(spark, source_dir)
    return rep.unknown_customer_facts(m.gold_fact, m.dim_customers)


def customers_without_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dimension customers with no sales."""
    m = _model(spark, source_dir)
    return rep.customers_without_orders(m.dim_customers, m.gold_fact)


def entry_division_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue by division from the raw child extracts only, in one job, no storage."""
    m = _model(spark, source_dir)
    fact = m.backfill_fact
    div = m.child_products.select("product_code", "division")
    price = m.child_prices.select(F.col("product_code").alias("_pc"), F.col("year").alias("_y"), "price_inr")
    j = fact.join(div, "product_code", "left").join(
        price, (F.col("product_code") == F.col("_pc")) & (F.year("date") == F.col("_y")), "left")
    return j.groupBy("division").agg(
        F.sum("sold_quantity").cast("bigint").alias("sold_quantity"),
        F.sum(F.col("sold_quantity") * F.col("price_inr")).cast("bigint").alias("total_amount_inr"))


# Stored pipelines --------------------------------------------------------------------

def _table_glob(source_dir: str, name: str) -> str:
    """A glob matching exactly ``<name>.parquet``: a file stream watches a folder or a
    glob, and each source table here is one Parquet file."""
    return f"{source_dir.rstrip('/')}/{name}.parque[t]"


def _stored(spark: SparkSession, source_dir: str) -> tuple[Warehouse, StarModel]:
    return Warehouse.fresh(spark), _model(spark, source_dir)


def _stored_lookup(wh: Warehouse, m: StarModel) -> DataFrame:
    """Store the valid catalogue products (trimmed ``product_id`` and its
    ``product_code``) that the order and price loads resolve against.

    Validity depends on the id alone, so the loads need neither the product
    dimension nor its key check.
    """
    silver, _ = prod.clean_products(m.t.child_products, m.t.category_divisions, m.product_rules)
    return wh.overwrite(prod.product_lookup(silver), "silver", "product_lookup")


def build_dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean and key the catalogue, store bronze/silver/quarantine/gold, upsert into
    the parent product dimension; returns the merged dimension."""
    wh, m = _stored(spark, source_dir)
    return prod.run_products(wh, m.t.child_products, m.t.category_divisions, m.t.parent_products)["dim"]


def build_dim_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean monthly prices, keep the latest month per product and year, upsert the
    yearly prices; returns the merged price dimension."""
    wh, m = _stored(spark, source_dir)
    lookup = _stored_lookup(wh, m)
    return prc.run_prices(wh, m.t.child_prices, lookup, m.t.parent_prices)["dim"]


def build_dim_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean customers, fix and fill cities, upsert into the parent dimension;
    returns the merged customer dimension."""
    wh, m = _stored(spark, source_dir)
    return cust.run_customers(wh, m.t.child_customers, m.t.city_spellings, m.t.city_overrides,
                              m.t.parent_customers)["dim"]


def load_parent_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the parent's fact files (each file name once) into the parent fact table."""
    wh, m = _stored(spark, source_dir)
    pipe.ParentFactLoader(wh).load(m.t.parent_fact)
    return pipe.parent_fact(wh)


def stream_parent_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """The parent fact load as a file stream; same rows as the batch load."""
    wh = Warehouse.fresh(spark)
    pstream.stream_parent_fact(spark, _table_glob(source_dir, "parent_fact"), wh)
    return pipe.parent_fact(wh)


def silver_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Backfill silver: validated, typed order lines stored partitioned by month."""
    wh, m = _stored(spark, source_dir)
    lookup = _stored_lookup(wh, m)
    pipe.run_backfill(wh, m.t.order_lines, lookup)
    return pipe.silver_lines(wh).filter(F.col("batch_id") == pipe.BACKFILL_BATCH).select(*ords.SILVER_COLUMNS)


def backfill_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Backfill the child's monthly fact rows and merge them into the gold fact."""
    wh, m = _stored(spark, source_dir)
    lookup = _stored_lookup(wh, m)
    return pipe.run_backfill(wh, m.t.order_lines, lookup)


def _run_increments(spark: SparkSession, source_dir: str, backfill: bool = True, keep_feed: bool = False) -> Warehouse:
    wh, m = _stored(spark, source_dir)
    lookup = _stored_lookup(wh, m)
    if backfill:
        pipe.run_backfill(wh, m.t.order_lines, lookup)
        if keep_feed:
            feed.record_load(wh, "backfill")
    lstream.ingest_landing(spark, _table_glob(source_dir, "landing_text"), wh, lookup, keep_feed=keep_feed)
    return wh


def increment_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Backfill, then apply the landed order files; returns the child fact afterwards."""
    return pipe.child_fact(_run_increments(spark, source_dir))


# Order ids of 13 characters, which the business accepts on request.
LONG_ORDER_IDS = r"^\S{13}\z"


def _release_long_ids(wh: Warehouse) -> DataFrame:
    lookup = wh.read("silver", "product_lookup", "product_id string, product_code string")
    return pipe.release_order_ids(wh, lookup, LONG_ORDER_IDS)


def _withdraw_disputed(wh: Warehouse, t: SourceTables) -> DataFrame:
    disputed = [deliveries(lines).groupBy("file_name").count().filter("count > 1").select("file_name")
                for lines in (t.order_lines, t.landing_text)]
    return pipe.withdraw_files(wh, disputed[0].unionByName(disputed[1]))


def release_quarantined_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Release order lines quarantined only for a 13-character order id; the fact rows
    that gain lines."""
    return _release_long_ids(_run_increments(spark, source_dir))


def withdraw_order_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Withdraw every order file that was delivered more than once; the fact rows that
    change."""
    return _withdraw_disputed(_run_increments(spark, source_dir), SourceTables(spark, source_dir))


def repair_product_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the true id of products whose catalogue id has one corrupt character, and load
    the products, their prices and their quarantined order lines."""
    wh, t = _run_increments(spark, source_dir), SourceTables(spark, source_dir)
    open_warehouse(wh, t)
    lookup = wh.read("silver", "product_lookup", "product_id string, product_code string")
    return repairs.repair_product_ids(wh, t.child_products, t.child_prices, t.category_divisions, lookup)


def fact_month_refresh_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Months that each landed delivery recomputed, and the fact rows it rewrote, from the
    log stored with the fact."""
    return lstream.refresh_log(_run_increments(spark, source_dir, keep_feed=True))


def fact_change_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every change to the child fact: backfill, landed deliveries, released order ids and
    withdrawn files, each as its own version."""
    wh = _run_increments(spark, source_dir, keep_feed=True)
    _release_long_ids(wh)
    feed.record_load(wh, "release")
    _withdraw_disputed(wh, SourceTables(spark, source_dir))
    feed.record_load(wh, "withdrawal")
    return feed.changes(wh)


def dashboard_totals_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored totals per quarter and division, brought up to date with what each landed
    delivery changed; one row per delivery and changed total."""
    wh, m = _run_increments(spark, source_dir, keep_feed=True), _model(spark, source_dir)
    pipe.ParentFactLoader(wh).load(m.t.parent_fact)
    groups = total_groups(pipe.gold_fact(wh), m.dim_date, m.dim_products, m.dim_prices)
    totals = feed.refresh_totals(wh, "dashboard_totals", materialize(groups), pipe.parent_fact(wh))
    return totals.join(feed.loads(wh).filter("load = 'delivery'"), "version").select(
        "file_name", "file_modified", "year_quarter", "division", "old_quantity", F.col("old_amount").alias("old_amount_inr"),
        F.col("quantity").alias("sold_quantity"), F.col("amount").alias("total_amount_inr"))


def warehouse_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load a standing warehouse in full, then its increments, then both again; the rows
    of each gold table after each run and how many of them the run changed."""
    wh, t = Warehouse.fresh(spark), SourceTables(spark, source_dir)
    open_warehouse(wh, t)
    landing = _table_glob(source_dir, "landing_text")
    first = load_whole(wh, t)
    second = load_increments(wh, landing)
    again = [a.plus(b) for a, b in zip(load_whole(wh, t), load_increments(wh, landing))]
    rows = [(n, c.table, c.rows, c.changed) for n, run in enumerate((first, second, again), 1) for c in run]
    return spark.createDataFrame(rows, "run int, table_name string, rows bigint, changed_rows bigint")


def gold_fact_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parent fact load, child backfill and increments; the whole gold fact with origin."""
    wh = _run_increments(spark, source_dir)
    pipe.ParentFactLoader(wh).load(SourceTables(spark, source_dir).parent_fact)
    return pipe.gold_fact(wh)


def ingest_landing_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed order files ingested once each into bronze, with file lineage."""
    wh = _run_increments(spark, source_dir, backfill=False)
    return lstream.landing_bronze(wh).select(*ords.TEXT_FIELDS, "file_name", "file_modified")


def malformed_landing_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed lines that do not split into the declared five fields."""
    wh = _run_increments(spark, source_dir, backfill=False)
    return lstream.malformed_lines(wh).select("file_name", "line_no", "line", "field_count")


def landing_file_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every landed delivery: loaded, skipped as a repeat or refused, with line counts."""
    wh = _run_increments(spark, source_dir, backfill=False)
    return lstream.landing_log(wh)


def stream_monthly_quantity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly quantity and lines per product from the landed files, maintained per
    micro-batch for the months each batch touches."""
    wh = _run_increments(spark, source_dir, backfill=False)
    return wh.read("gold", "product_month_child", pipe.PRODUCT_MONTH_SCHEMA).select(
        "date", "product_code", "sold_quantity", "lines")


def stream_order_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rejected landed lines per file and reason (a line counts under each reason)."""
    wh = _run_increments(spark, source_dir, backfill=False)
    r = pipe.order_rejects(wh)
    return r.select("file_name", F.explode("reasons").alias("reason")).groupBy("file_name", "reason").agg(
        F.count(F.lit(1)).alias("lines"))


# Approximate summaries ---------------------------------------------------------------

def approx_monthly_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct buying customers per month (HyperLogLog++, 1% target
    relative error), a fixed-size sketch per month however many rows it has."""
    fact = _model(spark, source_dir).gold_fact
    return fact.groupBy("date").agg(F.approx_count_distinct("customer_code", rsd=0.01).cast("double").alias("approx_customers"))


def approx_quantity_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per product: exact line count and approximate median and 95th percentile of
    the line quantity (rank error at most 1/10000 of the lines)."""
    s = _model(spark, source_dir).silver_orders
    q = F.percentile_approx("quantity", [0.5, 0.95], 10000)
    return s.groupBy("product_code").agg(F.count(F.lit(1)).alias("lines"), q.alias("_q")).select(
        "product_code", "lines", F.col("_q")[0].cast("bigint").alias("p50"), F.col("_q")[1].cast("bigint").alias("p95"))


def approx_heavy_customers(spark: SparkSession, source_dir: str, threshold: float = 0.01) -> DataFrame:
    """Customers holding at least ``threshold`` of the silver lines, with their share.

    Lines are counted per customer before the shuffle, so the shares are exact and the
    hot account never gathers its rows in one task.
    """
    per = _model(spark, source_dir).silver_orders.groupBy("customer_code").agg(F.count(F.lit(1)).alias("lines"))
    share = (F.col("lines") / per.agg(F.sum("lines")).scalar()).cast("double")
    return per.select("customer_code", share.alias("approx_share")).filter(F.col("approx_share") >= threshold)
