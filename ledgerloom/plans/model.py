"""The whole star schema as one lazily composed DataFrame plan over the source
tables, with no storage: every stage is a DataFrame that Spark optimises end to end.

This is the form the reports use. The stored pipelines (``run_*`` functions and
:mod:`ledgerloom.streaming`) compute the same tables through the warehouse layers;
the tests check that both agree.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators.modeling import build_calendar
from ledgerloom.plans import customers as cust
from ledgerloom.plans import orders as ords
from ledgerloom.plans import prices as prc
from ledgerloom.plans import products as prod
from ledgerloom.plans.parent_fact import load_parent_fact
from ledgerloom.plans.rules import CalendarRules, CustomerRules, OrderRules, ProductRules
from ledgerloom.plans.view import sales_view
from ledgerloom.sources import landing as land
from ledgerloom.sources.tables import read_source
from ledgerloom.sources.warehouse import materialize


class SourceTables:
    """The raw tables of one extract folder, read as ``<folder>/<name>.parquet``."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        df = read_source(self.spark, self.source_dir, name)
        # One DataFrame per table: later reads reuse it.
        setattr(self, name, df)
        return df


class StarModel:
    """Lazily built stages of the child cleaning, the parent load and the view.

    Each stage is built once per model and shared by the stages that use it, so a
    report is one plan in which Spark reuses identical subplans.
    """

    def __init__(self, spark: SparkSession, source_dir: str, product_rules: ProductRules = ProductRules(),
                 customer_rules: CustomerRules = CustomerRules(), order_rules: OrderRules = OrderRules(),
                 calendar_rules: CalendarRules = CalendarRules()):
        self.spark = spark
        self.t = SourceTables(spark, source_dir)
        self.product_rules = product_rules
        self.customer_rules = customer_rules
        self.order_rules = order_rules
        self.calendar_rules = calendar_rules

    # Products ----------------------------------------------------------------------
    @cached_property
    def _products(self) -> tuple[DataFrame, DataFrame]:
        silver, quarantine = prod.clean_products(self.t.child_products, self.t.category_divisions, self.product_rules)
        return silver, quarantine

    @property
    def products_silver(self) -> DataFrame:
        return self._products[0]

    @property
    def product_quarantine(self) -> DataFrame:
        return self._products[1]

    @cached_property
    def product_lookup(self) -> DataFrame:
        return prod.product_lookup(self.products_silver)

    @cached_property
    def child_products(self) -> DataFrame:
        return prod.child_dimension(self.products_silver)

    @cached_property
    def dim_products(self) -> DataFrame:
        return prod.build_dim_products(self.child_products, self.t.parent_products)

    # Prices ------------------------------------------------------------------------
    @cached_property
    def _prices(self) -> tuple[DataFrame, DataFrame]:
        kept, quarantine = prc.clean_prices(self.t.child_prices, self.product_lookup)
        return kept, quarantine

    @property
    def prices_kept(self) -> DataFrame:
        return self._prices[0]

    @property
    def price_quarantine(self) -> DataFrame:
        return self._prices[1]

    @cached_property
    def child_prices(self) -> DataFrame:
        return prc.yearly_prices(self.prices_kept)

    @cached_property
    def dim_prices(self) -> DataFrame:
        return prc.build_dim_prices(self.child_prices, self.t.parent_prices)

    # Customers ---------------------------------------------------------------------
    @cached_property
    def customers_base(self) -> DataFrame:
        return cust.base_customers(self.t.child_customers, self.t.city_spellings, self.customer_rules)

    @cached_property
    def customers_filled(self) -> DataFrame:
        return cust.filled_customers(self.t.child_customers, self.t.city_spellings, self.t.city_overrides,
                                     self.customer_rules)

    @cached_property
    def customers_clean(self) -> DataFrame:
        return cust.clean_customers(self.t.child_customers, self.t.city_spellings, self.t.city_overrides,
                                    self.customer_rules)

    @cached_property
    def child_customers(self) -> DataFrame:
        return cust.child_dimension(self.customers_clean, self.customer_rules)

    @cached_property
    def dim_customers(self) -> DataFrame:
        return cust.build_dim_customers(self.child_customers, self.t.parent_customers)

    # Calendar ----------------------------------------------------------------------
    @cached_property
    def dim_date(self) -> DataFrame:
        return build_calendar(self.spark, self.calendar_rules.start, self.calendar_rules.end)

    # Backfill orders ---------------------------------------------------------------
    @cached_property
    def order_lines_first(self) -> DataFrame:
        return ords.first_delivery_lines(self.t.order_lines)

    @cached_property
    def order_lines_deduped(self) -> DataFrame:
        return ords.without_copies(self.order_lines_first, self.t.order_lines)

    @cached_property
    def order_lines_checked(self) -> DataFrame:
        return ords.check_orders(self.order_lines_deduped, self.product_lookup, self.order_rules)

    @cached_property
    def _orders(self) -> tuple[DataFrame, DataFrame]:
        return ords.split_checked(self.order_lines_checked)

    @property
    def silver_orders(self) -> DataFrame:
        return self._orders[0]

    @property
    def order_quarantine(self) -> DataFrame:
        return self._orders[1]

    @cached_property
    def backfill_fact(self) -> DataFrame:
        return ords.monthly_fact(self.silver_orders)

    # Landing increments ------------------------------------------------------------
    @cached_property
    def landing_log(self) -> DataFrame:
        """Status of each landed delivery. It is stored once, so Spark knows that it is small
        and picks the loaded lines where they are read; a join that gathers them by delivery
        would put all lines of a file, however long, into one task."""
        return materialize(land.delivery_log(self.t.landing_text))

    @cached_property
    def _landing(self) -> tuple[DataFrame, DataFrame]:
        taken = land.taken_lines(self.t.landing_text, self.landing_log)
        return land.parse_lines(taken)

    @property
    def landing_rows(self) -> DataFrame:
        return self._landing[0]

    @property
    def landing_malformed(self) -> DataFrame:
        return self._landing[1]

    @cached_property
    def landing_accounting(self) -> DataFrame:
        return land.file_accounting(self.landing_log, self.landing_rows, self.landing_malformed)

    @cached_property
    def increment_lines(self) -> DataFrame:
        """Ingested increment rows with exact copies inside a delivery dropped."""
        return ords.without_copies(self.landing_rows.drop("line_no"), self.t.landing_text)

    @cached_property
    def _increments(self) -> tuple[DataFrame, DataFrame]:
        return ords.clean_orders(self.increment_lines, self.product_lookup, self.order_rules)

    @property
    def increment_silver(self) -> DataFrame:
        return self._increments[0]

    @property
    def increment_quarantine(self) -> DataFrame:
        return self._increments[1]

    @cached_property
    def all_silver(self) -> DataFrame:
        """Silver lines of the backfill and of every accepted increment."""
        return self.silver_orders.unionByName(self.increment_silver)

    @cached_property
    def child_fact(self) -> DataFrame:
        return ords.monthly_fact(self.all_silver)

    # Parent fact and gold ----------------------------------------------------------
    @cached_property
    def parent_fact(self) -> DataFrame:
        return load_parent_fact(self.t.parent_fact)

    @cached_property
    def gold_fact(self) -> DataFrame:
        return self.parent_fact.withColumn("origin", F.lit("parent")).unionByName(
            self.child_fact.withColumn("origin", F.lit("child")))

    @cached_property
    def sales_view(self) -> DataFrame:
        return self.sales_with("calendar", "customers", "products", "prices")

    def sales_with(self, *dimensions: str) -> DataFrame:
        """The sales view with the columns of the named ``dimensions`` only
        (``calendar``, ``customers``, ``products``, ``prices``). Spark keeps a left join
        whose columns nobody reads, so a report names just the dimensions it uses."""
        tables = {"calendar": "dim_date", "customers": "dim_customers", "products": "dim_products",
                  "prices": "dim_prices"}
        return sales_view(self.gold_fact.drop("origin"), **{d: getattr(self, tables[d]) for d in dimensions})
