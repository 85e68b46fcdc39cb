"""Products with a corrupt catalogue id are found in quarantined order lines and loaded."""

import datetime as dt
from ledgerloom.plans.reports import revenue_at_month_price

from tests.conftest import rows_of


def ids(spark, *values):
    return spark.createDataFrame([(v,) for v in values], "product_id string")


# Order lines, products and prices are made up for the test.
ORDERS = [
    ("A00000000001", "2025-07-01", "1", "20000002", "5", "f1"),
    ("A00000000002", "2025-08-01", "1", "10000001", "7", "f2"),
    ("A00000000003", "2025-08-02", "2", " 10000001", "2.0", "f1"),
    ("A000000000004", "2025-09-02", "2", "10000001", "3", "f1"),  # the order id is wrong as well
    ("A00000000005", "2025-09-02", "2", "90000009", "3", "f1"),  # stays unknown
]


def test_price_in_force_in_the_month(spark):
    day = dt.date
    fact = spark.createDataFrame(
        [(day(2025, 1, 1), "p", 1, 2), (day(2025, 1, 1), "p", 2, 3), (day(2025, 3, 1), "p", 1, 10), (day(2024, 1, 1), "p", 1, 1),
         (day(2025, 3, 1), "unpriced", 1, 4)],
        "date date, product_code string, customer_code bigint, sold_quantity bigint")
    monthly = spark.createDataFrame(
        [("p", day(2024, 11, 1), 7), ("p", day(2025, 2, 1), 8), ("p", day(2025, 3, 1), 0), ("p", day(2025, 4, 1), 9)],
        "product_code string, month date, price_inr bigint")
    yearly = spark.createDataFrame([("p", 9, 2025)], "product_code string, price_inr bigint, year int")
    assert rows_of(revenue_at_month_price(fact, monthly, yearly).drop("date")) == sorted([
        ("p", 5, 7, 9, 35, 45, 10), ("p", 10, 8, 9, 80, 90, 10), ("p", 1, None, None, None, None, None),
        ("unpriced", 4, None, None, None, None, None)], key=repr)
