"""Sales and stock summaries on hand-made rows with known answers.

The rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from tallyhouse.operators import inventory as inventory_ops
from tallyhouse.operators import sales as ops
from tallyhouse.operators.latest import latest_per_key
from tallyhouse.schemas import INVENTORY_COUNTS, VEHICLE_SALES

EARLY, LATE = dt.datetime(2024, 1, 9), dt.datetime(2024, 3, 9)

ROWS = [
    (1, 7, "Tools", 2, D("60.00"), "2024-01-01", "Hammer", EARLY),
    (2, 8, "Tools", 1, D("30.00"), "2024-01-31T00:00:00.000+01:00", "Saw", EARLY),
    (3, 9, "Garden", -2, D("10.00"), "2024-01-05", "Rake", EARLY),
    (4, 9, "Garden", -1, D("4.00"), "2024-01-06", "Rake", EARLY),
    (5, None, "Garden", 5, None, "2024-02-01", "Rake", EARLY),
    (6, 7, "Tools", 3, D("99.00"), "not-a-date", "Saw", EARLY),
]


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_largest_customers_share_of_each_month(spark):
    got = ops.top_customer_share_by_month(spark.createDataFrame(ROWS, VEHICLE_SALES), n=2)
    assert _rows(got) == [(2024, 1, D("104.00"), D("90.00"), 90 / 104),
                          (2024, 2, None, None, None)]


def test_category_shares_of_each_month(spark):
    got = ops.category_mix_by_month(spark.createDataFrame(ROWS, VEHICLE_SALES))
    assert _rows(got) == [(2024, 1, "Garden", D("14.00"), 14 / 104),
                          (2024, 1, "Tools", D("90.00"), 90 / 104),
                          (2024, 2, "Garden", None, None)]


def test_returned_units_are_positive(spark):
    got = ops.returns_by_product_month(spark.createDataFrame(ROWS, VEHICLE_SALES))
    assert _rows(got) == [("Rake", 2024, 1, 2, 3, D("14.00"))]


def test_corrections_replace_earlier_sales_in_monthly_totals(spark):
    corrected = (1, 7, "Tools", 2, D("50.00"), "2024-02-01", "Hammer", LATE)
    sales = spark.createDataFrame([*ROWS, ROWS[1], corrected], VEHICLE_SALES)
    assert _rows(ops.monthly_sales_by_year(latest_per_key(sales))) == [
        (2024, 1, D("44.00"), 3), (2024, 2, D("50.00"), 2), (None, None, D("99.00"), 1)]


def test_low_stock_that_still_sells(spark):
    stock = [("Tools", "Hammer", 3, "LOW"), ("Tools", "Hammer", 4, "LOW"),
             ("Tools", "Saw", 12, "MEDIUM"), ("Garden", "Rake", 1, "LOW")]
    sales = spark.createDataFrame(ROWS, VEHICLE_SALES)
    stock = spark.createDataFrame(stock, INVENTORY_COUNTS)
    until = dt.date(2024, 1, 30)
    assert _rows(inventory_ops.restock_candidates(stock, sales, until, days=30)) == [
        ("Hammer", 7, 2)]
    assert _rows(inventory_ops.restock_candidates(stock, sales, until, days=29)) == []
