"""Hand-made rows at the edges of the report semantics.

The rows are made up for the tests: merged years, offset dates on the 1st,
NULLs, an unreadable date, all four band limits, exact cents, a leap day, a
refund and a repeated row.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from tallyhouse.functions.dates import local_day, sale_day, utc_date
from tallyhouse.operators import expenses as expense_ops
from tallyhouse.operators import inventory as inventory_ops
from tallyhouse.operators import sales as sales_ops
from tallyhouse.schemas import EXPENSE_RECORDS, INVENTORY_COUNTS, VEHICLE_SALES

ARRIVED = dt.datetime(2023, 1, 1, 12, 0, 0)

SALES_ROWS = [
    (1, 7, "Tools", 2, D("10.10"), "2022-01-15T00:00:00.000+01:00", "Hammer", ARRIVED),
    (2, 7, "Tools", 3, D("20.20"), "2023-01-02T00:00:00.000+01:00", "Hammer", ARRIVED),
    (3, 99999, "Tools", 1, D("5.00"), "2022-03-01T00:00:00.000+01:00", "Saw", ARRIVED),
    (4, 0, "Garden", 10, D("7.50"), "2022-07-01T00:00:00.000+02:00", "Saw", ARRIVED),
    (5, 12, "Garden", 4, None, "2022-08-09T00:00:00.000+02:00", "Rake", ARRIVED),
    (6, 12, "Garden", 1, D("1.25"), "not-a-date", None, ARRIVED),
]

INVENTORY_ROWS = [
    ("A", "a1", 9, "LOW"), ("A", "a2", 90, "HIGH"),
    ("B", "b1", 10, "MEDIUM"), ("B", "b2", 90, "HIGH"),
    ("C", "c1", 50, "MEDIUM"), ("C", "c2", 100, "HIGH"), ("C", "c3", 100, "HIGH"),
    ("D", "d1", 51, "HIGH"), ("D", "d2", 100, "HIGH"), ("D", "d3", 100, "HIGH"),
    ("E", "e1", None, None),
]

EXPENSE_ROWS = [
    (1, "Rent", D("0.10"), dt.date(2020, 2, 29), "Hall, east wing."),
    (2, "Rent", D("0.20"), dt.date(2021, 2, 1), "Spare key."),
    (3, "Fuel", D("40.00"), dt.date(2021, 12, 31), "Van refill."),
    (3, "Fuel", D("40.00"), dt.date(2021, 12, 31), "Van refill."),
    (4, "Fuel", D("-15.00"), dt.date(2022, 1, 1), "Pump refund."),
]

ZONES = ["UTC", "America/Los_Angeles", "Pacific/Kiritimati", "Asia/Tokyo"]


@pytest.fixture(params=ZONES)
def zone(spark, request):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", before)


def _as_dict(rows):
    return {r[0]: r[1] for r in rows}


def test_monthly_sales_merges_years_in_every_zone(spark, zone):
    sales = spark.createDataFrame(SALES_ROWS, VEHICLE_SALES)
    got = _as_dict(sales_ops.monthly_sales(sales).collect())
    assert got == {1: D("30.30"), 3: D("5.00"), 7: D("7.50"), 8: None, None: D("1.25")}


def test_sales_by_product_on_price_and_quantity(spark):
    sales = spark.createDataFrame(SALES_ROWS, VEHICLE_SALES)
    price = _as_dict(sales_ops.totals_by_product(sales, "price").collect())
    assert price == {"Hammer": D("30.30"), "Saw": D("12.50"), "Rake": None, None: D("1.25")}
    qty = _as_dict(sales_ops.totals_by_product(sales, "quantity").collect())
    assert qty == {"Hammer": 5, "Saw": 11, "Rake": 4, None: 1}


def test_inventory_levels_band_limits(spark):
    inventory = spark.createDataFrame(INVENTORY_ROWS, INVENTORY_COUNTS)
    got = {r[0]: (r[1], r[2]) for r in inventory_ops.inventory_levels(inventory).collect()}
    assert got == {"A": (99, "LOW"), "B": (100, "MEDIUM"), "C": (250, "MEDIUM"),
                   "D": (251, "HIGH"), "E": (None, None)}


def test_item_band_reproduces_stored_labels(spark):
    inventory = spark.createDataFrame(INVENTORY_ROWS, INVENTORY_COUNTS)
    rows = inventory_ops.item_stock_levels(inventory).collect()
    stored = {r[1]: r[3] for r in INVENTORY_ROWS}
    assert all(r["band"] == stored[r["product_name"]] for r in rows)
    assert inventory_ops.stock_label_audit(inventory).count() == 0


def test_expense_reports(spark):
    expenses = spark.createDataFrame(EXPENSE_ROWS, EXPENSE_RECORDS)
    assert _as_dict(expense_ops.expenses_by_category(expenses).collect()) == {
        "Rent": D("0.30"), "Fuel": D("65.00")}
    assert _as_dict(expense_ops.monthly_expenses(expenses).collect()) == {
        1: D("-15.00"), 2: D("0.30"), 12: D("80.00")}
    dup = expense_ops.duplicate_expense_rows(expenses).collect()
    assert [(r.expense_id, r.copies, r.distinct_versions) for r in dup] == [(3, 2, 1)]


@pytest.mark.parametrize("text,expected", [
    ("2024-03-01T00:00:00.000+01:00", dt.date(2024, 3, 1)),
    ("2024-12-31T00:00:00.000-11:00", dt.date(2024, 12, 31)),
    ("2024-05-06", dt.date(2024, 5, 6)),
    (" 2024-07-04 ", dt.date(2024, 7, 4)),
    ("\t2024-07-04\n", dt.date(2024, 7, 4)),
    ("2024-02-29T23:59:59Z", dt.date(2024, 2, 29)),
    ("2024-02-30T00:00:00.000+01:00", None),
    ("2023-02-29", None),
    ("2024-13-01T00:00:00.000+01:00", None),
    ("31/05/2025", None),
    ("not-a-date", None),
    ("TBC", None),
    ("", None),
    ("2024-5-6", None),
    ("2024", None),
    ("2024-05-06Tnoon", None),
    ("0000-01-01", None),
    ("0001-01-01", dt.date(1, 1, 1)),
    ("9999-12-31T23:59Z", dt.date(9999, 12, 31)),
    (None, None),
])
def test_sale_day(spark, zone, text, expected):
    df = spark.createDataFrame([(text,)], "s string")
    assert df.select(sale_day("s")).first()[0] == expected


@pytest.mark.parametrize("zone_name,expected", [
    ("Europe/Berlin", dt.date(2024, 3, 1)),
    ("UTC", dt.date(2024, 2, 29)),
    ("America/New_York", dt.date(2024, 2, 29)),
])
def test_local_day_of_an_instant(spark, zone, zone_name, expected):
    # 23:30 UTC on 29 February is already 1 March in Berlin
    df = spark.createDataFrame([("2024-02-29T23:30:00Z",)], "s string").select(
        F.to_timestamp("s").alias("t"))
    session = spark.conf.get("spark.sql.session.timeZone")
    got = df.select(local_day("t", zone_name, session), utc_date("t")).first()
    assert got[0] == expected
    assert got[1] == dt.date(2024, 2, 29)


def test_shares_are_null_when_the_grand_total_is_zero(spark):
    # made-up sale and refund of the same value in two categories
    rows = [(1, 1, "A", 1, D("50.00"), "2024-01-01", "P", ARRIVED),
            (2, 1, "B", -1, D("-50.00"), "2024-01-02", "Q", ARRIVED),
            (3, 1, "C", 1, None, "2024-01-03", "R", ARRIVED)]
    got = {r.Product_Category: (r.Total_Sales, r.Share)
           for r in sales_ops.sales_share_by_category(
               spark.createDataFrame(rows, VEHICLE_SALES)).collect()}
    assert got == {"A": (D("50.00"), None), "B": (D("-50.00"), None), "C": (None, None)}


def test_previous_month_is_the_calendar_month_before(spark):
    from tallyhouse.operators import timeseries
    # made-up monthly sales: December, January of the next year, then a gap to March
    rows = [(1, 1, "A", 1, D("10.00"), "2023-12-05", "P", ARRIVED),
            (2, 1, "A", 1, D("15.00"), "2024-01-05", "P", ARRIVED),
            (3, 1, "A", 1, D("7.00"), "2024-03-05", "P", ARRIVED),
            (4, 1, "A", 1, D("1.00"), "bad", "P", ARRIVED)]
    monthly = sales_ops.dated_monthly_sales(spark.createDataFrame(rows, VEHICLE_SALES))
    got = {(r.Year, r.Month): (r.Previous_Total, r.Change)
           for r in timeseries.previous_month_change(monthly).collect()}
    assert got == {(2023, 12): (None, None), (2024, 1): (D("10.00"), D("5.00")),
                   (2024, 3): (None, None)}
    running = {(r.Year, r.Month): r.Running_Total
               for r in timeseries.running_total(monthly).collect()}
    assert running == {(2023, 12): D("10.00"), (2024, 1): D("25.00"), (2024, 3): D("32.00")}


def test_net_result_fills_an_empty_side_with_zero(spark):
    from tallyhouse.operators.combined import monthly_net_result
    # made-up rows: February has only a sale, March only an expense
    sales = spark.createDataFrame(
        [(1, 1, "A", 1, D("10.00"), "2024-02-05", "P", ARRIVED),
         (2, 1, "A", 1, None, "2024-04-05", "P", ARRIVED),
         (3, 1, "A", 1, D("9.00"), None, "P", ARRIVED)], VEHICLE_SALES)
    expenses = spark.createDataFrame(
        [(1, "Rent", D("4.00"), dt.date(2024, 3, 1), "x"),
         (2, "Rent", D("5.00"), None, "y")], EXPENSE_RECORDS)
    got = {(r.Year, r.Month): (r.Total_Sales, r.Total_Expenses, r.Net)
           for r in monthly_net_result(sales, expenses).collect()}
    assert got == {(2024, 2): (D("10.00"), D("0.00"), D("10.00")),
                   (2024, 3): (D("0.00"), D("4.00"), D("-4.00")),
                   (2024, 4): (D("0.00"), D("0.00"), D("0.00"))}


def test_units_sold_is_zero_for_unsold_stock(spark):
    # made-up stock counts: one product counted twice, one never sold
    inventory = spark.createDataFrame(
        [("A", "a1", 5, "LOW"), ("A", "a1", 7, "LOW"), ("B", "b1", 3, "LOW")], INVENTORY_COUNTS)
    sales = spark.createDataFrame(
        [(1, 1, "X", 2, D("1.00"), "2024-01-01", "a1", ARRIVED),
         (2, 1, "X", None, D("1.00"), "2024-01-01", "a1", ARRIVED)], VEHICLE_SALES)
    got = {r.product_name: (r.stock_quantity, r.units_sold)
           for r in inventory_ops.product_stock_vs_sold(inventory, sales).collect()}
    assert got == {"a1": (12, 2), "b1": (3, 0)}


def test_late_arrival_uses_the_utc_date(spark, zone):
    # made-up January sales: one arriving at 23:30 UTC on the 31st (on time),
    # one at 23:30 New York time on the 31st, already 1 February in UTC (late)
    arrivals = spark.createDataFrame(
        [("2024-01-31T23:30:00Z",), ("2024-01-31T23:30:00-05:00",)], "s string"
    ).select(F.to_timestamp("s").alias("t")).collect()
    rows = [(1, 1, "A", 1, D("10.00"), "2024-01-15", "P", arrivals[0].t),
            (2, 1, "A", 1, D("3.00"), "2024-01-20", "P", arrivals[1].t)]
    got = sales_ops.month_end_restatement(spark.createDataFrame(rows, VEHICLE_SALES)).collect()
    assert [(r.Year, r.Month, r.Total_Sales, r.Late_Sales, r.late_rows) for r in got] == [
        (2024, 1, D("13.00"), D("3.00"), 1)]


def test_top_products_break_ties_by_name(spark):
    from tallyhouse.operators.ranking import top_k
    # made-up totals: two products tie, one has no priced rows, one has no name
    rows = [(1, 1, "A", 1, D("5.00"), "2024-01-01", "Beta", ARRIVED),
            (2, 1, "A", 1, D("5.00"), "2024-01-01", "Alpha", ARRIVED),
            (3, 1, "A", 1, D("9.00"), "2024-01-01", "Gamma", ARRIVED),
            (4, 1, "A", 1, None, "2024-01-01", "Delta", ARRIVED),
            (5, 1, "A", 1, D("99.00"), "2024-01-01", None, ARRIVED)]
    totals = sales_ops.totals_by_product(spark.createDataFrame(rows, VEHICLE_SALES)).where(
        F.col("Product_Name").isNotNull() & F.col("Total_Price").isNotNull())
    got = [(r.sales_rank, r.Product_Name) for r in
           top_k(totals, "Total_Price", "Product_Name", 2).orderBy("sales_rank").collect()]
    assert got == [(1, "Gamma"), (2, "Alpha")]


def test_customer_without_readable_days(spark):
    rows = [(1, 42, "A", 2, D("5.00"), "not-a-date", "P", ARRIVED),
            (2, 42, "A", None, None, None, "P", ARRIVED)]
    got = sales_ops.customer_purchase_summary(spark.createDataFrame(rows, VEHICLE_SALES)).collect()
    assert [(r.customer_id, r.sale_rows, r.units, r.Total_Price, r.first_day, r.last_day)
            for r in got] == [(42, 2, 2, D("5.00"), None, None)]


def test_label_audit_compares_exactly(spark):
    # made-up stock rows: a lower-case label, a stale label, NULL with NULL, NULL label
    rows = [("A", "a1", 5, "low"), ("A", "a2", 60, "MEDIUM"), ("A", "a3", None, None),
            ("A", "a4", 20, None), ("A", "a5", 20, "MEDIUM")]
    got = {r.product_name: r.expected_level for r in
           inventory_ops.stock_label_audit(spark.createDataFrame(rows, INVENTORY_COUNTS)).collect()}
    assert got == {"a1": "LOW", "a2": "HIGH", "a4": "MEDIUM"}


def test_copies_with_nulls_are_one_version(spark):
    # made-up expense rows: copies holding NULLs, and a corrected second version
    rows = [(1, None, None, None, None), (1, None, None, None, None),
            (2, "Rent", D("1.00"), dt.date(2024, 1, 1), "a"),
            (2, "Rent", D("2.00"), dt.date(2024, 1, 1), "a"),
            (3, "Fuel", D("1.00"), dt.date(2024, 1, 1), "b")]
    got = {r.expense_id: (r.copies, r.distinct_versions) for r in
           expense_ops.duplicate_expense_rows(spark.createDataFrame(rows, EXPENSE_RECORDS)).collect()}
    assert got == {1: (2, 1), 2: (2, 2)}


def test_folded_category_key(spark):
    rows = [(1, 1, "  Cars ", 1, D("1.00"), "2024-01-01", "P", ARRIVED),
            (2, 1, "CARS", 1, D("2.00"), "2024-01-01", "P", ARRIVED),
            (3, 1, "cars\t", 1, None, "2024-01-01", "P", ARRIVED),
            (4, 1, None, 1, D("4.00"), "2024-01-01", "P", ARRIVED)]
    got = {r.category_key: (r.Total_Sales, r.sale_rows) for r in
           sales_ops.sales_by_category_folded(spark.createDataFrame(rows, VEHICLE_SALES)).collect()}
    assert got == {"cars": (D("3.00"), 3), None: (D("4.00"), 1)}
