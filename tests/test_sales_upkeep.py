"""Refreshing reports, cleaning sales and importing raw files, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tallyhouse.plans import jobs, refresh
from tallyhouse.schemas import (
    INVENTORY_COUNTS,
    PRODUCT_CATALOG,
    VEHICLE_SALES,
)
from tallyhouse.sources import reports as report_io


def sale(number, day, price, product="car", arrived=1, category="Cars", quantity=1):
    price = None if price is None else Decimal(price)
    return (number, 7, category, quantity, price, day, product, dt.datetime(2025, 6, arrived))


def sales(spark, rows):
    return spark.createDataFrame(rows, VEHICLE_SALES)


@pytest.fixture()
def published(spark, scratch):
    """A function that refreshes the reports from some sales, and one that reads a report."""
    def run(rows):
        changes = refresh.refresh_sales_reports(
            spark, sales(spark, rows), f"{scratch}/out", f"{scratch}/ledger")
        return {(r.report, r.row_key): (r.Old_Total, r.New_Total) for r in changes.collect()}

    def read(name):
        return {r[0]: r[1] for r in report_io.read_report(spark, f"{scratch}/out", name).collect()}

    return run, read


FIRST = [sale(1, "2025-05-01", "10"), sale(1, "2025-05-01", "10"), sale(2, None, None, "van"),
         sale(3, "2025-06-01", "5", None)]
LATER = [sale(4, "2024-05-09", "2.50", arrived=2), sale(5, "bad", "3", "van", 3),
         sale(6, "2025-06-02", "0", None, 3), sale(7, "2025-07-01", None, "bike", 3)]


def test_refresh_adds_new_records_alone(published):
    run, read = published
    assert len(run(FIRST)) == 6
    # The earlier sales are not handed over again, so they can't be read again.
    assert run(LATER) == {
        ("monthly_sales_data", "5"): (20, Decimal("22.50")), ("monthly_sales_data", None): (None, 3),
        ("monthly_sales_data", "7"): (None, None), ("sales_by_product", "car"): (20, Decimal("22.50")),
        ("sales_by_product", "van"): (None, 3), ("sales_by_product", "bike"): (None, None)}
    assert read("monthly_sales_data") == {5: Decimal("22.50"), 6: 5, 7: None, None: 3}
    assert read("sales_by_product") == {"car": Decimal("22.50"), "van": 3, None: 5, "bike": None}
    assert run(FIRST + LATER) == {} and run([]) == {}
    assert read("sales_by_product")["car"] == Decimal("22.50")


def test_refresh_after_a_stop_counts_nothing_twice(published, monkeypatch):
    run, read = published
    run(FIRST)
    with monkeypatch.context() as patched, pytest.raises(RuntimeError):
        def stopped(*_):
            raise RuntimeError("stopped")

        patched.setattr(report_io, "publish_report", stopped)
        run(FIRST + LATER)
    assert ("sales_by_product", "car") in run(FIRST + LATER)
    assert read("sales_by_product")["car"] == Decimal("22.50") and run(FIRST + LATER) == {}


def test_refresh_needs_arrival_times(published):
    run, _ = published
    with pytest.raises(ValueError):
        run([(*FIRST[0][:-1], None)])
    assert run([]) == {}


def test_clean_sales(spark, scratch):
    catalog = spark.createDataFrame(
        [("Cars", ["car", "plan"]), ("Service", ["plan", None]), ("Empty", [])], PRODUCT_CATALOG)
    stock = spark.createDataFrame([(" bikes ", "bike", 1, None), ("BIKES", "bike", 1, None)],
                                  INVENTORY_COUNTS)
    rows = [
        sale(1, "2025-05-01", "1"), sale(1, "2025-05-01", "2", arrived=2),  # corrected price
        sale(2, "2025-05-01", "1", arrived=1), sale(2, "2025-05-01", "3"), sale(2, "2025-05-01", None),
        sale(3, "2025-05-01", "1", "bike", category="cars"),  # wrong category, one known
        sale(4, "2025-05-01", "1", "plan", category=" SERVICE "), sale(5, "2025-05-01", "1", "plan", category=None),
        sale(6, "bad", None, "other", quantity=None), sale(7, "2025-05-01", "1", None),
        sale(8, "2025-05-01", "1", arrived=1), sale(8, None, "1", arrived=2),  # the valid one has no day
    ]
    clean = jobs.build_clean_sales(spark, sales(spark, rows), catalog, stock,
                                   f"{scratch}/clean", f"{scratch}/quarantine")
    assert {(r.transaction_id, r.category_key, r.price) for r in clean.collect()} == {
        (1, "cars", 2), (2, "cars", 3), (3, "bikes", 1), (4, "service", 1)}
    apart = spark.read.parquet(f"{scratch}/quarantine")
    assert apart.columns == [*VEHICLE_SALES.fieldNames(), "missing"]
    assert {r.transaction_id: list(r.missing) for r in apart.collect()} == {
        5: ["category_key"], 6: ["sale_day", "quantity", "price", "category_key"],
        7: ["category_key"], 8: ["sale_day"]}
    assert clean.count() + apart.count() == 8
