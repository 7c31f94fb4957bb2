"""The report job, its restart, and the raw dataset build."""

from __future__ import annotations

import glob

import pytest
from tallyhouse.plans import jobs
from tallyhouse.sources.reports import read_report
from tallyhouse.sources.tables import read_table

NAMES = ("vehicle_sales", "inventory_counts", "expense_records")


def _status(df):
    return {r["report"]: (r["status"], r["row_count"]) for r in df.collect()}


def test_restart_publishes_only_what_is_missing(spark, sf001, scratch):
    sales, inventory, expenses = (read_table(spark, sf001, n) for n in NAMES)
    out = f"{scratch}/reports"
    earlier = jobs.publish_reports(spark, sales, inventory, f"{scratch}/missing", out)
    restarted = _status(jobs.republish_failed_reports(spark, sales, inventory, expenses,
                                                      out, earlier))
    assert {n for n, (s, _) in restarted.items() if s == "ok"} == {
        "expense_data", "monthly_expenses_data"}
    assert {n for n, (s, _) in restarted.items() if s == "skipped"} == {
        "monthly_sales_data", "sales_by_product", "inventory_levels",
        "product_inventory_levels"}
    full = f"{scratch}/full"
    _status(jobs.publish_reports(spark, sales, inventory, expenses, full))
    for name in restarted:
        a = read_report(spark, out, name).collect()
        b = read_report(spark, full, name).collect()
        assert sorted(a, key=str) == sorted(b, key=str)
    again = _status(jobs.republish_failed_reports(
        spark, sales, inventory, expenses, out,
        jobs.republish_failed_reports(spark, sales, inventory, expenses, out, earlier)))
    assert all(s == "skipped" for s, _ in again.values())


def test_deleted_report_folder_is_republished(spark, sf001, scratch):
    import shutil
    sales, inventory, expenses = (read_table(spark, sf001, n) for n in NAMES)
    out = f"{scratch}/reports"
    earlier = jobs.publish_reports(spark, sales, inventory, expenses, out)
    shutil.rmtree(f"{out}/inventory_levels")
    restarted = _status(jobs.republish_failed_reports(spark, sales, inventory, expenses,
                                                      out, earlier))
    assert restarted["inventory_levels"][0] == "ok"
    assert sum(1 for s, _ in restarted.values() if s == "skipped") == 5


@pytest.mark.parametrize("out,inputs", [
    ("/data/raw", ["/data/raw/sales_data"]),
    ("file:///data/raw/", ["/data/raw"]),
    ("/data/raw/sales_data/reports", ["file:/data/raw/sales_data"]),
    ("hdfs://nn/data/x", ["hdfs://nn/data/x/y"]),
])
def test_overlapping_output_roots_are_refused(out, inputs):
    with pytest.raises(ValueError):
        jobs._check_output_root(out, inputs)


def test_separate_output_root_is_accepted():
    jobs._check_output_root("/data/reports", ["/data/raw/sales_data", "/data/rawer"])


def test_ingest_never_replaces_existing_output(spark, sf0001, scratch):
    sales = read_table(spark, sf0001, "vehicle_sales")
    typed, bad = jobs.ingest_sales(spark, sales, f"{scratch}/typed", f"{scratch}/bad")
    assert typed.count() == sales.count()
    assert bad.where("sale_date IS NULL").count() == 0
    with pytest.raises(Exception, match="(?i)already exists"):
        jobs.ingest_sales(spark, sales.limit(1), f"{scratch}/typed", f"{scratch}/bad2")
    assert spark.read.parquet(f"{scratch}/typed").count() == sales.count()
