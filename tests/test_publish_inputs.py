"""Report inputs: folders of every format, and none that a report would overwrite."""

from __future__ import annotations

import pytest

from tallyhouse.plans import jobs
from tallyhouse.sources import reports
from tallyhouse.sources.tables import read_table

TABLES = ("vehicle_sales", "inventory_counts", "expense_records")


def published(spark, root, name):
    return sorted(map(str, reports.read_report(spark, root, name).collect()))


@pytest.mark.parametrize("given", ["path", "table", "loader"])
def test_an_input_inside_the_output_root_is_refused(spark, sf0001, scratch, given):
    inside = f"{scratch}/out/expense_data"
    read_table(spark, sf0001, "expense_records").write.parquet(inside)
    before = spark.read.parquet(inside).count()
    source = {"path": inside, "table": spark.read.parquet(inside),
              "loader": lambda: spark.read.parquet(inside)}[given]
    others = [f"{sf0001}/{name}.parquet" for name in TABLES[:2]]
    with pytest.raises(ValueError, match="overwrite"):
        jobs.publish_reports(spark, *others, source, f"{scratch}/out")
    assert spark.read.parquet(inside).count() == before


def test_an_incomplete_report_is_unreadable_not_missing(spark, scratch):
    spark.range(3).write.option("header", True).csv(f"{scratch}/r/monthly_sales_data")
    import os
    os.remove(f"{scratch}/r/monthly_sales_data/_SUCCESS")
    with pytest.raises(reports.ReportUnreadable):
        reports.read_report(spark, f"{scratch}/r", "monthly_sales_data")
    with pytest.raises(reports.ReportNotFound):
        reports.read_report(spark, f"{scratch}/r", "expense_data")


def test_impossible_times_give_no_day(spark):
    from tallyhouse.functions.dates import sale_day
    texts = ["2024-05-06T99:99", "2024-05-06T23:59", "2024-05-06T00:00:00+25:00"]
    rows = spark.createDataFrame([(t,) for t in texts], ["t"]).select(sale_day("t").alias("d"))
    assert [r.d is not None for r in rows.collect()] == [False, True, False]


def test_months_without_prices_stay_in_the_customer_share(spark):
    from tallyhouse.operators.sales import top_customer_share_by_month
    from tallyhouse.schemas import VEHICLE_SALES
    from decimal import Decimal
    # made-up sales: one month has no price at all
    rows = [(1, 7, "C", 1, Decimal("30.00"), "2024-01-02", "P", None),
            (2, 8, "C", 1, Decimal("10.00"), "2024-01-03", "P", None),
            (3, 7, "C", 1, None, "2024-02-02", "P", None)]
    got = top_customer_share_by_month(spark.createDataFrame(rows, VEHICLE_SALES), n=1).collect()
    assert {(r.Year, r.Month): (r.Total_Sales, r.Top_Share) for r in got} == {
        (2024, 1): (Decimal("40.00"), 0.75), (2024, 2): (None, None)}
