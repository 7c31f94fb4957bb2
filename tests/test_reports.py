"""Report lookup by registered name and the column-oriented JSON documents."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.inventory import inventory_levels
from tallyhouse.operators.sales import monthly_sales
from tallyhouse.plans import jobs
from tallyhouse.plans.files import export_columnar_json
from tallyhouse.schemas import REPORTS
from tallyhouse.sources.columnar_json import columnar_documents
from tallyhouse.sources.reports import (
    ReportNotFound,
    ReportUnreadable,
    publish_report,
    read_report,
    report_folder,
)
from tallyhouse.sources.tables import read_table


@pytest.fixture()
def published(spark, sf001, scratch):
    publish_report(monthly_sales(read_table(spark, sf001, "vehicle_sales")), scratch,
                   "monthly_sales_data")
    return scratch


def test_read_by_registered_name(spark, sf001, published):
    got = read_report(spark, published, "monthly_sales_data")
    assert got.dtypes == [("Month", "int"), ("Total_Sales", "decimal(28,2)")]
    want = monthly_sales(read_table(spark, sf001, "vehicle_sales"))
    assert sorted(got.collect(), key=str) == sorted(want.collect(), key=str)


@pytest.mark.parametrize("name", ["nope", "../monthly_sales_data", "monthly_sales_data/..",
                                  "a/b", "..", "", "monthly_sales_data/"])
def test_unknown_names_are_not_found(spark, published, name):
    with pytest.raises(ReportNotFound):
        read_report(spark, published, name)


def test_unpublished_report_is_not_found(spark, published):
    with pytest.raises(ReportNotFound):
        read_report(spark, published, "expense_data")


def test_unparseable_report_is_a_different_error(spark, published):
    folder = report_folder(published, "monthly_sales_data")
    part = [f for f in os.listdir(folder) if f.startswith("part-")][0]
    # made-up corrupt content replacing the published file
    with open(f"{folder}/{part}", "w", encoding="utf-8") as fh:
        fh.write("Month,Total_Sales\nthirteen,lots\n")
    with pytest.raises(ReportUnreadable):
        read_report(spark, published, "monthly_sales_data")


def test_served_document_parses_back_to_report(spark, sf001, scratch):
    tables = {n: read_table(spark, sf001, n)
              for n in ("vehicle_sales", "inventory_counts", "expense_records")}
    jobs.publish_reports(spark, tables["vehicle_sales"], tables["inventory_counts"],
                         tables["expense_records"], scratch)
    for name in ("inventory_levels", "monthly_sales_data", "sales_by_product",
                 "product_inventory_levels", "expense_data", "monthly_expenses_data"):
        row = jobs.serve_report_json(spark, scratch, name).collect()
        assert len(row) == 1 and row[0]["report"] == name
        doc = json.loads(row[0]["document"])
        report = read_report(spark, scratch, name)
        spec_key = [F.col(c).asc_nulls_first() for c in REPORTS[name].key]
        ordered = report.orderBy(*spec_key).collect()
        assert list(doc) == report.columns
        for col in report.columns:
            assert len(doc[col]) == len(ordered)
            for i, r in enumerate(ordered):
                v = doc[col][str(i)]
                assert (v is None and r[col] is None) or v == r[col] or float(v) == float(r[col])


def test_grouped_documents(spark, sf001):
    got = {r["Stock_Level"]: json.loads(r["document"])
           for r in export_columnar_json(spark, sf001).collect()}
    levels = inventory_levels(read_table(spark, sf001, "inventory_counts")).collect()
    assert set(got) == {r["Stock_Level"] for r in levels}
    for band, doc in got.items():
        rows = sorted((r for r in levels if r["Stock_Level"] == band),
                      key=lambda r: (r["Product_Category"] is not None, r["Product_Category"] or ""))
        assert [doc["Product_Category"][str(i)] for i in range(len(rows))] == \
            [r["Product_Category"] for r in rows]
        assert [doc["Total_Quantity"][str(i)] for i in range(len(rows))] == \
            [r["Total_Quantity"] for r in rows]


def test_null_values_are_json_null(spark):
    df = spark.createDataFrame([(None, 1), ("b", None)], "k string, v int")
    doc = json.loads(columnar_documents(df, ["k", "v"], [F.col("k").asc_nulls_first()])
                     .first()["document"])
    assert doc == {"k": {"0": None, "1": "b"}, "v": {"0": 1, "1": None}}
