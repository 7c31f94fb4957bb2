"""Keeping published sales reports up to date from new records alone."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType, StringType, StructField, StructType

from tallyhouse.operators.joins import materialized
from tallyhouse.plans.jobs import REPORT_BUILDERS
from tallyhouse.sources import reports as report_io
from tallyhouse.sources.snapshots import read_latest_snapshot, write_batch

# Reports whose totals can be added up from parts of the sales.
SALES_REPORTS = ("monthly_sales_data", "sales_by_product")
_TOTAL = DecimalType(28, 2)
# A snapshot of all report rows: their totals, the number of the refresh that wrote them, and
# the arrival time (in microseconds) before which all records are counted in.
LEDGER = StructType([
    StructField("report", StringType()), StructField("row_key", StringType()),
    StructField("total", _TOTAL), StructField("number", LongType()),
    StructField("counted_before", LongType()),
])


def _report_rows(name: str, report: DataFrame) -> DataFrame:
    """A report as rows of report, row_key (as text) and total."""
    spec = report_io.report_spec(name)
    key, total = spec.schema.fieldNames()
    return report.select(F.lit(name).alias("report"), F.col(key).cast("string").alias("row_key"),
                         F.col(total).cast(_TOTAL).alias("total"))


def _report_table(name: str, rows: DataFrame) -> DataFrame:
    """The reverse of :func:`_report_rows`."""
    key, total = report_io.report_spec(name).schema.fields
    return rows.where(F.col("report") == name).select(
        F.col("row_key").cast(key.dataType).alias(key.name), F.col("total").alias(total.name))


def _counted_in(sales: DataFrame, ledger: DataFrame, ledger_root: str) -> bool:
    """Adds sales that arrived since the last refresh to the ledger; False if there are none."""
    last = ledger.agg(F.max("number").alias("number"), F.max("counted_before").alias("until")).first()
    arrived = F.col("received_at")
    if last.until is not None:
        # A plain comparison, so that files of earlier records are skipped by their statistics.
        sales = sales.where((arrived >= F.timestamp_micros(F.lit(last.until))) | arrived.isNull())
    new = sales.agg(F.count(F.lit(1)).alias("rows"), F.count(arrived).alias("timed"),
                    F.max(F.unix_micros(arrived)).alias("latest")).first()
    if new.timed < new.rows:
        raise ValueError("sales without an arrival time can't be told from those counted earlier")
    if not new.rows:
        return False
    parts = [_report_rows(name, REPORT_BUILDERS[name][1](sales)) for name in SALES_REPORTS]
    parts.append(ledger.select("report", "row_key", "total"))
    number = 0 if last.number is None else last.number + 1
    totals = reduce(DataFrame.union, parts).groupBy("report", "row_key").agg(
        F.sum("total").cast(_TOTAL).alias("total"))
    write_batch(
        totals.withColumns({"number": F.lit(number).cast("bigint"),
                            "counted_before": F.lit(new.latest + 1).cast("bigint")}),
        ledger_root, number)
    return True


def _changed_rows(published: DataFrame, current: DataFrame) -> DataFrame:
    """Rows of ``current`` that are new or have another total than in ``published``."""
    none = F.lit(None).cast(_TOTAL)
    both = published.select("report", "row_key", F.col("total").alias("old"), none.alias("new"),
                            F.lit(True).alias("known")).union(
        current.select("report", "row_key", none, "total", F.lit(False)))
    return (both.groupBy("report", "row_key")
            .agg(F.max("old").alias("Old_Total"), F.max("new").alias("New_Total"),
                 F.bool_or("known").alias("known"))
            .where(~F.col("known") | ~F.col("Old_Total").eqNullSafe(F.col("New_Total")))
            .drop("known"))


def refresh_sales_reports(spark: SparkSession, sales: DataFrame, out_root: str,
                          ledger_root: str) -> DataFrame:
    """Brings the monthly and product sales reports under ``out_root`` up to date.

    Only ``sales`` that arrived since the last refresh are read and added up; the first run
    reads all.  Returns the report rows that are new or have another total: report, row_key
    (the month number or the product name), Old_Total and New_Total.  Without
    new records nothing is returned or written.

    ``ledger_root`` holds the totals with the arrival time up to which records are counted
    in.  They are written together, before the reports: after a stop in between, the next
    run counts nothing twice and publishes what is missing.  One run at a time may use a
    ledger.  Records of one microsecond must arrive together, and every record needs a
    received_at (else ValueError).
    """
    ledger = read_latest_snapshot(spark, ledger_root, LEDGER)
    if _counted_in(sales, ledger, ledger_root):
        ledger = read_latest_snapshot(spark, ledger_root, LEDGER)
    changes = []
    for name in SALES_REPORTS:
        try:
            published = report_io.read_report(spark, out_root, name)
        except (report_io.ReportNotFound, report_io.ReportUnreadable):
            published = spark.createDataFrame([], report_io.report_spec(name).schema)
        current = ledger.where(F.col("report") == name)
        # Written out, because publishing replaces what it was compared with.
        changed = materialized(_changed_rows(_report_rows(name, published), current), "changed-rows")
        changes.append(changed)
        if not changed.isEmpty() or not report_io.is_published(spark, out_root, name):
            report_io.publish_report(_report_table(name, ledger), out_root, name)
    return reduce(DataFrame.union, changes)
