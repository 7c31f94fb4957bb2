"""Batch jobs: build and import the raw datasets, publish the six reports, serve one as
JSON, ingest and clean sales, and merge sale corrections.

Each job isolates failures (one failing dataset or report does not stop the
others) and returns its outcome as a small status DataFrame.
"""

from __future__ import annotations

import logging
import posixpath
from collections.abc import Callable
from functools import reduce
from typing import Union

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tallyhouse.functions.dates import calendar_month, calendar_year, sale_day
from tallyhouse.operators import expenses as expense_ops
from tallyhouse.operators import generate
from tallyhouse.operators import inventory as inventory_ops
from tallyhouse.operators import sales as sales_ops
from tallyhouse.operators.catalog import flatten_catalog
from tallyhouse.operators.clean import judged_sales
from tallyhouse.operators.joins import materialized
from tallyhouse.operators.latest import latest_per_key
from tallyhouse.schemas import (
    EXPENSE_DATASET,
    INVENTORY_DATASET,
    SALES_DATASET,
    TABLES,
    VEHICLE_SALES,
)
from tallyhouse.sources import reports as report_io
from tallyhouse.sources import versioned
from tallyhouse.sources.columnar_json import columnar_documents
from tallyhouse.sources.csv_io import scan_csv_folder, write_csv_parts

log = logging.getLogger(__name__)

STATUS_SCHEMA = "{name} STRING, status STRING, row_count BIGINT"

# An input: a DataFrame, a CSV dataset folder, or a function that loads one.
InputSource = Union[DataFrame, str, Callable[[], DataFrame]]

# Raw dataset folders and the schema of their CSV parts.
DATASETS = {
    "sales": ("sales_data", SALES_DATASET),
    "inventory": ("inventory_data", INVENTORY_DATASET),
    "expenses": ("expense_data", EXPENSE_DATASET),
}


TABLE_OF = {"sales": "vehicle_sales", "inventory": "inventory_counts",
            "expenses": "expense_records"}


def dataset_as_table(df: DataFrame, kind: str) -> DataFrame:
    """Renames a raw dataset's columns to the table column names the reports use.

    Raw sales carry no arrival time; ``received_at`` is NULL for them.
    """
    if kind == "sales":
        return df.select(
            F.col("Transaction_ID").alias("transaction_id"),
            F.col("Customer_ID").alias("customer_id"),
            F.col("Product_Category").alias("product_category"),
            F.col("Quantity").alias("quantity"),
            F.col("Price").alias("price"),
            F.col("Date").cast("string").alias("sale_date"),
            F.col("Product_Name").alias("product_name"),
            F.lit(None).cast("timestamp").alias("received_at"),
        )
    if kind == "inventory":
        return df.select(*[F.col(c).alias(c.lower()) for c in df.columns])
    return df.select(
        F.col("Expense_ID").alias("expense_id"),
        F.col("Category").alias("category"),
        F.col("Amount").alias("amount"),
        F.col("Date").alias("expense_date"),
        F.col("Description").alias("description"),
    )


def load_input(spark: SparkSession, source: InputSource, kind: str) -> DataFrame:
    """The input as a table: a DataFrame as is, a loader called, a folder read.

    A folder may hold Parquet files, or CSV parts of a table or of a raw dataset.
    """
    if isinstance(source, DataFrame):
        return source
    if callable(source):
        return source()
    # The listing tells the format; no data is read for it.
    if any(f.endswith(".parquet") for f in spark.read.text(source).inputFiles()):
        return spark.read.schema(TABLES[TABLE_OF[kind]]).parquet(source)
    table = TABLES[TABLE_OF[kind]]
    header = spark.read.option("header", "true").csv(source).columns
    if header == table.fieldNames():
        return scan_csv_folder(spark, source, table)
    _, schema = DATASETS[kind]
    if kind == "sales":
        # Days may carry a time and an offset; the written day counts.
        schema = StructType([StructField(f.name, StringType()) if f.name == "Date" else f
                             for f in schema.fields])
    return dataset_as_table(scan_csv_folder(spark, source, schema), kind)


# Report name -> (input it needs, builder over that input's table).
REPORT_BUILDERS: dict[str, tuple[str, Callable[[DataFrame], DataFrame]]] = {
    "monthly_sales_data": ("sales", sales_ops.monthly_sales),
    "sales_by_product": ("sales", lambda s: sales_ops.totals_by_product(s, "price")),
    "inventory_levels": ("inventory", inventory_ops.inventory_levels),
    "product_inventory_levels": ("inventory", inventory_ops.product_inventory_levels),
    "expense_data": ("expenses", expense_ops.expenses_by_category),
    "monthly_expenses_data": ("expenses", expense_ops.monthly_expenses),
}


def _norm(path: str) -> str:
    """A path in one spelling: ``file:`` URIs as plain paths, no trailing slash."""
    if path.startswith("file:"):
        path = "/" + path[len("file:"):].lstrip("/")
    scheme, sep, rest = path.partition("://")
    if sep:
        return f"{scheme}://{posixpath.normpath(rest)}"
    return posixpath.normpath(path)


def _check_output_root(out_root: str, input_locations: list[str]) -> None:
    """Refuses an output root that is, holds, or lies inside an input location."""
    out = _norm(out_root)
    for loc in input_locations:
        inp = _norm(loc)
        if inp == out or inp.startswith(out + "/") or out.startswith(inp + "/"):
            raise ValueError(
                f"output root {out_root!r} would overwrite input {loc!r}; choose another root"
            )


def _check_no_input_inside(out_root: str, table: DataFrame) -> None:
    """Refuses an output root that holds a file which ``table`` is read from."""
    out = _norm(out_root)
    for file in table.inputFiles():
        if _norm(file).startswith(out + "/"):
            raise ValueError(
                f"output root {out_root!r} would overwrite input {file!r}; choose another root"
            )


def _status(spark: SparkSession, name_col: str, rows: list) -> DataFrame:
    return spark.createDataFrame(rows, STATUS_SCHEMA.format(name=name_col))


def _publish_one(spark: SparkSession, name: str, table: DataFrame, out_root: str) -> int:
    """Publishes one report and returns the rows its committed file holds.

    The count is read from the written file rather than gathered while
    writing: counters collected during a job can count a row twice when a
    lost executor makes Spark run part of a stage again.
    """
    _, build = REPORT_BUILDERS[name]
    report_io.publish_report(build(table), out_root, name)
    spec = report_io.report_spec(name)
    return scan_csv_folder(spark, report_io.report_folder(out_root, name), spec.schema).count()


def _load_inputs(spark: SparkSession,
                 sources: dict[str, InputSource]) -> dict[str, DataFrame | Exception]:
    loaded: dict[str, DataFrame | Exception] = {}
    for kind, source in sources.items():
        try:
            loaded[kind] = load_input(spark, source, kind)
        except Exception as e:
            log.error("input %s cannot be loaded: %s", kind, e)
            loaded[kind] = e
    return loaded


def publish_reports(spark: SparkSession, sales: InputSource, inventory: InputSource,
                    expenses: InputSource, out_root: str,
                    only: set[str] | None = None,
                    input_locations: tuple[str, ...] = ()) -> DataFrame:
    """Publishes the six reports under ``out_root``; one status row per report.

    Inputs given as folders are read with their declared schemas.  A failing
    or missing input fails only the reports built from it.  An output root
    equal to (or holding) an input folder is refused before anything is
    written, and so is one that holds any file an input is read from.  ``only``
    limits the run to some report names; ``input_locations`` names further places
    that must not be overwritten.
    """
    sources = {"sales": sales, "inventory": inventory, "expenses": expenses}
    located = [s for s in sources.values() if isinstance(s, str)] + list(input_locations)
    _check_output_root(out_root, located)
    loaded = _load_inputs(spark, sources)
    for table in loaded.values():
        if isinstance(table, DataFrame):
            _check_no_input_inside(out_root, table)
    rows = []
    for name, (kind, _) in REPORT_BUILDERS.items():
        if only is not None and name not in only:
            continue
        table = loaded[kind]
        if isinstance(table, Exception):
            rows.append((name, "failed", None))
            continue
        try:
            rows.append((name, "ok", _publish_one(spark, name, table, out_root)))
        except Exception as e:
            log.error("report %s failed: %s", name, e)
            rows.append((name, "failed", None))
    return _status(spark, "report", rows)


def _single_part(spark: SparkSession, out_root: str, name: str) -> bool:
    if not report_io.is_published(spark, out_root, name):
        return False
    files = spark.read.text(report_io.report_folder(out_root, name)).inputFiles()
    return len(files) == 1


def republish_failed_reports(spark: SparkSession, sales: InputSource, inventory: InputSource,
                             expenses: InputSource, out_root: str,
                             earlier: DataFrame,
                             input_locations: tuple[str, ...] = ()) -> DataFrame:
    """Restarts the report job: publishes only reports that failed or are missing.

    ``earlier`` holds the status rows of the earlier run (one per report,
    from this function or :func:`publish_reports`).  A report whose earlier
    status is 'ok' or 'skipped' and whose folder holds one complete CSV part
    is left untouched and reported as 'skipped' with the rows found in its
    folder.
    """
    prior = {r["report"]: r["status"] for r in earlier.select("report", "status").collect()}
    keep = {}
    for name in REPORT_BUILDERS:
        done = prior.get(name) in ("ok", "skipped")
        if done and _single_part(spark, out_root, name):
            try:
                keep[name] = report_io.read_report(spark, out_root, name).count()
            except Exception as e:
                log.error("published report %s is unreadable, republishing: %s", name, e)
    redo = set(REPORT_BUILDERS) - set(keep)
    published = {}
    if redo:
        status = publish_reports(spark, sales, inventory, expenses, out_root, only=redo,
                                 input_locations=input_locations)
        published = {r["report"]: (r["status"], r["row_count"]) for r in status.collect()}
    rows = []
    for name in REPORT_BUILDERS:
        if name in keep:
            rows.append((name, "skipped", keep[name]))
        else:
            rows.append((name, *published[name]))
    return _status(spark, "report", rows)


def serve_report_json(spark: SparkSession, out_root: str, name: str) -> DataFrame:
    """One row: the report name and the report as a column-oriented JSON document.

    Rows are numbered from 0 in ascending key order, NULL keys first.
    Raises :class:`ReportNotFound` or :class:`ReportUnreadable` as
    :func:`tallyhouse.sources.reports.read_report` does.
    """
    spec = report_io.report_spec(name)
    report = report_io.read_report(spark, out_root, name)
    order = [F.col(c).asc_nulls_first() for c in spec.key]
    doc = columnar_documents(report, spec.schema.fieldNames(), order)
    return doc.select(F.lit(name).alias("report"), "document")


def build_raw_datasets(spark: SparkSession, catalog: DataFrame, expense_categories: DataFrame,
                       root: str, n: int = 2000, seed: int = 0,
                       as_of: str = "2025-12-31") -> DataFrame:
    """Writes sales_data, inventory_data and expense_data under ``root`` as CSV parts.

    Returns one row per dataset: 'ok' with its row count when the folder was
    written and reads back with the rows the generator makes (``n``, or one
    per catalogue entry), else 'failed'.  One dataset's failure does not
    stop the others.
    """
    makers = {
        "sales": lambda: generate.generate_sales(spark, catalog, n, seed, as_of),
        "inventory": lambda: generate.generate_inventory(catalog, seed),
        "expenses": lambda: generate.generate_expenses(spark, expense_categories, n, seed, as_of),
    }
    expected = {"sales": lambda: n, "expenses": lambda: n,
                "inventory": lambda: flatten_catalog(catalog).count()}
    rows = []
    for kind, make in makers.items():
        folder_name, schema = DATASETS[kind]
        folder = f"{root.rstrip('/')}/{folder_name}"
        try:
            write_csv_parts(make(), folder)
            back = scan_csv_folder(spark, folder, schema).count()
            rows.append((folder_name, "ok", back) if back == expected[kind]()
                        else (folder_name, "failed", None))
        except Exception as e:
            log.error("dataset %s failed: %s", folder_name, e)
            rows.append((folder_name, "failed", None))
    return _status(spark, "dataset", rows)


def ingest_sales(spark: SparkSession, raw: DataFrame, typed_out: str,
                 unreadable_out: str) -> tuple[DataFrame, DataFrame]:
    """Writes the typed sales table and a side table of unreadable sale dates.

    The typed table keeps every row, with ``sale_day`` (a DATE) in place of
    the written ``sale_date``; the side table lists rows whose non-NULL
    ``sale_date`` gives no day.  Both are returned as read back.  Neither
    output may exist yet: the job never replaces earlier data.
    """
    dated = raw.withColumn("sale_day", sale_day("sale_date"))
    typed = dated.select("transaction_id", "customer_id", "product_category", "quantity",
                         "price", "sale_day", "product_name", "received_at")
    typed.write.mode("errorifexists").parquet(typed_out)
    bad = dated.where(F.col("sale_date").isNotNull() & F.col("sale_day").isNull()).select(
        "transaction_id", "sale_date", "received_at"
    )
    bad.write.mode("errorifexists").parquet(unreadable_out)
    return spark.read.parquet(typed_out), spark.read.parquet(unreadable_out)


def import_raw_datasets(spark: SparkSession, raw_root: str, typed_root: str) -> DataFrame:
    """Loads the raw CSV folders under ``raw_root`` into typed tables and returns control totals.

    The tables sales_data, inventory_data and expense_data are written as Parquet under
    ``typed_root``, where none of them may exist yet.  Every raw row is kept; a row that
    doesn't fit its dataset's columns stops the import.  Dates count as written, in
    every session time zone.

    The totals are taken from the written tables, one row per dataset and calendar month:
    dataset, Year, Month, row_count and Total (of Price, Quantity or Amount).  Rows without
    a readable date, and all stock counts, have no Year and Month.
    """
    measures = {"sales": ("price", "sale_day"), "inventory": ("quantity", None),
                "expenses": ("amount", "expense_date")}
    totals = []
    for kind, (folder, _) in DATASETS.items():
        table = load_input(spark, f"{raw_root.rstrip('/')}/{folder}", kind)
        if kind == "sales":
            table = table.withColumn("sale_day", sale_day("sale_date")).drop(
                "sale_date", "received_at")
        out = f"{typed_root.rstrip('/')}/{folder}"
        table.write.mode("errorifexists").parquet(out)
        measure, day = measures[kind]
        day = F.col(day) if day else F.lit(None).cast("date")
        totals.append(
            spark.read.schema(table.schema).parquet(out)
            .groupBy(calendar_year(day).alias("Year"), calendar_month(day).alias("Month"))
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.sum(measure).cast("decimal(28,2)").alias("Total"))
            .select(F.lit(folder).alias("dataset"), "Year", "Month", "row_count", "Total"))
    return reduce(DataFrame.union, totals)


def build_clean_sales(spark: SparkSession, sales: DataFrame, catalog: DataFrame,
                      inventory: DataFrame, clean_out: str, quarantine_out: str) -> DataFrame:
    """Writes the sales that reports can rely on, and the unusable ones to a quarantine table.

    Of each transaction id the valid version counts: the latest arrival.  Its category is
    repaired from the product where the typed one is wrong (see
    :func:`tallyhouse.operators.clean.judged_sales`).  Versions without a readable day,
    a quantity, a price or a category go to ``quarantine_out``, as stored, with the names
    of what is missing; the others to ``clean_out``.  Neither may exist yet.  Returns
    the clean table.
    """
    judged = materialized(judged_sales(sales, catalog, inventory), "judged-sales")
    usable = F.size("missing") == 0
    judged.where(usable).select(
        "transaction_id", "customer_id", "category_key", "product_name", "quantity", "price",
        "sale_day").write.mode("errorifexists").parquet(clean_out)
    judged.where(~usable).select(*sales.columns, "missing").write.mode("errorifexists").parquet(
        quarantine_out)
    return spark.read.parquet(clean_out)


def merge_sales(spark: SparkSession, target_root: str, batch: DataFrame,
                compact_after: int = 8) -> DataFrame:
    """Merges a batch of sale records into the current-sales table at ``target_root``.

    The current table holds, per transaction id, the latest arrival (ties:
    larger price, then larger quantity, NULL lowest); exact copies collapse.
    Merging the same batch again, or the same rows in several batches in
    arrival order, gives the same table.  The first batch becomes the base;
    later ones are appended as deltas, and once ``compact_after`` deltas have
    gathered, the table is compacted into a new base.  Returns the current
    table.
    """
    if versioned.start(spark, target_root, batch, VEHICLE_SALES, latest_per_key):
        return current_sales(spark, target_root)
    versioned.append_delta(spark, target_root, batch, VEHICLE_SALES)
    if versioned.pending_deltas(spark, target_root) >= compact_after:
        versioned.compact(spark, target_root, VEHICLE_SALES, "transaction_id", latest_per_key)
    return current_sales(spark, target_root)


def current_sales(spark: SparkSession, target_root: str) -> DataFrame:
    """The current-sales table: one row per transaction id."""
    return versioned.read_current(spark, target_root, VEHICLE_SALES, "transaction_id",
                                  latest_per_key)


__all__ = [
    "build_clean_sales",
    "build_raw_datasets",
    "current_sales",
    "import_raw_datasets",
    "ingest_sales",
    "merge_sales",
    "publish_reports",
    "republish_failed_reports",
    "serve_report_json",
]
