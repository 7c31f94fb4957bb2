"""Queries that write tables and reports under the shared folder and read them back.

Each run writes to a fresh folder under ``spark.checkpoint.dir`` (see
:mod:`tallyhouse.sources.workspace`), so runs never disturb one another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators import expenses as expense_ops
from tallyhouse.operators import generate
from tallyhouse.operators import inventory as inventory_ops
from tallyhouse.operators import sales as sales_ops
from tallyhouse.plans import expenses as expense_plans
from tallyhouse.plans import jobs
from tallyhouse.plans import sales as sales_plans
from tallyhouse.plans.generation import DEFAULT_AS_OF, DEFAULT_SEED
from tallyhouse.plans.sql_parts import (
    DATED_SALES_CTE,
    FOLDED_CATEGORY_SQL,
    LATEST_SALES_SQL,
    SALE_DAY_SQL,
)
from tallyhouse.schemas import EXPENSE_RECORDS, REPORTS
from tallyhouse.sources import reports as report_io
from tallyhouse.sources.columnar_json import columnar_documents
from tallyhouse.sources.csv_io import scan_csv_folder, write_csv_parts as write_parts
from tallyhouse.sources.tables import read_table, table_path
from tallyhouse.sources.workspace import new_folder


def write_csv_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes expense_records as headed CSV parts and returns the folder read back."""
    folder = new_folder(spark, "expense_parts")
    write_parts(read_table(spark, tables_dir, "expense_records"), folder)
    return scan_csv_folder(spark, folder, EXPENSE_RECORDS)


def publish_single_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publishes expenses_by_category as one headed CSV file and returns it read back."""
    root = new_folder(spark, "reports")
    report = expense_ops.expenses_by_category(read_table(spark, tables_dir, "expense_records"))
    report_io.publish_report(report, root, "expense_data")
    return scan_csv_folder(spark, report_io.report_folder(root, "expense_data"),
                           REPORTS["expense_data"].schema)


def read_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publishes monthly sales as monthly_sales_data, then loads it by its registered name."""
    root = new_folder(spark, "reports")
    monthly = sales_ops.monthly_sales(read_table(spark, tables_dir, "vehicle_sales"))
    report_io.publish_report(monthly, root, "monthly_sales_data")
    return report_io.read_report(spark, root, "monthly_sales_data")


def export_columnar_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The inventory_levels report as one column-oriented JSON document per stock band."""
    levels = inventory_ops.inventory_levels(read_table(spark, tables_dir, "inventory_counts"))
    return columnar_documents(
        levels, ["Product_Category", "Total_Quantity"],
        [F.col("Product_Category").asc_nulls_first()], ["Stock_Level"],
    )


def _table_inputs(spark: SparkSession, tables_dir: str):
    names = ("vehicle_sales", "inventory_counts", "expense_records")
    return ([lambda n=n: read_table(spark, tables_dir, n) for n in names],
            tuple(table_path(tables_dir, n) for n in names))


def publish_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publishes the six reports from the given tables; one status row per report."""
    (sales, inventory, expenses), locations = _table_inputs(spark, tables_dir)
    return jobs.publish_reports(spark, sales, inventory, expenses,
                                new_folder(spark, "reports"), input_locations=locations)


def serve_report_json(spark: SparkSession, tables_dir: str,
                      name: str = "monthly_sales_data") -> DataFrame:
    """Publishes the reports from the given tables and serves ``name`` as one JSON document."""
    (sales, inventory, expenses), locations = _table_inputs(spark, tables_dir)
    root = new_folder(spark, "reports")
    jobs.publish_reports(spark, sales, inventory, expenses, root, only={name},
                         input_locations=locations)
    return jobs.serve_report_json(spark, root, name)


def build_raw_datasets(spark: SparkSession, tables_dir: str, n: int | None = None,
                       seed: int = DEFAULT_SEED, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Writes the three raw datasets shaped like the given tables; ``n`` defaults to
    the given sales rows.
    """
    if n is None:
        n = read_table(spark, tables_dir, "vehicle_sales").count()
    catalog = read_table(spark, tables_dir, "product_catalog")
    categories = generate.clean_expense_categories(read_table(spark, tables_dir, "expense_records"))
    return jobs.build_raw_datasets(spark, catalog, categories, new_folder(spark, "raw"),
                                   n, seed, as_of)


def ingest_sales_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed sales table (sale_day in place of the written date), as written."""
    root = new_folder(spark, "ingest")
    typed, _ = jobs.ingest_sales(spark, read_table(spark, tables_dir, "vehicle_sales"),
                                 f"{root}/sales", f"{root}/unreadable_dates")
    return typed


def upsert_sales_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merges the given sales into an empty current-sales table; one row per transaction id."""
    return jobs.merge_sales(spark, new_folder(spark, "current_sales"),
                            read_table(spark, tables_dir, "vehicle_sales"))


def build_clean_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The valid version of each sale with its repaired category; unusable ones are set apart."""
    root = new_folder(spark, "clean")
    sales, catalog, inventory = (
        read_table(spark, tables_dir, name)
        for name in ("vehicle_sales", "product_catalog", "inventory_counts"))
    return jobs.build_clean_sales(spark, sales, catalog, inventory,
                                  f"{root}/sales", f"{root}/quarantine")


WRITE_CSV_PARTS_SQL = """
SELECT expense_id, category, amount, expense_date, description FROM expense_records
"""

PUBLISH_SINGLE_CSV_SQL = expense_plans.EXPENSES_BY_CATEGORY_SQL

READ_REPORT_SQL = sales_plans.MONTHLY_SALES_SQL

PUBLISH_REPORTS_SQL = f"""
WITH {DATED_SALES_CTE}
SELECT 'monthly_sales_data' AS report, 'ok' AS status,
       (SELECT COUNT(DISTINCT month(sale_day)) + MAX(CASE WHEN sale_day IS NULL THEN 1 ELSE 0 END)
        FROM dated) AS row_count
UNION ALL SELECT 'sales_by_product', 'ok',
       (SELECT COUNT(*) FROM (SELECT DISTINCT product_name FROM vehicle_sales))
UNION ALL SELECT 'inventory_levels', 'ok',
       (SELECT COUNT(*) FROM (SELECT DISTINCT product_category FROM inventory_counts))
UNION ALL SELECT 'product_inventory_levels', 'ok', (SELECT COUNT(*) FROM inventory_counts)
UNION ALL SELECT 'expense_data', 'ok',
       (SELECT COUNT(*) FROM (SELECT DISTINCT category FROM expense_records))
UNION ALL SELECT 'monthly_expenses_data', 'ok',
       (SELECT COUNT(*) FROM (SELECT DISTINCT month(expense_date) FROM expense_records))
"""

BUILD_RAW_DATASETS_SQL = """
SELECT 'sales_data' AS dataset, 'ok' AS status, (SELECT COUNT(*) FROM vehicle_sales) AS row_count
UNION ALL SELECT 'inventory_data', 'ok',
       (SELECT COUNT(*) FROM (SELECT unnest(products) FROM product_catalog))
UNION ALL SELECT 'expense_data', 'ok', (SELECT COUNT(*) FROM vehicle_sales)
"""

INGEST_SALES_DATASET_SQL = f"""
WITH {DATED_SALES_CTE}
SELECT transaction_id, customer_id, product_category, quantity, price, sale_day,
       product_name, received_at
FROM dated
"""

UPSERT_SALES_CORRECTIONS_SQL = LATEST_SALES_SQL

BUILD_CLEAN_SALES_SQL = f"""
WITH valid AS (SELECT *, {SALE_DAY_SQL} AS sale_day,
                      {FOLDED_CATEGORY_SQL.format(col='product_category')} AS folded
               FROM (SELECT *, row_number() OVER (
                         PARTITION BY transaction_id
                         ORDER BY received_at DESC, price DESC NULLS LAST, quantity DESC NULLS LAST,
                                  sale_date DESC NULLS LAST, product_category DESC NULLS LAST,
                                  product_name DESC NULLS LAST, customer_id DESC NULLS LAST) AS rn
                     FROM vehicle_sales)
               WHERE rn = 1),
     known AS (SELECT DISTINCT {FOLDED_CATEGORY_SQL.format(col='product_category')} AS category,
                      product_name
               FROM (SELECT product_category, unnest(products) AS product_name FROM product_catalog
                     UNION ALL SELECT product_category, product_name FROM inventory_counts)
               WHERE product_category IS NOT NULL AND product_name IS NOT NULL),
     only_one AS (SELECT product_name, MIN(category) AS category FROM known
                  GROUP BY 1 HAVING COUNT(*) = 1),
     judged AS (SELECT v.*, COALESCE(k.category, o.category) AS category_key
                FROM valid v
                LEFT JOIN known k ON k.product_name = v.product_name AND k.category = v.folded
                LEFT JOIN only_one o ON o.product_name = v.product_name)
SELECT transaction_id, customer_id, category_key, product_name, quantity, price, sale_day
FROM judged
WHERE sale_day IS NOT NULL AND quantity IS NOT NULL AND price IS NOT NULL
      AND category_key IS NOT NULL
"""
