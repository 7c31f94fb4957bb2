"""Streaming jobs run over the given tables until every record has arrived.

Each query streams the table's Parquet file(s) with an available-now
trigger, keeping checkpoint and output in a fresh folder under the shared
root, and returns the job's result table as written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.inventory import counted_stock
from tallyhouse.plans import expenses as expense_plans
from tallyhouse.plans import sales as sales_plans
from tallyhouse.sources.cluster import parallelism
from tallyhouse.sources.tables import read_table, table_path
from tallyhouse.sources.workspace import new_folder
from tallyhouse.streaming import expenses as expense_streams
from tallyhouse.streaming import sales as sales_streams
from tallyhouse.streaming import stock as stock_streams
from tallyhouse.streaming.sources import run_to_end

# State partitions for jobs whose state is a few dozen keys (months,
# categories, open days); partial aggregation happens before the state
# shuffle, so more partitions would only add per-batch tasks.
SMALL_STATE_PARTITIONS = 2

# Rows of state per state partition when sizing from the input.  A task sorts that many.
ROWS_PER_STATE_PARTITION = 1_000_000


def _state_partitions_for(spark: SparkSession, rows: int) -> int:
    """One state partition per million rows, at least one per task slot."""
    return max(1, parallelism(spark), -(-rows // ROWS_PER_STATE_PARTITION))


def stream_location(spark: SparkSession, tables_dir: str, name: str) -> tuple[str, str | None]:
    """(folder, file name filter) from which to stream table ``name``.

    A table stored as one file is streamed from its folder with a file-name
    filter; a table stored as a folder of parts is streamed from that folder.
    """
    path = table_path(tables_dir, name)
    files = spark.read.parquet(path).inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith("/" + f"{name}.parquet"):
        return tables_dir.rstrip("/"), f"{name}.parquet"
    return path, None


def stream_monthly_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly sales report kept current from the sales stream."""
    source, glob = stream_location(spark, tables_dir, "vehicle_sales")
    root = new_folder(spark, "stream_monthly_sales")
    run_to_end(sales_streams.monthly_sales(spark, source, f"{root}/report",
                                           f"{root}/checkpoint", glob,
                                           state_partitions=SMALL_STATE_PARTITIONS))
    return sales_streams.read_monthly_sales(spark, f"{root}/report")


STREAM_MONTHLY_SALES_SQL = sales_plans.MONTHLY_SALES_SQL


def stream_expenses_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expense totals per category kept current from the expense stream."""
    source, glob = stream_location(spark, tables_dir, "expense_records")
    root = new_folder(spark, "stream_expenses")
    run_to_end(expense_streams.expenses_by_category(spark, source, f"{root}/report",
                                                    f"{root}/checkpoint", glob,
                                                    state_partitions=SMALL_STATE_PARTITIONS))
    return expense_streams.read_expenses_by_category(spark, f"{root}/report")


STREAM_EXPENSES_BY_CATEGORY_SQL = expense_plans.EXPENSES_BY_CATEGORY_SQL


def stream_sales_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct sale record once, re-delivered copies dropped.

    The copy state holds every distinct row, so its partitions are sized from the
    table's row count.
    """
    source, glob = stream_location(spark, tables_dir, "vehicle_sales")
    root = new_folder(spark, "stream_dedupe")
    rows = read_table(spark, tables_dir, "vehicle_sales").count()
    run_to_end(sales_streams.dedupe_sales(spark, source, f"{root}/out",
                                          f"{root}/checkpoint", glob,
                                          state_partitions=_state_partitions_for(spark, rows)))
    return spark.read.parquet(f"{root}/out")


STREAM_SALES_DEDUPE_SQL = """
SELECT DISTINCT transaction_id, customer_id, product_category, quantity, price, sale_date,
       product_name, received_at
FROM vehicle_sales
"""


def stream_late_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sale records flagged as they arrive more than 14 days after their sale day."""
    source, glob = stream_location(spark, tables_dir, "vehicle_sales")
    root = new_folder(spark, "stream_late")
    run_to_end(sales_streams.late_sales(spark, source, f"{root}/out", f"{root}/checkpoint",
                                        file_glob=glob))
    return spark.read.parquet(f"{root}/out")


STREAM_LATE_SALES_SQL = sales_plans.LATE_SALES_SQL


def stream_daily_sales_windowed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily sales from the stream, each day closed to records received more than 14 days after it."""
    source, glob = stream_location(spark, tables_dir, "vehicle_sales")
    root = new_folder(spark, "stream_daily")
    run_to_end(sales_streams.daily_sales_windowed(spark, source, f"{root}/updates",
                                                  f"{root}/checkpoint", file_glob=glob,
                                                  state_partitions=SMALL_STATE_PARTITIONS))
    return sales_streams.read_daily_sales(spark, f"{root}/updates")


def stream_low_stock_alerts(spark: SparkSession, tables_dir: str,
                            counted_at: str = "2025-12-01T00:00:00Z") -> DataFrame:
    """Products whose stock fell into the LOW band after the count, with the sale that did it."""
    source, glob = stream_location(spark, tables_dir, "vehicle_sales")
    root = new_folder(spark, "stream_stock")
    stock = counted_stock(read_table(spark, tables_dir, "inventory_counts"))
    rows = read_table(spark, tables_dir, "vehicle_sales").count()
    run_to_end(stock_streams.low_stock_alerts(
        spark, source, stock, f"{root}/levels", f"{root}/checkpoint", counted_at,
        file_glob=glob, state_partitions=_state_partitions_for(spark, rows)))
    return stock_streams.read_low_stock_alerts(spark, f"{root}/levels")


STREAM_LOW_STOCK_ALERTS_SQL = """
WITH stock AS (SELECT product_name, SUM(quantity) AS counted FROM inventory_counts
               GROUP BY 1 HAVING SUM(quantity) >= 10),
     firsts AS (SELECT * FROM (SELECT *, row_number() OVER (
                    PARTITION BY transaction_id
                    ORDER BY received_at, price DESC NULLS LAST, quantity DESC NULLS LAST,
                             sale_date DESC NULLS LAST, product_category DESC NULLS LAST,
                             product_name DESC NULLS LAST, customer_id DESC NULLS LAST) AS rn
                FROM vehicle_sales) WHERE rn = 1),
     followed AS (SELECT product_name, transaction_id, received_at,
                         counted - SUM(COALESCE(quantity, 0)) OVER (
                             PARTITION BY product_name ORDER BY received_at, transaction_id
                             ROWS UNBOUNDED PRECEDING) AS stock_left
                  FROM firsts JOIN stock USING (product_name)
                  WHERE received_at >= TIMESTAMPTZ '2025-12-01T00:00:00Z')
SELECT product_name, transaction_id, received_at AS alert_at,
       CAST(stock_left AS BIGINT) AS stock_left
FROM followed WHERE stock_left < 10
QUALIFY row_number() OVER (PARTITION BY product_name ORDER BY received_at, transaction_id) = 1
"""
