"""Sales queries over ``vehicle_sales`` (and ``expense_records`` for the net result)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators import combined, quality, ranking, sales as ops, timeseries
from tallyhouse.operators.latest import latest_per_key
from tallyhouse.plans.sql_parts import (
    DATED_SALES_CTE,
    FOLDED_CATEGORY_SQL,
    LATEST_SALES_SQL,
    SALE_DAY_SQL,
)
from tallyhouse.sources.tables import read_table


def _sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "vehicle_sales")


def monthly_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total sales per month of the year, years merged (published as monthly_sales_data)."""
    return ops.monthly_sales(_sales(spark, tables_dir))


MONTHLY_SALES_SQL = f"""
WITH {DATED_SALES_CTE}
SELECT CAST(month(sale_day) AS INTEGER) AS Month,
       CAST(SUM(price) AS DECIMAL(28,2)) AS Total_Sales
FROM dated GROUP BY 1
"""


def sales_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total sales value per stored product name (published as sales_by_product)."""
    return ops.totals_by_product(_sales(spark, tables_dir), "price")


SALES_BY_PRODUCT_SQL = """
SELECT product_name AS Product_Name, CAST(SUM(price) AS DECIMAL(28,2)) AS Total_Price
FROM vehicle_sales GROUP BY 1
"""


def sales_quantity_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total units per stored product name, returns included."""
    return ops.totals_by_product(_sales(spark, tables_dir), "quantity")


SALES_QUANTITY_BY_PRODUCT_SQL = """
SELECT product_name AS Product_Name, CAST(SUM(quantity) AS BIGINT) AS Total_Quantity
FROM vehicle_sales GROUP BY 1
"""


def sales_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total sales value per stored product category."""
    return ops.sales_by_category(_sales(spark, tables_dir))


SALES_BY_CATEGORY_SQL = """
SELECT product_category AS Product_Category, CAST(SUM(price) AS DECIMAL(28,2)) AS Total_Sales
FROM vehicle_sales GROUP BY 1
"""


def monthly_sales_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total sales and rows per calendar month, years kept apart."""
    return ops.monthly_sales_by_year(_sales(spark, tables_dir))


MONTHLY_SALES_BY_YEAR_SQL = f"""
WITH {DATED_SALES_CTE}
SELECT CAST(year(sale_day) AS INTEGER) AS Year, CAST(month(sale_day) AS INTEGER) AS Month,
       CAST(SUM(price) AS DECIMAL(28,2)) AS Total_Sales, COUNT(*) AS sale_rows
FROM dated GROUP BY 1, 2
"""


def category_month_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales value, units and rows per stored category and calendar month."""
    return ops.category_month_sales(_sales(spark, tables_dir))


CATEGORY_MONTH_SALES_SQL = f"""
WITH {DATED_SALES_CTE}
SELECT product_category AS Product_Category,
       CAST(year(sale_day) AS INTEGER) AS Year, CAST(month(sale_day) AS INTEGER) AS Month,
       CAST(SUM(price) AS DECIMAL(28,2)) AS Total_Sales,
       CAST(SUM(quantity) AS BIGINT) AS Total_Quantity, COUNT(*) AS sale_rows
FROM dated GROUP BY 1, 2, 3
"""


def daily_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales value, units and rows per sale day."""
    return ops.daily_sales(_sales(spark, tables_dir))


DAILY_SALES_SQL = f"""
WITH {DATED_SALES_CTE}
SELECT sale_day, CAST(SUM(price) AS DECIMAL(28,2)) AS Total_Sales,
       CAST(SUM(quantity) AS BIGINT) AS Total_Quantity, COUNT(*) AS sale_rows
FROM dated GROUP BY 1
"""


def sales_by_category_normalized(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales per category after folding case and trimming white space."""
    return ops.sales_by_category_folded(_sales(spark, tables_dir))


SALES_BY_CATEGORY_NORMALIZED_SQL = f"""
SELECT {FOLDED_CATEGORY_SQL.format(col="product_category")} AS category_key,
       CAST(SUM(price) AS DECIMAL(28,2)) AS Total_Sales, COUNT(*) AS sale_rows
FROM vehicle_sales GROUP BY 1
"""


def top_products_by_sales(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k products with the highest total sales value."""
    totals = ops.totals_by_product(_sales(spark, tables_dir), "price").where(
        F.col("Product_Name").isNotNull() & F.col("Total_Price").isNotNull()
    )
    return ranking.top_k(totals, "Total_Price", "Product_Name", k)


TOP_PRODUCTS_BY_SALES_SQL = """
WITH t AS (SELECT product_name AS Product_Name, CAST(SUM(price) AS DECIMAL(28,2)) AS Total_Price
           FROM vehicle_sales WHERE product_name IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY Total_Price DESC, Product_Name) AS INTEGER) AS sales_rank,
       Product_Name, Total_Price
FROM t WHERE Total_Price IS NOT NULL
ORDER BY Total_Price DESC, Product_Name LIMIT 10
"""


def top_customers_by_sales(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The k customers with the highest total purchase value."""
    totals = ops.customer_totals(_sales(spark, tables_dir))
    return ranking.top_k(totals, "Total_Price", "customer_id", k)


TOP_CUSTOMERS_BY_SALES_SQL = """
WITH t AS (SELECT customer_id, CAST(SUM(price) AS DECIMAL(28,2)) AS Total_Price,
                  COUNT(*) AS sale_rows
           FROM vehicle_sales GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY Total_Price DESC, customer_id) AS INTEGER) AS sales_rank,
       customer_id, Total_Price, sale_rows
FROM t WHERE Total_Price IS NOT NULL
ORDER BY Total_Price DESC, customer_id LIMIT 100
"""


def customer_purchase_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer: rows, units, value, first and last sale day."""
    return ops.customer_purchase_summary(_sales(spark, tables_dir))


CUSTOMER_PURCHASE_SUMMARY_SQL = f"""
WITH {DATED_SALES_CTE}
SELECT customer_id, COUNT(*) AS sale_rows, CAST(SUM(quantity) AS BIGINT) AS units,
       CAST(SUM(price) AS DECIMAL(28,2)) AS Total_Price,
       MIN(sale_day) AS first_day, MAX(sale_day) AS last_day
FROM dated GROUP BY 1
"""


def _dated_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.dated_monthly_sales(_sales(spark, tables_dir))


def cumulative_sales_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly sales with the running total from the first month of data."""
    return timeseries.running_total(_dated_months(spark, tables_dir))


CUMULATIVE_SALES_BY_MONTH_SQL = f"""
WITH {DATED_SALES_CTE},
m AS (SELECT CAST(year(sale_day) AS INTEGER) AS Year, CAST(month(sale_day) AS INTEGER) AS Month,
             CAST(SUM(price) AS DECIMAL(28,2)) AS Total_Sales
      FROM dated WHERE sale_day IS NOT NULL GROUP BY 1, 2)
SELECT Year, Month, Total_Sales,
       CAST(SUM(Total_Sales) OVER (ORDER BY Year, Month
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            AS DECIMAL(38,2)) AS Running_Total
FROM m
"""


def month_over_month_sales_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each month's sales next to the previous calendar month's, with the change."""
    return timeseries.previous_month_change(_dated_months(spark, tables_dir))


MONTH_OVER_MONTH_SALES_CHANGE_SQL = f"""
WITH {DATED_SALES_CTE},
m AS (SELECT CAST(year(sale_day) AS INTEGER) AS Year, CAST(month(sale_day) AS INTEGER) AS Month,
             CAST(SUM(price) AS DECIMAL(28,2)) AS Total_Sales
      FROM dated WHERE sale_day IS NOT NULL GROUP BY 1, 2)
SELECT a.Year, a.Month, a.Total_Sales, b.Total_Sales AS Previous_Total,
       CAST(a.Total_Sales - b.Total_Sales AS DECIMAL(29,2)) AS Change
FROM m a LEFT JOIN m b ON b.Year * 12 + b.Month = a.Year * 12 + a.Month - 1
"""


def month_end_restatement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month, the sales value that arrived after the month had ended."""
    return ops.month_end_restatement(_sales(spark, tables_dir))


MONTH_END_RESTATEMENT_SQL = f"""
WITH {DATED_SALES_CTE}
SELECT CAST(year(sale_day) AS INTEGER) AS Year, CAST(month(sale_day) AS INTEGER) AS Month,
       CAST(COALESCE(SUM(price), 0) AS DECIMAL(28,2)) AS Total_Sales,
       CAST(COALESCE(SUM(price) FILTER (WHERE CAST(timezone('UTC', received_at) AS DATE)
                                         > last_day(sale_day)), 0) AS DECIMAL(28,2)) AS Late_Sales,
       COUNT(*) FILTER (WHERE CAST(timezone('UTC', received_at) AS DATE)
                              > last_day(sale_day)) AS late_rows
FROM dated WHERE sale_day IS NOT NULL GROUP BY 1, 2
"""


def sales_share_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored category's share of total sales value."""
    return ops.sales_share_by_category(_sales(spark, tables_dir))


SALES_SHARE_BY_CATEGORY_SQL = """
WITH c AS (SELECT product_category AS Product_Category,
                  CAST(SUM(price) AS DECIMAL(28,2)) AS Total_Sales
           FROM vehicle_sales GROUP BY 1),
g AS (SELECT SUM(price) AS grand FROM vehicle_sales)
SELECT Product_Category, Total_Sales,
       CASE WHEN Total_Sales IS NULL OR grand IS NULL OR grand = 0 THEN NULL
            ELSE CAST(Total_Sales AS DOUBLE) / CAST(grand AS DOUBLE) END AS Share
FROM c, g
"""


def average_price_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean sale value and priced rows per stored product name."""
    return ops.average_price_by_product(_sales(spark, tables_dir))


AVERAGE_PRICE_BY_PRODUCT_SQL = """
SELECT product_name AS Product_Name, COUNT(price) AS priced_rows,
       CAST(AVG(price) AS DOUBLE) AS Average_Price
FROM vehicle_sales GROUP BY 1
"""


def distinct_customers_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact number of distinct buying customers per calendar month."""
    return ops.distinct_customers_by_month(_sales(spark, tables_dir))


DISTINCT_CUSTOMERS_BY_MONTH_SQL = f"""
WITH {DATED_SALES_CTE}
SELECT CAST(year(sale_day) AS INTEGER) AS Year, CAST(month(sale_day) AS INTEGER) AS Month,
       COUNT(DISTINCT customer_id) AS customers
FROM dated WHERE sale_day IS NOT NULL GROUP BY 1, 2
"""


def distinct_customers_by_month_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct buying customers per calendar month (HyperLogLog++)."""
    return ops.distinct_customers_by_month(_sales(spark, tables_dir), approximate=True)


def price_quantiles_by_category_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated median and 90th percentile of sale value per stored category."""
    return ops.price_quantiles_by_category(_sales(spark, tables_dir))


def normalize_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sale's written date turned into its calendar date, without shifting the day."""
    return ops.normalize_dates(_sales(spark, tables_dir))


NORMALIZE_DATE_SQL = f"""
WITH {DATED_SALES_CTE}
SELECT transaction_id, sale_date, sale_day FROM dated
"""


def month_of_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sale's month number 1..12, years dropped."""
    return ops.months_of_year(_sales(spark, tables_dir))


MONTH_OF_YEAR_SQL = f"""
WITH {DATED_SALES_CTE}
SELECT transaction_id, sale_date, CAST(month(sale_day) AS INTEGER) AS Month FROM dated
"""


def preview_rows(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The first n sales rows by transaction id, arrival time and price (NULL first)."""
    order = [F.col("transaction_id").asc(), F.col("received_at").asc(),
             F.col("price").asc_nulls_first()]
    return ops.preview(_sales(spark, tables_dir), order, n)


PREVIEW_ROWS_SQL = """
SELECT * FROM vehicle_sales
ORDER BY transaction_id, received_at, price NULLS FIRST LIMIT 20
"""


def monthly_net_result(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales, expenses and their difference per calendar month."""
    return combined.monthly_net_result(
        _sales(spark, tables_dir), read_table(spark, tables_dir, "expense_records")
    )


MONTHLY_NET_RESULT_SQL = f"""
WITH {DATED_SALES_CTE},
u AS (SELECT sale_day AS d, price AS s, CAST(NULL AS DECIMAL(18,2)) AS e FROM dated
      UNION ALL
      SELECT expense_date, NULL, amount FROM expense_records)
SELECT CAST(year(d) AS INTEGER) AS Year, CAST(month(d) AS INTEGER) AS Month,
       CAST(COALESCE(SUM(s), 0) AS DECIMAL(28,2)) AS Total_Sales,
       CAST(COALESCE(SUM(e), 0) AS DECIMAL(28,2)) AS Total_Expenses,
       CAST(COALESCE(SUM(s), 0) - COALESCE(SUM(e), 0) AS DECIMAL(29,2)) AS Net
FROM u WHERE d IS NOT NULL GROUP BY 1, 2
"""


def late_sales(spark: SparkSession, tables_dir: str, max_days: int = 14) -> DataFrame:
    """Sale rows received more than ``max_days`` after their sale day."""
    return ops.late_arrivals(_sales(spark, tables_dir), max_days)


LATE_SALES_SQL = f"""
WITH {DATED_SALES_CTE}
SELECT transaction_id, sale_day, received_at,
       CAST(CAST(timezone('UTC', received_at) AS DATE) - sale_day AS INTEGER) AS days_late
FROM dated
WHERE sale_day IS NOT NULL AND CAST(timezone('UTC', received_at) AS DATE) - sale_day > 14
"""


def current_monthly_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly sales over the current version of each sale.

    Re-delivered copies collapse and a later correction replaces the earlier
    version of its transaction (as the current-sales merge keeps them), so
    the totals are not inflated by repeats the way the raw report is.
    """
    return ops.monthly_sales_by_year(latest_per_key(_sales(spark, tables_dir)))


CURRENT_MONTHLY_SALES_SQL = f"""
WITH cur AS ({LATEST_SALES_SQL}),
dated AS (SELECT *, {SALE_DAY_SQL} AS sale_day FROM cur)
SELECT CAST(year(sale_day) AS INTEGER) AS Year, CAST(month(sale_day) AS INTEGER) AS Month,
       CAST(SUM(price) AS DECIMAL(28,2)) AS Total_Sales, COUNT(*) AS sale_rows
FROM dated GROUP BY 1, 2
"""


def returns_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Returned units and value per product and calendar month."""
    return ops.returns_by_product_month(_sales(spark, tables_dir))


RETURNS_BY_PRODUCT_SQL = f"""
WITH {DATED_SALES_CTE}
SELECT product_name AS Product_Name, CAST(year(sale_day) AS INTEGER) AS Year,
       CAST(month(sale_day) AS INTEGER) AS Month, COUNT(*) AS returned_rows,
       CAST(-SUM(quantity) AS BIGINT) AS returned_units,
       CAST(SUM(price) AS DECIMAL(28,2)) AS Returned_Value
FROM dated WHERE quantity < 0 GROUP BY 1, 2, 3
"""


def sales_price_outliers(spark: SparkSession, tables_dir: str,
                         factor: float = 20.0) -> DataFrame:
    """Sale rows priced more than ``factor`` times their product's median price."""
    return quality.price_outliers(_sales(spark, tables_dir), factor)


def fleet_customer_share(spark: SparkSession, tables_dir: str, n: int = 12) -> DataFrame:
    """Share of each calendar month's sales bought by its ``n`` largest customers."""
    return ops.top_customer_share_by_month(_sales(spark, tables_dir), n)


FLEET_CUSTOMER_SHARE_SQL = f"""
WITH {DATED_SALES_CTE},
c AS (SELECT CAST(year(sale_day) AS INTEGER) AS Year, CAST(month(sale_day) AS INTEGER) AS Month,
             customer_id, SUM(price) AS v
      FROM dated WHERE sale_day IS NOT NULL GROUP BY 1, 2, 3 HAVING SUM(price) IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY Year, Month ORDER BY v DESC, customer_id) AS rk
      FROM c),
t AS (SELECT Year, Month, CAST(SUM(v) AS DECIMAL(38,2)) AS top FROM r WHERE rk <= 12 GROUP BY 1, 2),
m AS (SELECT CAST(year(sale_day) AS INTEGER) AS Year, CAST(month(sale_day) AS INTEGER) AS Month,
             CAST(SUM(price) AS DECIMAL(28,2)) AS Total_Sales
      FROM dated WHERE sale_day IS NOT NULL GROUP BY 1, 2)
SELECT m.Year, m.Month, m.Total_Sales, t.top AS Top_Customers_Sales,
       CASE WHEN m.Total_Sales <> 0 THEN CAST(t.top AS DOUBLE) / CAST(m.Total_Sales AS DOUBLE)
       END AS Top_Share
FROM m LEFT JOIN t ON m.Year = t.Year AND m.Month = t.Month
"""


def category_mix_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored category's share of every calendar month's sales value."""
    return ops.category_mix_by_month(_sales(spark, tables_dir))


CATEGORY_MIX_BY_MONTH_SQL = f"""
WITH {DATED_SALES_CTE},
c AS (SELECT CAST(year(sale_day) AS INTEGER) AS Year, CAST(month(sale_day) AS INTEGER) AS Month,
             product_category AS Product_Category,
             CAST(SUM(price) AS DECIMAL(28,2)) AS Total_Sales
      FROM dated WHERE sale_day IS NOT NULL GROUP BY 1, 2, 3)
SELECT Year, Month, Product_Category, Total_Sales,
       CASE WHEN Total_Sales IS NULL OR SUM(Total_Sales) OVER (PARTITION BY Year, Month) = 0
            THEN NULL
            ELSE CAST(Total_Sales AS DOUBLE)
                 / CAST(SUM(Total_Sales) OVER (PARTITION BY Year, Month) AS DOUBLE) END
       AS Month_Share
FROM c
"""
