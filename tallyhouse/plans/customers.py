"""Queries about customers: what they buy together, when they come back, what to offer them."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import baskets, cohorts, recommend, segments
from tallyhouse.plans.sql_parts import DATED_SALES_CTE
from tallyhouse.sources.tables import read_table


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product pairs that at least 1% of all buyers bought both, with their lift."""
    return baskets.products_bought_together(read_table(spark, tables_dir, "vehicle_sales"))


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH bought AS (SELECT DISTINCT customer_id, product_name FROM vehicle_sales
                WHERE product_name IS NOT NULL),
     buyers AS (SELECT COUNT(DISTINCT customer_id) AS n FROM bought),
     products AS (SELECT product_name, COUNT(*) AS customers FROM bought GROUP BY 1),
     pairs AS (SELECT a.product_name AS product_a, b.product_name AS product_b,
                      COUNT(*) AS pair_customers
               FROM bought a JOIN bought b
                 ON a.customer_id = b.customer_id AND a.product_name < b.product_name
               GROUP BY 1, 2)
SELECT product_a, product_b, pair_customers, a.customers AS customers_a,
       b.customers AS customers_b,
       CAST(pair_customers AS DOUBLE) * n / (CAST(a.customers AS DOUBLE) * b.customers) AS Lift
FROM pairs JOIN products a ON a.product_name = product_a
     JOIN products b ON b.product_name = product_b, buyers
WHERE pair_customers * 100 >= n
"""


def customer_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active customers per month of first purchase and month since then."""
    return cohorts.customer_cohort_retention(read_table(spark, tables_dir, "vehicle_sales"))


CUSTOMER_COHORT_RETENTION_SQL = f"""
WITH {DATED_SALES_CTE},
     active AS (SELECT DISTINCT customer_id, date_trunc('month', sale_day) AS active_month
                FROM dated WHERE sale_day IS NOT NULL),
     placed AS (SELECT *, MIN(active_month) OVER (PARTITION BY customer_id) AS first_month
                FROM active),
     sizes AS (SELECT first_month, COUNT(DISTINCT customer_id) AS size FROM placed GROUP BY 1)
SELECT CAST(first_month AS DATE) AS cohort_month,
       CAST(date_diff('month', first_month, active_month) AS INTEGER) AS months_since,
       size AS cohort_customers, COUNT(*) AS active_customers, COUNT(*) / size AS Retention
FROM placed JOIN sizes USING (first_month)
GROUP BY first_month, active_month, size
"""


def recommend_products(spark: SparkSession, tables_dir: str, as_of: date | str = "2025-10-01",
                       n: int = 5) -> DataFrame:
    """The products that each customer is most likely to buy next, best first."""
    day = date.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    return recommend.recommend_products(read_table(spark, tables_dir, "vehicle_sales"), day, n)


def segment_customers(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """All customers in segments of similar buying behaviour."""
    return segments.segment_customers(read_table(spark, tables_dir, "vehicle_sales"), k)
