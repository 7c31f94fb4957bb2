"""Queries that steer which products are ordered and kept in store."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import clean, combined, forecast, products
from tallyhouse.plans import files
from tallyhouse.sources.tables import read_table


def forecast_category_units(spark: SparkSession, tables_dir: str,
                            as_of: date | str = "2025-10-01") -> DataFrame:
    """Each category's forecast units for the three months from ``as_of``, next to those sold."""
    day = date.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    return forecast.forecast_category_units(read_table(spark, tables_dir, "vehicle_sales"), day)


def profit_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales of each category and month, less its part of the month's expenses."""
    sales, catalog, inventory, expenses = (
        read_table(spark, tables_dir, name)
        for name in ("vehicle_sales", "product_catalog", "inventory_counts", "expense_records"))
    judged = clean.judged_sales(sales, catalog, inventory).where("size(missing) = 0")
    return combined.profit_by_category(judged, expenses)


PROFIT_BY_CATEGORY_SQL = f"""
WITH sold AS (SELECT category_key, CAST(year(sale_day) AS INTEGER) AS Year,
                     CAST(month(sale_day) AS INTEGER) AS Month, SUM(price) AS total
              FROM ({files.BUILD_CLEAN_SALES_SQL}) GROUP BY ALL),
     spent AS (SELECT CAST(year(expense_date) AS INTEGER) AS Year,
                      CAST(month(expense_date) AS INTEGER) AS Month, SUM(amount) AS spent
               FROM (SELECT DISTINCT expense_id, expense_date, amount FROM expense_records
                     WHERE expense_date IS NOT NULL AND amount IS NOT NULL) GROUP BY ALL),
     cents AS (SELECT sold.*, CAST(greatest(total, 0) * 100 AS HUGEINT) AS part,
                      CAST(COALESCE(spent, 0) * 100 AS HUGEINT) AS costs
               FROM sold LEFT JOIN spent USING (Year, Month)),
     added AS (SELECT *, CAST(SUM(part) OVER (PARTITION BY Year, Month ORDER BY category_key)
                              AS HUGEINT) AS until,
                      CAST(SUM(part) OVER (PARTITION BY Year, Month) AS HUGEINT) AS every
               FROM cents),
     shared AS (SELECT category_key, Year, Month, CAST(total AS DECIMAL(28,2)) AS Total_Sales,
                       CAST(CASE WHEN every > 0 THEN costs * until // every
                                     - costs * (until - part) // every ELSE 0 END
                            AS DECIMAL(28,2)) / 100 AS share, every
                FROM added)
SELECT category_key, Year, Month, Total_Sales, CAST(share AS DECIMAL(28,2)) AS Expense_Share,
       CAST(Total_Sales - CAST(share AS DECIMAL(28,2)) AS DECIMAL(29,2)) AS Profit
FROM shared
UNION ALL
SELECT NULL, Year, Month, 0, CAST(spent AS DECIMAL(28,2)), CAST(-spent AS DECIMAL(29,2))
FROM spent WHERE NOT EXISTS (SELECT 1 FROM shared WHERE shared.Year = spent.Year
                             AND shared.Month = spent.Month AND every > 0)
"""


def product_abc_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every product's sales value, stock and class A, B or C by share of the value."""
    return products.product_abc_classes(read_table(spark, tables_dir, "vehicle_sales"),
                                        read_table(spark, tables_dir, "inventory_counts"))


PRODUCT_ABC_CLASSES_SQL = """
WITH sold AS (SELECT product_name, SUM(price) AS value FROM vehicle_sales
              WHERE product_name IS NOT NULL GROUP BY 1),
     stocked AS (SELECT product_name, SUM(quantity) AS stock FROM inventory_counts
                 WHERE product_name IS NOT NULL GROUP BY 1),
     ranked AS (SELECT product_name,
                       COALESCE(SUM(value) OVER (ORDER BY value DESC, product_name
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before,
                       SUM(value) OVER () AS everything
                FROM sold WHERE value > 0)
SELECT COALESCE(sold.product_name, stocked.product_name) AS product_name,
       CAST(value AS DECIMAL(28,2)) AS Total_Price, CAST(stock AS BIGINT) AS stock_quantity,
       CASE WHEN before * 100 < everything * 80 THEN 'A'
            WHEN before * 100 < everything * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM sold FULL JOIN stocked ON sold.product_name = stocked.product_name
     LEFT JOIN ranked ON ranked.product_name = sold.product_name
"""
