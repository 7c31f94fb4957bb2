"""Stock queries over ``inventory_counts`` (and ``vehicle_sales`` for units sold)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators import inventory as ops
from tallyhouse.operators.sales import dated
from tallyhouse.plans.sql_parts import DATED_SALES_CTE
from tallyhouse.sources.tables import read_table


def _inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "inventory_counts")


def inventory_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total stock per stored category with its band (published as inventory_levels)."""
    return ops.inventory_levels(_inventory(spark, tables_dir))


INVENTORY_LEVELS_SQL = """
WITH t AS (SELECT product_category AS Product_Category,
                  CAST(SUM(quantity) AS BIGINT) AS Total_Quantity
           FROM inventory_counts GROUP BY 1)
SELECT Product_Category, Total_Quantity,
       CASE WHEN Total_Quantity < 100 THEN 'LOW' WHEN Total_Quantity > 250 THEN 'HIGH'
            WHEN Total_Quantity IS NOT NULL THEN 'MEDIUM' END AS Stock_Level
FROM t
"""


def product_inventory_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The inventory rows as stored (published as product_inventory_levels)."""
    return ops.product_inventory_levels(_inventory(spark, tables_dir))


PRODUCT_INVENTORY_LEVELS_SQL = """
SELECT product_category, product_name, quantity, stock_level FROM inventory_counts
"""


def item_stock_level(spark: SparkSession, tables_dir: str, low: int = 10,
                     high: int = 50) -> DataFrame:
    """Each product's stock banded with the product limits (default 10 and 50)."""
    return ops.item_stock_levels(_inventory(spark, tables_dir), low, high)


ITEM_STOCK_LEVEL_SQL = """
SELECT product_category, product_name, quantity,
       CASE WHEN quantity < 10 THEN 'LOW' WHEN quantity > 50 THEN 'HIGH'
            WHEN quantity IS NOT NULL THEN 'MEDIUM' END AS band
FROM inventory_counts
"""


def category_stock_level(spark: SparkSession, tables_dir: str, low: int = 100,
                         high: int = 250) -> DataFrame:
    """Each stock quantity banded with the category limits (default 100 and 250)."""
    return ops.category_stock_levels(_inventory(spark, tables_dir), low, high)


CATEGORY_STOCK_LEVEL_SQL = """
SELECT product_name, quantity,
       CASE WHEN quantity < 100 THEN 'LOW' WHEN quantity > 250 THEN 'HIGH'
            WHEN quantity IS NOT NULL THEN 'MEDIUM' END AS band
FROM inventory_counts
"""


def stock_label_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inventory rows whose stored label disagrees with their quantity's band."""
    return ops.stock_label_audit(_inventory(spark, tables_dir))


STOCK_LABEL_AUDIT_SQL = """
WITH b AS (SELECT *, CASE WHEN quantity < 10 THEN 'LOW' WHEN quantity > 50 THEN 'HIGH'
                          WHEN quantity IS NOT NULL THEN 'MEDIUM' END AS expected_level
           FROM inventory_counts)
SELECT product_category, product_name, quantity, stock_level, expected_level
FROM b WHERE stock_level IS DISTINCT FROM expected_level
"""


def stock_level_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inventory rows and stock per stored category and stored label."""
    return ops.stock_level_counts(_inventory(spark, tables_dir))


STOCK_LEVEL_COUNTS_SQL = """
SELECT product_category, stock_level, COUNT(*) AS inventory_rows,
       CAST(SUM(quantity) AS BIGINT) AS Total_Quantity
FROM inventory_counts GROUP BY 1, 2
"""


def product_stock_vs_sold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counted stock per stocked product next to the units sold under its name."""
    return ops.product_stock_vs_sold(
        _inventory(spark, tables_dir), read_table(spark, tables_dir, "vehicle_sales")
    )


PRODUCT_STOCK_VS_SOLD_SQL = """
WITH s AS (SELECT product_name, CAST(SUM(quantity) AS BIGINT) AS stock_quantity
           FROM inventory_counts WHERE product_name IS NOT NULL GROUP BY 1),
u AS (SELECT product_name, CAST(SUM(quantity) AS BIGINT) AS sold
      FROM vehicle_sales WHERE product_name IS NOT NULL GROUP BY 1)
SELECT s.product_name, s.stock_quantity, CAST(COALESCE(u.sold, 0) AS BIGINT) AS units_sold
FROM s LEFT JOIN u ON s.product_name = u.product_name
"""


def restock_candidates(spark: SparkSession, tables_dir: str, days: int = 30) -> DataFrame:
    """Stocked products with LOW counted stock that sold units in the last ``days`` days
    of sales (ending at the latest sale day in the data)."""
    sales = read_table(spark, tables_dir, "vehicle_sales")
    last_day = dated(sales).agg(F.max("_day")).first()[0]
    return ops.restock_candidates(_inventory(spark, tables_dir), sales, last_day, days)


RESTOCK_CANDIDATES_SQL = f"""
WITH {DATED_SALES_CTE},
s AS (SELECT product_name, CAST(SUM(quantity) AS BIGINT) AS stock_quantity
      FROM inventory_counts WHERE product_name IS NOT NULL GROUP BY 1
      HAVING SUM(quantity) < 10),
w AS (SELECT MAX(sale_day) AS last_day FROM dated),
r AS (SELECT product_name,
             CAST(SUM(CASE WHEN sale_day BETWEEN w.last_day - INTERVAL 29 DAY AND w.last_day
                           THEN quantity END) AS BIGINT) AS recent_units
      FROM dated, w WHERE product_name IS NOT NULL GROUP BY 1)
SELECT s.product_name, s.stock_quantity, r.recent_units
FROM s JOIN r ON s.product_name = r.product_name
WHERE r.recent_units > 0
"""
