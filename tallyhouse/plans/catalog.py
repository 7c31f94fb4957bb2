"""Catalogue queries over ``product_catalog`` (with sales and stock counts)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import catalog as ops
from tallyhouse.sources.tables import read_table


def flatten_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per (category, position, product) of the catalogue lists."""
    return ops.flatten_catalog(read_table(spark, tables_dir, "product_catalog"))


FLATTEN_CATALOG_SQL = """
SELECT product_category, CAST(i - 1 AS INTEGER) AS position, products[i] AS product_name
FROM (SELECT product_category, products, generate_subscripts(products, 1) AS i
      FROM product_catalog)
"""


def assign_product(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Each sale row with a product drawn uniformly from its category's catalogue list."""
    return ops.assign_product(
        read_table(spark, tables_dir, "vehicle_sales"),
        read_table(spark, tables_dir, "product_catalog"),
        seed,
    )


def sales_catalog_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sale rows whose (category, product) is in neither the catalogue nor the stock counts."""
    return ops.sales_off_catalog(
        read_table(spark, tables_dir, "vehicle_sales"),
        read_table(spark, tables_dir, "product_catalog"),
        read_table(spark, tables_dir, "inventory_counts"),
    )


SALES_CATALOG_CHECK_SQL = """
WITH known AS (
    SELECT product_category, unnest(products) AS product_name FROM product_catalog
    UNION
    SELECT product_category, product_name FROM inventory_counts)
SELECT s.transaction_id, s.received_at, s.product_category, s.product_name
FROM vehicle_sales s
WHERE NOT EXISTS (SELECT 1 FROM known k
                  WHERE k.product_category = s.product_category
                    AND k.product_name = s.product_name)
"""
