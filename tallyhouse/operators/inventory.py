"""Stock reports over ``inventory_counts``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.bands import (
    CATEGORY_LIMITS,
    ITEM_LIMITS,
    category_band,
    item_band,
)
from tallyhouse.operators.sales import DAY, dated


def inventory_levels(inventory: DataFrame, low: int = CATEGORY_LIMITS[0],
                     high: int = CATEGORY_LIMITS[1]) -> DataFrame:
    """Total quantity per stored category, banded with the category limits."""
    totals = inventory.groupBy(F.col("product_category").alias("Product_Category")).agg(
        F.sum("quantity").cast("bigint").alias("Total_Quantity")
    )
    return totals.withColumn("Stock_Level", category_band("Total_Quantity", low, high))


def product_inventory_levels(inventory: DataFrame) -> DataFrame:
    """The inventory rows as stored, stored label unchanged."""
    return inventory.select("product_category", "product_name", "quantity", "stock_level")


def item_stock_levels(inventory: DataFrame, low: int = ITEM_LIMITS[0],
                      high: int = ITEM_LIMITS[1]) -> DataFrame:
    """Each inventory row with its quantity banded by the product limits."""
    return inventory.select("product_category", "product_name", "quantity",
                            item_band("quantity", low, high).alias("band"))


def category_stock_levels(inventory: DataFrame, low: int = CATEGORY_LIMITS[0],
                          high: int = CATEGORY_LIMITS[1]) -> DataFrame:
    """Each inventory row with its quantity banded by the category limits."""
    return inventory.select("product_name", "quantity",
                            category_band("quantity", low, high).alias("band"))


def stock_label_audit(inventory: DataFrame, low: int = ITEM_LIMITS[0],
                      high: int = ITEM_LIMITS[1]) -> DataFrame:
    """Rows whose stored label differs (exactly, NULL-safe) from the quantity's band."""
    expected = item_band("quantity", low, high)
    return (
        inventory.select("product_category", "product_name", "quantity", "stock_level",
                         expected.alias("expected_level"))
        .where(~F.col("stock_level").eqNullSafe(F.col("expected_level")))
    )


def stock_level_counts(inventory: DataFrame) -> DataFrame:
    """Rows and total quantity per stored (category, label)."""
    return inventory.groupBy("product_category", "stock_level").agg(
        F.count(F.lit(1)).alias("inventory_rows"),
        F.sum("quantity").cast("bigint").alias("Total_Quantity"),
    )


def counted_stock(inventory: DataFrame) -> DataFrame:
    """Total counted stock per product name; NULL names are left out."""
    return (inventory.where(F.col("product_name").isNotNull())
            .groupBy("product_name")
            .agg(F.sum("quantity").cast("bigint").alias("stock_quantity")))


def product_stock_vs_sold(inventory: DataFrame, sales: DataFrame) -> DataFrame:
    """Counted stock per stocked product name next to the units sold under that name.

    Both sides are aggregated to one row per name before the join, so the
    hot product's many sale rows are combined map-side and the join sees
    one row per name on each side.
    """
    stock = counted_stock(inventory)
    sold = (sales.where(F.col("product_name").isNotNull())
            .groupBy("product_name")
            .agg(F.sum("quantity").cast("bigint").alias("_sold")))
    return stock.join(sold, "product_name", "left").select(
        "product_name", "stock_quantity",
        F.coalesce(F.col("_sold"), F.lit(0).cast("bigint")).alias("units_sold"),
    )


def restock_candidates(inventory: DataFrame, sales: DataFrame, last_day,
                       days: int = 30, low: int = ITEM_LIMITS[0],
                       high: int = ITEM_LIMITS[1]) -> DataFrame:
    """Stocked products whose counted stock bands LOW but that sold in the recent window.

    Stock per product name is summed as in :func:`product_stock_vs_sold`;
    recent units are the units of sale rows whose sale day falls in the
    ``days`` days ending at ``last_day``.  Both sides are aggregated to one
    row per name before the join.
    """
    stock = (inventory.where(F.col("product_name").isNotNull())
             .groupBy("product_name")
             .agg(F.sum("quantity").cast("bigint").alias("stock_quantity"))
             .where(item_band("stock_quantity", low, high) == "LOW"))
    first_day = F.date_sub(F.lit(last_day), days - 1)
    in_window = (F.col(DAY) >= first_day) & (F.col(DAY) <= F.lit(last_day))
    recent = (dated(sales, "product_name", "quantity")
              .groupBy("product_name")
              .agg(F.sum(F.when(in_window, F.col("quantity"))).cast("bigint").alias("recent_units"))
              .where(F.col("recent_units") > 0))
    return stock.join(recent, "product_name").select(
        "product_name", "stock_quantity", "recent_units")
