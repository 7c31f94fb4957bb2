"""Data-quality checks over the sales table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup_join


def price_outliers(sales: DataFrame, factor: float = 20.0, accuracy: int = 10000) -> DataFrame:
    """Sale rows whose price exceeds ``factor`` times their product's median price.

    Prices keyed in a hundred times too high stand out this way.  The median
    per product is a mergeable quantile summary (``percentile_approx``,
    combined map-side, so the hot product costs no more than the others).
    Products with a non-positive median have no outliers.
    """
    medians = (
        sales.where(F.col("product_name").isNotNull() & F.col("price").isNotNull())
        .groupBy(F.col("product_name").alias("_product"))
        .agg(F.percentile_approx("price", 0.5, accuracy).alias("median_price"))
        .where(F.col("median_price") > 0)
    )
    joined = lookup_join(sales, medians, ["product_name"], ["_product"], "inner")
    ratio = (F.col("price") / F.col("median_price")).cast("double")
    return joined.where(ratio > factor).select(
        "transaction_id", "received_at", "product_name", "price", "median_price",
        ratio.alias("price_ratio"),
    )
