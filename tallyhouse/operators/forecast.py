"""Forecasts from the sales of past months."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_index
from tallyhouse.functions.text import folded_key
from tallyhouse.operators.sales import by_dated_month, dated

# Months that a forecast looks back on.
PAST_MONTHS = 12
# The part of last year's seasonal swing that is expected again.
SEASON_WEIGHT = 0.5


def forecast_category_units(sales: DataFrame, as_of: date, months: int = 3) -> DataFrame:
    """Units that each category will sell in the ``months`` from ``as_of`` (a month's first day).

    The forecast is the category's mean of the twelve months before, moved half as far
    as the same month of last year lay above or below that year's mean over all
    categories.  Small categories have too little data for a season of their own.
    It uses only sales before ``as_of``, is never negative, and is 0 for a category
    without recent sales.

    Categories are trimmed and lower-cased; rows without a category or a readable day are
    left out.  Returns category_key, Year, Month, Forecast_Units and Actual_Units (units
    sold in that month, 0 if none), for each category sold before ``as_of``.
    """
    if as_of.day != 1:
        raise ValueError(f"{as_of} is not the first day of a month")
    start = as_of.year * 12 + as_of.month - 1
    named = dated(sales, "product_category", "quantity").withColumn(
        "category_key", folded_key("product_category"))
    monthly = by_dated_month(
        named, F.coalesce(F.sum("quantity"), F.lit(0)).alias("units"), keys=("category_key",)
    ).where("category_key is not null").select(
        "category_key", (month_index("Year", "Month") - start).alias("ahead"), "units")

    # From here on there is one row per category and month.
    recent = F.col("ahead").between(-PAST_MONTHS, -1)
    ahead = F.explode(F.sequence(F.lit(0), F.lit(months - 1))).alias("ahead")
    level = (monthly.where("ahead < 0").groupBy("category_key")
             .agg((F.coalesce(F.sum(F.when(recent, F.col("units"))), F.lit(0)) / PAST_MONTHS)
                  .alias("level"))
             .select("category_key", "level", ahead))
    year = Window.partitionBy()
    season = (monthly.where(recent).groupBy("ahead").agg(F.sum("units").alias("units"))
              .select((F.col("ahead") + PAST_MONTHS).alias("ahead"),
                      F.try_divide(F.col("units") * PAST_MONTHS, F.sum("units").over(year))
                      .alias("season")))
    actual = monthly.where(F.col("ahead").between(0, months - 1))
    swing = 1 + SEASON_WEIGHT * (F.coalesce("season", F.lit(1.0)) - 1)
    month = F.col("ahead") + start
    return (level.join(season, "ahead", "left").join(actual, ["category_key", "ahead"], "left")
            .select("category_key",
                    F.floor(month / 12).cast("int").alias("Year"),
                    (month % 12 + 1).cast("int").alias("Month"),
                    F.greatest(F.col("level") * swing, F.lit(0.0)).alias("Forecast_Units"),
                    F.coalesce("units", F.lit(0)).cast("bigint").alias("Actual_Units")))
