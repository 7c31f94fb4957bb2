"""Customers grouped by how recently, how often and for how much they bought."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.clean import valid_sales
from tallyhouse.operators.joins import materialized
from tallyhouse.operators.sales import DAY, dated

_MEASURES = ("days_since", "purchases", "Total_Price")


def customer_values(sales: DataFrame) -> DataFrame:
    """Per customer: days_since the last purchase, purchases and Total_Price.

    Only valid sales with a sale day count.  days_since runs to the latest sale day of all
    customers.  Rows without a customer are left out.
    """
    bought = materialized(
        dated(valid_sales(sales), "customer_id", "price")
        .groupBy("customer_id")
        .agg(F.max(DAY).alias("last_day"), F.count(DAY).alias("purchases"),
             F.sum(F.when(F.col(DAY).isNotNull(), F.col("price"))).alias("total"))
        .where("purchases > 0 and customer_id is not null"),
        "customers")
    latest = bought.agg(F.max("last_day")).first()[0]
    return bought.select(
        "customer_id", F.date_diff(F.lit(latest).cast("date"), "last_day").alias("days_since"),
        "purchases", F.coalesce("total", F.lit(0)).cast("decimal(28,2)").alias("Total_Price"))


def segment_customers(sales: DataFrame, k: int = 5, starts: int = 5) -> DataFrame:
    """Adds each customer's segment, 1 to ``k``, to :func:`customer_values`.

    Customers are compared by the logarithms of the three values, scaled to equal spread; a
    value that all customers share is ignored.  K-means runs from ``starts`` choices of first
    centres, and the grouping with the closest customers is taken.  With fewer different
    customers than ``k`` there are fewer segments.
    """
    customers = customer_values(sales)
    logs = {name: F.log1p(F.greatest(F.col(name).cast("double"), F.lit(0.0)))
            for name in _MEASURES}
    spread = customers.agg(*[
        F.struct(F.avg(log).alias("mean"), F.stddev_pop(log).alias("width"),
                 (F.min(log) < F.max(log)).alias("differs")).alias(name)
        for name, log in logs.items()]).first()
    used = [name for name in _MEASURES if spread[name].differs]
    if not used:
        return customers.withColumn("segment", F.lit(1))
    scaled = customers.select("*", *[
        ((logs[name] - spread[name].mean) / spread[name].width).alias(f"_{name}")
        for name in used])
    points = materialized(
        VectorAssembler(inputCols=[f"_{name}" for name in used], outputCol="_point")
        .transform(scaled).drop(*[f"_{name}" for name in used]), "customer-points")
    models = [KMeans(k=k, seed=seed, maxIter=50, featuresCol="_point", predictionCol="_nearest")
              .fit(points) for seed in range(starts)]
    best = min(models, key=lambda model: model.summary.trainingCost)
    return best.transform(points).select(
        "customer_id", *_MEASURES, (F.col("_nearest") + 1).alias("segment"))
