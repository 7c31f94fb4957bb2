"""Products that a customer may want next."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.baskets import products_bought_together
from tallyhouse.operators.joins import lookup_join, materialized
from tallyhouse.operators.prefix import total_before
from tallyhouse.operators.sales import DAY, dated

# A product's chance among the buyers of another is judged as if this many average
# customers had bought the other one too, so that few buyers say little.
AVERAGE_BUYERS = 100


def recommend_products(sales: DataFrame, as_of: date, n: int = 5) -> DataFrame:
    """The ``n`` products that each customer is most likely to buy, of those not bought yet.

    Learns from the sales before ``as_of`` alone.  A product's chance is the share of customers
    who bought it, or its share among the buyers of a product that the customer has, if
    that is greater; equal chances are ordered by name.  Returns customer_id, Rank and
    product_name, with fewer rows for customers who have nearly everything.

    A customer with ``b`` products is offered the ``n + b`` most bought ones, since at most ``b``
    of these can fall away, and those that go with their own products.  So the work grows
    with the purchases, not with customers times products.
    """
    bought = materialized(
        dated(sales, "customer_id", "product_name")
        .where((F.col(DAY) < F.lit(as_of)) & F.col("product_name").isNotNull()
               & F.col("customer_id").isNotNull())
        .select("customer_id", "product_name").distinct(), "purchases")
    customers = bought.groupBy("customer_id").agg(F.count(F.lit(1)).alias("products"))
    everyone = customers.count()
    popular = total_before(
        bought.groupBy("product_name").agg(F.count(F.lit(1)).alias("buyers"))
        .withColumn("one", F.lit(1).cast("bigint")),
        "one", [F.desc("buyers"), F.col("product_name")], "place",
    ).select(F.col("product_name").alias("offered"), F.col("place").alias("at"),
             (F.col("buyers") / F.lit(max(everyone, 1))).alias("chance"))
    places = customers.select("customer_id", F.explode(F.sequence(
        F.lit(0).cast("bigint"), F.col("products") + n - 1)).alias("place"))
    often_bought = lookup_join(places, popular, ["place"], ["at"], "inner").select(
        "customer_id", "offered", "chance")
    go_together = lookup_join(bought, _chances(bought, everyone), ["product_name"], ["owned"],
                              "inner").select("customer_id", "offered", "chance")
    owned = bought.select("customer_id", F.col("product_name").alias("offered"),
                          F.lit(None).cast("double").alias("chance"))
    best_first = Window.partitionBy("customer_id").orderBy(F.desc("chance"), "offered")
    return (
        often_bought.unionAll(go_together).withColumn("has", F.lit(False))
        .unionAll(owned.withColumn("has", F.lit(True)))
        .groupBy("customer_id", "offered")
        .agg(F.max("chance").alias("chance"), F.max("has").alias("has"))
        .where(~F.col("has"))
        .withColumn("Rank", F.row_number().over(best_first))
        .where(F.col("Rank") <= n)
        .select("customer_id", "Rank", F.col("offered").alias("product_name")))


def _chances(bought: DataFrame, everyone: int) -> DataFrame:
    """How likely the buyers of product ``owned`` are to buy ``offered``, for frequent pairs."""
    pairs = products_bought_together(bought)
    both_ways = pairs.select(
        F.col("product_a").alias("owned"), F.col("product_b").alias("offered"),
        "pair_customers", F.col("customers_a").alias("owners"),
        F.col("customers_b").alias("buyers"),
    ).unionAll(pairs.select("product_b", "product_a", "pair_customers", "customers_b",
                            "customers_a"))
    expected = F.col("buyers") / F.lit(max(everyone, 1)) * AVERAGE_BUYERS
    return both_ways.select(
        "owned", "offered", ((F.col("pair_customers") + expected)
                             / (F.col("owners") + AVERAGE_BUYERS)).alias("chance"))
