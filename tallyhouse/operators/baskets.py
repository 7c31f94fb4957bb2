"""Products that the same customers buy."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup_join, materialized


def products_bought_together(sales: DataFrame, percent: int = 1) -> DataFrame:
    """Pairs of products that at least ``percent`` of all buyers bought both.

    A buyer is a customer with any sale of a named product; how often, when and for how
    much doesn't matter.  Returns product_a and product_b (in binary order),
    pair_customers, customers_a, customers_b and Lift, which is above 1 for products that
    are bought together more often than by chance.

    A product of a frequent pair is frequent itself.  Rare products are dropped before
    customers' products are paired, so even a customer who bought everything
    gives no more pairs than there are pairs of frequent products.
    """
    bought = materialized(
        sales.where("customer_id is not null and product_name is not null")
        .select("customer_id", "product_name")
        .distinct(),
        "bought-products",
    )
    buyers = bought.agg(F.count_distinct("customer_id")).first()[0]
    by_name = Window.orderBy("product_name")
    # At most 100 / percent times the products of an average customer are frequent, so
    # these rows fit one task.
    frequent = materialized(
        bought.groupBy("product_name")
        .agg(F.count(F.lit(1)).alias("customers"))
        .where(F.col("customers") * 100 >= buyers * percent)
        .withColumn("number", F.row_number().over(by_name)),
        "frequent-products",
    )
    numbered = lookup_join(
        bought, frequent.select(F.col("product_name").alias("_name"), "number"),
        ["product_name"], ["_name"], "inner",
    ).select("customer_id", "number")
    first, second = numbered.alias("a"), numbered.alias("b")
    pairs = (
        first.join(second, (F.col("a.customer_id") == F.col("b.customer_id"))
                   & (F.col("a.number") < F.col("b.number")))
        .groupBy(F.col("a.number").alias("a"), F.col("b.number").alias("b"))
        .agg(F.count(F.lit(1)).alias("pair_customers"))
        .where(F.col("pair_customers") * 100 >= buyers * percent)
    )
    for side in "ab":
        named = frequent.select(F.col("number").alias(side),
                                F.col("product_name").alias(f"product_{side}"),
                                F.col("customers").alias(f"customers_{side}"))
        pairs = pairs.join(named, side)
    together = F.col("pair_customers") * F.lit(float(buyers))
    apart = F.col("customers_a").cast("double") * F.col("customers_b")
    return pairs.select("product_a", "product_b", "pair_customers", "customers_a",
                        "customers_b", (together / apart).alias("Lift"))
