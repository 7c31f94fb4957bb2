"""Products ranked by what they earn."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.prefix import total_before

_TOTAL = "decimal(28,2)"


def product_abc_classes(sales: DataFrame, inventory: DataFrame,
                        a_percent: int = 80, b_percent: int = 95) -> DataFrame:
    """Every product sold or stocked, with its class by share of sales value.

    Products with a positive Total_Price are ranked by it, largest first, those of equal
    value by name.  A product is 'A' if those before it hold less than ``a_percent`` of
    all their value, 'B' if less than ``b_percent``, else 'C'; all others are 'C'.
    Returns product_name, Total_Price, stock_quantity (NULL where a side has no
    value) and abc_class.

    Sales and stock go through one aggregation instead of a join.
    """
    both = sales.select("product_name", "price", F.lit(None).cast("int").alias("quantity")).union(
        inventory.select("product_name", F.lit(None).cast("decimal(18,2)"), "quantity"))
    totals = both.where("product_name is not null").groupBy("product_name").agg(
        F.sum("price").cast(_TOTAL).alias("Total_Price"),
        F.sum("quantity").cast("bigint").alias("stock_quantity"))
    earning = F.greatest(F.coalesce("Total_Price", F.lit(0)), F.lit(0)).cast(_TOTAL)
    ranked = total_before(totals.withColumn("_value", earning), "_value",
                          [F.col("_value").desc(), F.col("product_name")], "_before")
    everything = ranked.agg(F.sum("_value").cast(_TOTAL).alias("_all"))

    def below(percent: int):
        return (F.col("_value") > 0) & (F.col("_before") * 100 < F.col("_all") * percent)

    return ranked.join(F.broadcast(everything)).select(
        "product_name", "Total_Price", "stock_quantity",
        F.when(below(a_percent), "A").when(below(b_percent), "B").otherwise("C")
        .alias("abc_class"))
