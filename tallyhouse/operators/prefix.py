"""Running totals over a whole ordered table of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.joins import materialized


def total_before(table: DataFrame, value: str, order: list[Column], out: str) -> DataFrame:
    """Adds the sum of ``value`` over all rows that come earlier in ``order``.

    A window without a partition key would put the whole table into one task.  Instead the
    rows are dealt into ranges of the order; each range starts at the sum of the ranges
    before it, and totals run within the ranges at the same time.
    The first row gets 0.  Rows that are equal in ``order`` take any order among them.
    """
    ranged = materialized(
        table.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()), "ranges")
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy("_range").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, -1)
    starts = (ranged.groupBy("_range").agg(F.sum(value).alias("_sum"))
              .select("_range", F.sum("_sum").over(earlier).alias("_start")))
    kind = table.schema[value].dataType
    zero = F.lit(0).cast(kind)
    running = F.coalesce(F.sum(value).over(within), zero) + F.coalesce("_start", zero)
    return ranged.join(F.broadcast(starts), "_range").select(
        *table.columns, running.alias(out))
