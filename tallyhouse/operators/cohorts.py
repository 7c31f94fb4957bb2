"""Customers by the month of their first purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_index
from tallyhouse.operators.sales import DAY, dated


def customer_cohort_retention(sales: DataFrame) -> DataFrame:
    """How many customers of each first month are active in each month from it on.

    A customer is active in every month with a dated sale row, returns included.  Returns
    cohort_month (a first day), months_since (0 for the first month itself),
    cohort_customers, active_customers and Retention, their quotient.  Months in
    which nobody of a cohort is active have no row.

    One shuffle by customer: a customer's rows shrink to the set of its months, which is
    no longer than the history.
    """
    days = dated(sales, "customer_id").where("customer_id is not null")
    months = days.groupBy("customer_id").agg(
        F.collect_set(month_index(F.year(DAY), F.month(DAY))).alias("months"))
    active = months.select(F.array_min("months").alias("first"), F.explode("months").alias("month"))
    counts = active.groupBy("first", "month").agg(F.count(F.lit(1)).alias("active_customers"))
    # One row per pair of months from here on.
    cohort = Window.partitionBy("first")
    size = F.max(F.when(F.col("month") == F.col("first"), F.col("active_customers"))).over(cohort)
    return counts.select(
        F.make_date(F.floor(F.col("first") / 12).cast("int"), (F.col("first") % 12 + 1).cast("int"),
                    F.lit(1)).alias("cohort_month"),
        (F.col("month") - F.col("first")).cast("int").alias("months_since"),
        size.alias("cohort_customers"), "active_customers",
        (F.col("active_customers") / size).alias("Retention"))
