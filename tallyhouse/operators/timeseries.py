"""Month-to-month views over a small table of monthly totals.

The inputs here are already aggregated to one row per calendar month, so the
ordered windows below run over a few dozen rows per year of data, not over
the raw table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_index


def running_total(monthly: DataFrame, value: str = "Total_Sales",
                  out: str = "Running_Total") -> DataFrame:
    """Adds the sum of ``value`` over this and all earlier (Year, Month) rows."""
    w = (Window.orderBy("Year", "Month")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return monthly.withColumn(out, F.sum(value).over(w))


def previous_month_change(monthly: DataFrame, value: str = "Total_Sales",
                          previous: str = "Previous_Total",
                          change: str = "Change") -> DataFrame:
    """Adds the value of the immediately preceding calendar month and the change.

    The previous value is NULL when the preceding calendar month has no row,
    even if an earlier month does.
    """
    idx = month_index(F.col("Year"), F.col("Month"))
    w = Window.orderBy("Year", "Month")
    prev_idx = F.lag(idx).over(w)
    prev_val = F.lag(value).over(w)
    with_prev = monthly.withColumn(
        previous, F.when(prev_idx == idx - 1, prev_val)
    )
    return with_prev.withColumn(change, F.col(value) - F.col(previous))
