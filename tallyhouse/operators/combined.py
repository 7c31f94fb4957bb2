"""Reports that combine sales and expenses."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import calendar_month, calendar_year, sale_day
from tallyhouse.operators.latest import latest_per_key
from tallyhouse.operators.sales import by_dated_month

_MONEY = "decimal(18,2)"


def monthly_net_result(sales: DataFrame, expenses: DataFrame) -> DataFrame:
    """Sales, expenses and net result per calendar (Year, Month).

    Both tables are projected to (day, sales amount, expense amount) and
    unioned, then aggregated once: one exchange of partial sums, no join.
    Rows without a date are left out; a side with nothing in a month is 0.00.
    Both projections name the day ``_day``, as
    :func:`tallyhouse.operators.sales.by_dated_month` expects.
    """
    s = sales.select(sale_day("sale_date").alias("_day"),
                     F.col("price").cast(_MONEY).alias("_s"),
                     F.lit(None).cast(_MONEY).alias("_e"))
    e = expenses.select(F.col("expense_date").alias("_day"),
                        F.lit(None).cast(_MONEY).alias("_s"),
                        F.col("amount").cast(_MONEY).alias("_e"))
    zero = F.lit(0).cast("decimal(28,2)")
    totals = by_dated_month(
        s.unionByName(e),
        F.coalesce(F.sum("_s"), zero).alias("Total_Sales"),
        F.coalesce(F.sum("_e"), zero).alias("Total_Expenses"),
    )
    return totals.withColumn("Net", F.col("Total_Sales") - F.col("Total_Expenses"))


def profit_by_category(clean_sales: DataFrame, expenses: DataFrame) -> DataFrame:
    """Sales of each category and month, less its part of the month's expenses.

    ``clean_sales`` has category_key, price and sale_day.  Expenses with an amount and a date
    count, refunds included and copies of one expense id once.  The categories of a month
    with positive sales bear them in proportion, in whole cents that add up exactly;
    the others bear nothing.  Expenses of a month without such a category stand in a
    row of their own, with a NULL category_key.

    Returns category_key, Year, Month, Total_Sales, Expense_Share and Profit.
    """
    month = ["Year", "Month"]
    sold = clean_sales.groupBy(
        "category_key", calendar_year("sale_day").alias("Year"),
        calendar_month("sale_day").alias("Month"),
    ).agg(F.sum("price").cast("decimal(28,2)").alias("Total_Sales"))
    spent = latest_per_key(
        expenses.select("expense_id", "expense_date", "amount")
        .where("expense_date is not null and amount is not null"),
        "expense_id", ("expense_date", "amount"),
    ).groupBy(
        calendar_year("expense_date").alias("Year"), calendar_month("expense_date").alias("Month")
    ).agg(F.sum("amount").cast("decimal(28,2)").alias("spent"))

    # From here on there is one row per category and month.  A category bears what the sum of
    # expenses has grown by, in whole cents, when its sales are added to those before it.
    of_month = Window.partitionBy(*month)
    so_far = of_month.orderBy("category_key").rowsBetween(Window.unboundedPreceding, 0)
    cents = {
        "part": F.greatest("Total_Sales", F.lit(0)), "spent": F.coalesce("spent", F.lit(0))}
    shared = (
        sold.join(spent, month, "left")
        .withColumns({name: (value * 100).cast("decimal(18,0)") for name, value in cents.items()})
        .withColumns({"until": F.sum("part").over(so_far).cast("decimal(18,0)"),
                      "every": F.sum("part").over(of_month).cast("decimal(18,0)")})
    )
    share = F.expr(
        "if(every > 0, spent * until div every - spent * (until - part) div every, 0)")
    bearers = shared.select(
        "category_key", *month, "Total_Sales",
        (share.cast("decimal(26,0)") / 100).cast("decimal(28,2)").alias("Expense_Share"))
    unborne = spent.join(shared.where("every > 0").select(*month).distinct(), month, "left_anti")
    alone = unborne.select(
        F.lit(None).cast("string").alias("category_key"), *month,
        F.lit(0).cast("decimal(28,2)").alias("Total_Sales"), F.col("spent").alias("Expense_Share"))
    return bearers.union(alone).withColumn(
        "Profit", (F.col("Total_Sales") - F.col("Expense_Share")).cast("decimal(29,2)"))
