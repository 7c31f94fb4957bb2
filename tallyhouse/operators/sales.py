"""Sales reports over ``vehicle_sales``.

"Sales" is the sum of ``price``; ``price`` is already the amount of the sale
line, so it is never multiplied by ``quantity``.  Every stored row counts,
repeats and corrections included, unless an operator says otherwise.  The
sale day is read from the written ``sale_date`` text (see
:func:`tallyhouse.functions.dates.sale_day`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import (
    calendar_month,
    calendar_year,
    sale_day,
    utc_date,
)
from tallyhouse.functions.text import folded_key


def _zero_money():
    return F.lit(0).cast("decimal(28,2)")


DAY = "_day"


def dated(sales: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of ``sales`` with the sale day computed once, as ``_day``."""
    return sales.select(sale_day("sale_date").alias(DAY), *columns)


def _year_month():
    return calendar_year(DAY).alias("Year"), calendar_month(DAY).alias("Month")


def by_dated_month(rows: DataFrame, *aggs, keys: tuple = ()) -> DataFrame:
    """``aggs`` per (Year, Month) of ``_day`` and any extra ``keys``, leaving out
    rows without a day.

    Undated rows are grouped too and their groups are dropped afterwards by
    a condition on an aggregate.  Filtering ``_day`` before grouping would
    let the optimizer push the filter below the projection and evaluate the
    date parsing twice per row.
    """
    grouped = rows.groupBy(*_year_month(), *keys).agg(*aggs, F.max(DAY).alias("_any_day"))
    return grouped.where(F.col("_any_day").isNotNull()).drop("_any_day")


def normalize_dates(sales: DataFrame) -> DataFrame:
    """transaction_id, the written sale_date and its calendar sale_day."""
    return sales.select("transaction_id", "sale_date",
                        sale_day("sale_date").alias("sale_day"))


def months_of_year(sales: DataFrame) -> DataFrame:
    """transaction_id, the written sale_date and its month 1..12 (years merged)."""
    return dated(sales, "transaction_id", "sale_date").select(
        "transaction_id", "sale_date", calendar_month(DAY).alias("Month")
    )


def monthly_sales(sales: DataFrame) -> DataFrame:
    """Total price per month of the year, years merged; NULL days form one row."""
    return dated(sales, "price").groupBy(calendar_month(DAY).alias("Month")).agg(
        F.sum("price").alias("Total_Sales")
    )


def dated_monthly_sales(sales: DataFrame) -> DataFrame:
    """Total price per calendar (Year, Month), leaving out rows without a sale day."""
    return by_dated_month(dated(sales, "price"), F.sum("price").alias("Total_Sales"))


def monthly_sales_by_year(sales: DataFrame) -> DataFrame:
    """Total price and row count per calendar (Year, Month)."""
    return dated(sales, "price").groupBy(*_year_month()).agg(
        F.sum("price").alias("Total_Sales"), F.count(F.lit(1)).alias("sale_rows")
    )


def totals_by_product(sales: DataFrame, measure: str = "price") -> DataFrame:
    """Sum of ``measure`` per stored product name, as ``Total_<Measure>``.

    With the default measure this is the published ``sales_by_product``
    report (``Total_Price``); with ``quantity`` it gives ``Total_Quantity``.
    """
    alias = "Total_" + measure[:1].upper() + measure[1:]
    total = F.sum(measure)
    if measure == "quantity":
        total = total.cast("bigint")
    return sales.groupBy(F.col("product_name").alias("Product_Name")).agg(
        total.alias(alias)
    )


def sales_by_category(sales: DataFrame) -> DataFrame:
    """Total price per product category exactly as stored."""
    return sales.groupBy(F.col("product_category").alias("Product_Category")).agg(
        F.sum("price").alias("Total_Sales")
    )


def sales_by_category_folded(sales: DataFrame) -> DataFrame:
    """Total price and rows per category after trimming and lower-casing it."""
    return sales.groupBy(folded_key("product_category").alias("category_key")).agg(
        F.sum("price").alias("Total_Sales"), F.count(F.lit(1)).alias("sale_rows")
    )


def category_month_sales(sales: DataFrame) -> DataFrame:
    """Price, units and rows per (stored category, Year, Month)."""
    return dated(sales, "product_category", "price", "quantity").groupBy(
        F.col("product_category").alias("Product_Category"), *_year_month()
    ).agg(
        F.sum("price").alias("Total_Sales"),
        F.sum("quantity").cast("bigint").alias("Total_Quantity"),
        F.count(F.lit(1)).alias("sale_rows"),
    )


def daily_sales(sales: DataFrame) -> DataFrame:
    """Price, units and rows per sale day."""
    return dated(sales, "price", "quantity").groupBy(F.col(DAY).alias("sale_day")).agg(
        F.sum("price").alias("Total_Sales"),
        F.sum("quantity").cast("bigint").alias("Total_Quantity"),
        F.count(F.lit(1)).alias("sale_rows"),
    )


def customer_purchase_summary(sales: DataFrame) -> DataFrame:
    """Rows, units, value and first and last sale day per customer."""
    return dated(sales, "customer_id", "quantity", "price").groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("sale_rows"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum("price").alias("Total_Price"),
        F.min(DAY).alias("first_day"),
        F.max(DAY).alias("last_day"),
    )


def customer_totals(sales: DataFrame) -> DataFrame:
    """Total price and rows per customer, leaving out customers with no price."""
    return (
        sales.groupBy("customer_id")
        .agg(F.sum("price").alias("Total_Price"), F.count(F.lit(1)).alias("sale_rows"))
        .where(F.col("Total_Price").isNotNull())
    )


def average_price_by_product(sales: DataFrame) -> DataFrame:
    """Priced rows and mean price per stored product name."""
    return sales.groupBy(F.col("product_name").alias("Product_Name")).agg(
        F.count("price").alias("priced_rows"),
        F.avg("price").cast("double").alias("Average_Price"),
    )


def distinct_customers_by_month(sales: DataFrame, approximate: bool = False,
                                rsd: float = 0.02) -> DataFrame:
    """Distinct buying customers per (Year, Month) of non-NULL sale day.

    The exact form plans as a two-level aggregate (month and customer first,
    then month), so no month's customers are gathered in one place.  The
    approximate form keeps a HyperLogLog++ sketch per month, combined
    map-side; ``rsd`` is its relative standard deviation.
    """
    count = (F.approx_count_distinct("customer_id", rsd) if approximate
             else F.countDistinct("customer_id"))
    return by_dated_month(dated(sales, "customer_id"), count.cast("bigint").alias("customers"))


def price_quantiles_by_category(sales: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact priced-row count and approximate P50 and P90 of price per category.

    ``percentile_approx`` keeps a mergeable quantile summary per group with a
    rank error of at most ``1 / accuracy``; the results are prices that occur
    in the group.  In a small group, or among equal prices, the share of prices
    up to P50 or P90 can be more than 0.01 too high while it is close enough for
    the price before; that one is returned then.
    """
    step = 0.01 + 1e-9
    q = F.percentile_approx(
        "price", [p + d for p in (0.5, 0.9) for d in (-step, 0.0, step)], accuracy)

    def nearest(at: int):
        before, price, after = (F.col("_q")[at + i] for i in range(3))
        return F.when(price == after, before).otherwise(price).cast("decimal(18,2)")

    return (
        sales.groupBy(F.col("product_category").alias("Product_Category"))
        .agg(F.count("price").alias("priced_rows"), q.alias("_q"))
        .select(
            "Product_Category",
            "priced_rows",
            nearest(0).alias("P50"),
            nearest(3).alias("P90"),
        )
    )


def month_end_restatement(sales: DataFrame) -> DataFrame:
    """Per (Year, Month): total price, and price and rows that arrived after month end.

    A row is late when the UTC date of ``received_at`` falls after the last
    day of its sale month.  Rows without a sale day are left out.
    """
    late = utc_date("received_at") > F.last_day(DAY)
    return by_dated_month(
        dated(sales, "price", "received_at"),
        F.coalesce(F.sum("price"), _zero_money()).alias("Total_Sales"),
        F.coalesce(F.sum(F.when(late, F.col("price"))), _zero_money()).alias("Late_Sales"),
        F.count(F.when(late, F.lit(1))).alias("late_rows"),
    )


def sales_share_by_category(sales: DataFrame) -> DataFrame:
    """Each stored category's total price and its share of the grand total.

    The grand total is the sum of the per-category totals, computed with a
    window over the already aggregated categories (a few rows), so the raw
    table is scanned once and no cross join is needed.
    """
    by_cat = sales_by_category(sales)
    grand = F.sum("Total_Sales").over(Window.partitionBy())
    share = F.when(
        F.col("Total_Sales").isNotNull() & (grand != 0),
        F.col("Total_Sales").cast("double") / grand.cast("double"),
    )
    return by_cat.select("Product_Category", "Total_Sales", share.alias("Share"))


def late_arrivals(sales: DataFrame, max_days: int = 14) -> DataFrame:
    """Rows received more than ``max_days`` after their sale day (UTC arrival date).

    The qualifying rows come out of a generator (``inline`` of a one-element
    array, or of NULL for other rows) over the once-projected sale day.  A
    ``where`` on the lateness would be pushed below the projection with the
    day's parsing inlined into it, parsing every date three more times.
    """
    days = F.datediff(utc_date("received_at"), F.col(DAY)).cast("int")
    row = F.struct(F.col(DAY).alias("sale_day"), days.alias("days_late"))
    flagged = dated(sales, "transaction_id", "received_at").select(
        "transaction_id", "received_at", F.inline(F.when(days > max_days, F.array(row)))
    )
    return flagged.select("transaction_id", "sale_day", "received_at", "days_late")


def preview(df: DataFrame, order: list, n: int = 20) -> DataFrame:
    """The first ``n`` rows of ``df`` in the stated order (a top-n, not a full sort)."""
    return df.orderBy(*order).limit(n)


def returns_by_product_month(sales: DataFrame) -> DataFrame:
    """Returned (negative-quantity) sale rows per product and calendar month.

    ``returned_units`` is the number of units taken back (a positive number)
    and ``Returned_Value`` the sum of those rows' prices.
    """
    returned = dated(sales, "product_name", "quantity", "price").where(F.col("quantity") < 0)
    return returned.groupBy(
        F.col("product_name").alias("Product_Name"), *_year_month()
    ).agg(
        F.count(F.lit(1)).alias("returned_rows"),
        (-F.sum("quantity")).cast("bigint").alias("returned_units"),
        F.sum("price").alias("Returned_Value"),
    )


def top_customer_share_by_month(sales: DataFrame, n: int = 12) -> DataFrame:
    """Per calendar month: total sales, the ``n`` largest customers' sales and their share.

    Customers are ranked within a month by their month's sales value (ties to
    the smaller id).  The ranking keeps only rank <= ``n``, which Spark
    applies map-side before the month exchange (a window group limit), so a
    month's many customers never meet in one task.  The month totals add up
    the same per-customer totals, which Spark computes once for both.  They
    and the top customers' rows (a few per month) are unioned and combined by
    one small aggregate; a join here would make the optimizer push inferred
    NULL checks on year and month down into the scan and parse every date
    twice more.  Customers whose month total is NULL are not ranked.
    """
    per_customer = by_dated_month(
        dated(sales, "customer_id", "price"), F.sum("price").alias("_value"),
        keys=("customer_id",),
    )
    rank = F.row_number().over(
        Window.partitionBy("Year", "Month").orderBy(F.col("_value").desc(), F.col("customer_id"))
    )
    ranked = per_customer.where(F.col("_value").isNotNull()).withColumn("_rank", rank)
    top = ranked.where(F.col("_rank") <= n).select(
        "Year", "Month", F.lit(None).cast("decimal(28,2)").alias("Total_Sales"),
        F.col("_value").alias("_top"))
    months = per_customer.groupBy("Year", "Month").agg(
        F.sum("_value").cast("decimal(28,2)").alias("Total_Sales"),
        F.lit(None).cast("decimal(28,2)").alias("_top"))
    combined = months.unionByName(top).groupBy("Year", "Month").agg(
        F.max("Total_Sales").alias("Total_Sales"),
        F.sum("_top").alias("Top_Customers_Sales"),
    )
    top_value = F.col("Top_Customers_Sales").cast("double")
    share = F.when(F.col("Total_Sales") != 0, top_value / F.col("Total_Sales").cast("double"))
    return combined.select("Year", "Month", "Total_Sales", "Top_Customers_Sales",
                           share.alias("Top_Share"))


def category_mix_by_month(sales: DataFrame) -> DataFrame:
    """Each stored category's sales and its share of the calendar month's sales.

    The month total is a window over the month's already aggregated category
    rows (a few dozen per month), partitioned by month.  Share is NULL when
    the category total is NULL or the month total is zero or NULL.
    """
    per_cat = by_dated_month(
        dated(sales, "product_category", "price"), F.sum("price").alias("Total_Sales"),
        keys=(F.col("product_category").alias("Product_Category"),),
    )
    month_total = F.sum("Total_Sales").over(Window.partitionBy("Year", "Month"))
    share = F.when(F.col("Total_Sales").isNotNull() & (month_total != 0),
                   F.col("Total_Sales").cast("double") / month_total.cast("double"))
    return per_cat.select("Year", "Month", "Product_Category", "Total_Sales",
                          share.alias("Month_Share"))
