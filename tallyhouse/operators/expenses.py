"""Expense reports over ``expense_records``.

Refunds (negative amounts) are included, NULL amounts ignored, and repeated
rows count each time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import calendar_month, calendar_year
from tallyhouse.functions.text import folded_key
from tallyhouse.operators.latest import latest_per_key


def expenses_by_category(expenses: DataFrame) -> DataFrame:
    """Total amount per category exactly as stored."""
    return expenses.groupBy(F.col("category").alias("Category")).agg(
        F.sum("amount").alias("Total_Expenses")
    )


def monthly_expenses(expenses: DataFrame) -> DataFrame:
    """Total amount per month of the year, years merged; NULL dates form one row."""
    return expenses.groupBy(calendar_month("expense_date").alias("Month")).agg(
        F.sum("amount").alias("Total_Expenses")
    )


def expenses_by_category_month(expenses: DataFrame) -> DataFrame:
    """Amount and rows per (stored category, Year, Month)."""
    return expenses.groupBy(
        F.col("category").alias("Category"),
        calendar_year("expense_date").alias("Year"),
        calendar_month("expense_date").alias("Month"),
    ).agg(
        F.sum("amount").alias("Total_Expenses"),
        F.count(F.lit(1)).alias("expense_rows"),
    )


def expenses_by_category_folded(expenses: DataFrame) -> DataFrame:
    """Amount and rows per category after trimming and lower-casing it."""
    return expenses.groupBy(folded_key("category").alias("category_key")).agg(
        F.sum("amount").alias("Total_Expenses"),
        F.count(F.lit(1)).alias("expense_rows"),
    )


def duplicate_expense_rows(expenses: DataFrame) -> DataFrame:
    """Expense ids booked more than once, with row and distinct-version counts.

    The first aggregate collapses identical rows (NULLs grouping together)
    map-side before its shuffle, so even an id whose copies make up a large
    share of the table reaches the shuffle as one row per map task; the
    second counts rows and versions per id over those few rows.
    """
    versions = expenses.groupBy(*expenses.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (
        versions.groupBy("expense_id")
        .agg(F.sum("_n").cast("bigint").alias("copies"),
             F.count(F.lit(1)).alias("distinct_versions"))
        .where(F.col("copies") > 1)
    )


def possible_double_payments(expenses: DataFrame, days: int = 7) -> DataFrame:
    """Payments that match others of the same amount and category, at most ``days`` apart.

    Payments have a positive amount, a category (compared trimmed and lower-cased) and a
    date; copies of one expense id are one payment.  Returns expense_id, category, amount
    and expense_date as stored, and matches, the number of other payments matched.

    The window runs over days, not payments, so an amount that a large share
    of all payments has (a monthly fee, say) costs no more than its days.
    """
    columns = ("expense_id", "category", "amount", "expense_date")
    dated = expenses.select(*columns).where(
        "amount > 0 and category is not null and expense_date is not null")
    payments = latest_per_key(dated, "expense_id", columns[1:]).select(
        *columns, folded_key("category").alias("_category"),
        F.unix_date("expense_date").alias("_day"))
    alike = ["amount", "_category"]
    near = Window.partitionBy(*alike).orderBy("_day").rangeBetween(-days, days)
    busy = (payments.groupBy(*alike, "_day").agg(F.count(F.lit(1)).alias("_n"))
            .select(*alike, "_day", (F.sum("_n").over(near) - 1).alias("matches"))
            .where("matches > 0"))
    return payments.join(busy, [*alike, "_day"]).select(*columns, "matches")
