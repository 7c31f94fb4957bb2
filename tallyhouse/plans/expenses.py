"""Expense queries over ``expense_records``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import expenses as ops
from tallyhouse.plans.sql_parts import FOLDED_CATEGORY_SQL
from tallyhouse.sources.tables import read_table


def _expenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "expense_records")


def expenses_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total expenses per stored category (published as expense_data)."""
    return ops.expenses_by_category(_expenses(spark, tables_dir))


EXPENSES_BY_CATEGORY_SQL = """
SELECT category AS Category, CAST(SUM(amount) AS DECIMAL(28,2)) AS Total_Expenses
FROM expense_records GROUP BY 1
"""


def monthly_expenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total expenses per month of the year, years merged (published as monthly_expenses_data)."""
    return ops.monthly_expenses(_expenses(spark, tables_dir))


MONTHLY_EXPENSES_SQL = """
SELECT CAST(month(expense_date) AS INTEGER) AS Month,
       CAST(SUM(amount) AS DECIMAL(28,2)) AS Total_Expenses
FROM expense_records GROUP BY 1
"""


def expenses_by_category_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expense totals and rows per stored category and calendar month."""
    return ops.expenses_by_category_month(_expenses(spark, tables_dir))


EXPENSES_BY_CATEGORY_MONTH_SQL = """
SELECT category AS Category, CAST(year(expense_date) AS INTEGER) AS Year,
       CAST(month(expense_date) AS INTEGER) AS Month,
       CAST(SUM(amount) AS DECIMAL(28,2)) AS Total_Expenses, COUNT(*) AS expense_rows
FROM expense_records GROUP BY 1, 2, 3
"""


def expenses_by_category_normalized(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expense totals per category after folding case and trimming white space."""
    return ops.expenses_by_category_folded(_expenses(spark, tables_dir))


EXPENSES_BY_CATEGORY_NORMALIZED_SQL = f"""
SELECT {FOLDED_CATEGORY_SQL.format(col="category")} AS category_key,
       CAST(SUM(amount) AS DECIMAL(28,2)) AS Total_Expenses, COUNT(*) AS expense_rows
FROM expense_records GROUP BY 1
"""


def duplicate_expense_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expense ids booked more than once."""
    return ops.duplicate_expense_rows(_expenses(spark, tables_dir))


DUPLICATE_EXPENSE_ROWS_SQL = """
WITH v AS (SELECT expense_id, COUNT(*) AS n FROM expense_records
           GROUP BY expense_id, category, amount, expense_date, description)
SELECT expense_id, CAST(SUM(n) AS BIGINT) AS copies, COUNT(*) AS distinct_versions
FROM v GROUP BY 1 HAVING SUM(n) > 1
"""


def possible_double_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments that may have been made twice: equal amount and category within 7 days."""
    return ops.possible_double_payments(_expenses(spark, tables_dir))


POSSIBLE_DOUBLE_PAYMENTS_SQL = f"""
WITH payments AS (
  SELECT DISTINCT expense_id, category, amount, expense_date,
         {FOLDED_CATEGORY_SQL.format(col='category')} AS category_key
  FROM expense_records
  WHERE amount > 0 AND category IS NOT NULL AND expense_date IS NOT NULL)
SELECT a.expense_id, a.category, a.amount, a.expense_date, COUNT(*) AS matches
FROM payments a JOIN payments b
  ON a.amount = b.amount AND a.category_key = b.category_key AND a.expense_id <> b.expense_id
     AND abs(date_diff('day', a.expense_date, b.expense_date)) <= 7
GROUP BY ALL
"""
