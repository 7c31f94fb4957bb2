"""What the columns of a table hold."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, TimestampType

from tallyhouse.functions.dates import utc_text


def _as_text(value: Column, kind: DataType) -> Column:
    return utc_text(value) if isinstance(kind, TimestampType) else value.cast("string")


def _column_profile(table: DataFrame, table_name: str, column: str) -> DataFrame:
    """One row; the scan below it reads this column alone."""
    kind = table.schema[column].dataType
    value, rows = F.col("value"), F.col("rows")
    counted = table.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("rows"))
    most_frequent = F.min(F.when(value.isNotNull(), F.struct((-rows).alias("order"), "value")))
    summary = counted.agg(
        F.sum("rows").alias("all"), F.sum(F.when(value.isNull(), rows)).alias("nulls"),
        F.count("value").alias("distinct_count"), F.min("value").alias("least"),
        F.max("value").alias("greatest"), most_frequent.alias("top"))
    return summary.select(
        F.lit(table_name).alias("table_name"), F.lit(column).alias("column_name"),
        F.coalesce("all", F.lit(0)).cast("bigint").alias("row_count"),
        F.coalesce("nulls", F.lit(0)).cast("bigint").alias("null_count"),
        "distinct_count",
        _as_text(F.col("least"), kind).alias("min_value"),
        _as_text(F.col("greatest"), kind).alias("max_value"),
        _as_text(F.col("top.value"), kind).alias("top_value"),
        (-F.col("top.order")).alias("top_rows"))


def profile_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table and column: gaps, distinct values, range and most frequent value.

    Numbers and times are compared by value, text in binary order; an empty string is a value.
    Of equally frequent values the least is named.  Values are returned as text,
    times in UTC.  Where a column holds only NULLs, or no rows, these are NULL.

    Finding the most frequent value takes the exact count of each, so equal values are
    counted within each task before the rest is exchanged, and distinct_count is exact.
    """
    return reduce(DataFrame.unionAll, [
        _column_profile(table, name, column)
        for name, table in tables.items() for column in table.columns])
