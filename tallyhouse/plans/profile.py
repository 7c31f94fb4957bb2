"""A look at the raw datasets before reports are built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.profile import profile_columns
from tallyhouse.schemas import EXPENSE_RECORDS, INVENTORY_COUNTS, VEHICLE_SALES
from tallyhouse.sources.tables import read_table

_RAW = {"vehicle_sales": VEHICLE_SALES, "inventory_counts": INVENTORY_COUNTS,
        "expense_records": EXPENSE_RECORDS}


def profile_raw_datasets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaps, distinct values, range and most frequent value of every column."""
    return profile_columns({name: read_table(spark, tables_dir, name) for name in _RAW})


def _column_sql(table: str, column: str, kind: str) -> str:
    text = (f"strftime({{}} AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%fZ')" if kind == "timestamp"
            else "CAST({} AS VARCHAR)")
    least, greatest, top = (text.format(v) for v in ("MIN(v)", "MAX(v)", "FIRST(v ORDER BY n DESC, v)"
                                                     " FILTER (WHERE v IS NOT NULL)"))
    return f"""
SELECT '{table}' AS table_name, '{column}' AS column_name,
       CAST(COALESCE(SUM(n), 0) AS BIGINT) AS row_count,
       CAST(COALESCE(SUM(n) FILTER (WHERE v IS NULL), 0) AS BIGINT) AS null_count,
       COUNT(v) AS distinct_count, {least} AS min_value, {greatest} AS max_value,
       {top} AS top_value, MAX(n) FILTER (WHERE v IS NOT NULL) AS top_rows
FROM (SELECT {column} AS v, COUNT(*) AS n FROM {table} GROUP BY 1)"""


PROFILE_RAW_DATASETS_SQL = " UNION ALL ".join(
    _column_sql(name, field.name, field.dataType.typeName())
    for name, schema in _RAW.items() for field in schema.fields)
