"""Loading the input tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.schemas import TABLES


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` in a tables folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Reads ``<tables_dir>/<name>.parquet`` with the table's declared schema.

    Declaring the schema avoids a footer-inference pass and pins the types
    the reports depend on; column pruning and filters still reach the scan.
    """
    return spark.read.schema(TABLES[name]).parquet(table_path(tables_dir, name))
