"""Reading corpus tables and keeping intermediate ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.tables import table_path
from tallyhouse.sources.workspace import new_folder


def read_corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table ``name`` of a tables folder, with the schema of its files."""
    return spark.read.parquet(table_path(tables_dir, name))


def stored(table: DataFrame, purpose: str) -> DataFrame:
    """``table`` written once under the shared folder and read back.

    For a result that several later steps read: they reread files instead of
    repeating the work, also after an executor is lost.
    """
    spark = table.sparkSession
    folder = new_folder(spark, purpose)
    table.write.parquet(folder)
    return spark.read.schema(table.schema).parquet(folder)
