"""Streaming expense totals per category."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.operators import expenses as expense_ops
from tallyhouse.schemas import EXPENSE_RECORDS, REPORTS
from tallyhouse.sources import snapshots
from tallyhouse.streaming.sources import parquet_stream, start, stream_session

CATEGORY_SCHEMA = REPORTS["expense_data"].schema


def expenses_by_category(spark: SparkSession, source: str, report_root: str, checkpoint: str,
                         file_glob: str | None = None,
                         max_files_per_trigger: int | None = None,
                         available_now: bool = True,
                         state_partitions: int | None = None) -> StreamingQuery:
    """Keeps expense totals per stored category current as expense files arrive."""
    spark = stream_session(spark, state_partitions)
    stream = parquet_stream(spark, source, EXPENSE_RECORDS, file_glob, max_files_per_trigger)
    totals = expense_ops.expenses_by_category(stream)
    writer = (totals.writeStream.outputMode("complete")
              .foreachBatch(lambda df, batch_id: snapshots.write_batch(df, report_root, batch_id)))
    return start(writer, checkpoint, available_now)


def read_expenses_by_category(spark: SparkSession, report_root: str) -> DataFrame:
    """The latest snapshot the expense stream wrote."""
    return snapshots.read_latest_snapshot(spark, report_root, CATEGORY_SCHEMA)
