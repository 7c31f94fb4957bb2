"""Streaming sales jobs: monthly report, copy removal, late flags, daily windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, DecimalType, LongType, StructField, StructType

from tallyhouse.functions.dates import sale_day, utc_date
from tallyhouse.operators import sales as sales_ops
from tallyhouse.schemas import REPORTS, VEHICLE_SALES
from tallyhouse.sources import snapshots
from tallyhouse.streaming.sources import parquet_stream, start, stream_session

# Spark's state store that keeps state in files rather than in executor memory.
DISK_STATE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

MONTHLY_SCHEMA = REPORTS["monthly_sales_data"].schema
DAILY_SCHEMA = StructType([
    StructField("sale_day", DateType()), StructField("Total_Sales", DecimalType(28, 2)),
    StructField("Total_Quantity", LongType()), StructField("sale_rows", LongType()),
])


def monthly_sales(spark: SparkSession, source: str, report_root: str, checkpoint: str,
                  file_glob: str | None = None, max_files_per_trigger: int | None = None,
                  available_now: bool = True,
                  state_partitions: int | None = None) -> StreamingQuery:
    """Keeps the monthly sales report current as sale files arrive.

    The per-month sums live in the query's state store (twelve months and a
    NULL row, whatever the volume); every micro-batch writes the complete
    report as a new snapshot under ``report_root``.
    """
    spark = stream_session(spark, state_partitions)
    stream = parquet_stream(spark, source, VEHICLE_SALES, file_glob, max_files_per_trigger)
    totals = sales_ops.monthly_sales(stream)
    writer = (totals.writeStream.outputMode("complete")
              .foreachBatch(lambda df, batch_id: snapshots.write_batch(df, report_root, batch_id)))
    return start(writer, checkpoint, available_now)


def read_monthly_sales(spark: SparkSession, report_root: str) -> DataFrame:
    """The latest snapshot the monthly sales stream wrote."""
    return snapshots.read_latest_snapshot(spark, report_root, MONTHLY_SCHEMA)


def dedupe_sales(spark: SparkSession, source: str, out: str, checkpoint: str,
                 file_glob: str | None = None, max_files_per_trigger: int | None = None,
                 lateness: str | None = None, available_now: bool = True,
                 state_partitions: int | None = None) -> StreamingQuery:
    """Drops re-delivered exact copies of sale records; writes each distinct row once.

    The key is the whole row.  Every row that was ever seen stays in the state, which
    is kept on disk, so a row is never lost however late it arrives.  A caller who
    knows that nothing arrives later than ``lateness`` behind the newest arrival can
    say so: older state is then evicted, and rows that do arrive later are dropped.
    The Parquet file sink commits each batch exactly once across restarts.
    """
    spark = stream_session(
        spark, state_partitions or int(spark.conf.get("spark.sql.shuffle.partitions")))
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", DISK_STATE)
    stream = parquet_stream(spark, source, VEHICLE_SALES, file_glob, max_files_per_trigger)
    columns = stream.columns
    if lateness is not None:
        stream = stream.withWatermark("received_at", lateness)
    distinct = stream.dropDuplicates(columns)
    writer = distinct.writeStream.outputMode("append").format("parquet").option("path", out)
    return start(writer, checkpoint, available_now)


def late_sales(spark: SparkSession, source: str, out: str, checkpoint: str,
               max_days: int = 14, file_glob: str | None = None,
               max_files_per_trigger: int | None = None,
               available_now: bool = True) -> StreamingQuery:
    """Flags records received more than ``max_days`` after their sale day (stateless)."""
    stream = parquet_stream(spark, source, VEHICLE_SALES, file_glob, max_files_per_trigger)
    writer = (sales_ops.late_arrivals(stream, max_days).writeStream.outputMode("append")
              .format("parquet").option("path", out))
    return start(writer, checkpoint, available_now)


def daily_sales_windowed(spark: SparkSession, source: str, updates_root: str, checkpoint: str,
                         allowance_days: int = 14, file_glob: str | None = None,
                         max_files_per_trigger: int | None = None,
                         available_now: bool = True,
                         state_partitions: int | None = None) -> StreamingQuery:
    """Daily sales per sale day; a day closes ``allowance_days`` after it.

    A record that was received later than that does not change its day's totals.
    This depends on the record alone, so the totals are the same however files fall
    into batches.  The state holds one row per sale day.  Each batch writes the days
    it changed; the result is, per day, the row of the last batch that changed it.
    Rows without a sale day are left out; rows without an arrival time count.
    """
    spark = stream_session(spark, state_partitions)
    stream = parquet_stream(spark, source, VEHICLE_SALES, file_glob, max_files_per_trigger)
    late = F.date_diff(utc_date("received_at"), F.col("sale_day")) > allowance_days
    timed = (stream.withColumn("sale_day", sale_day("sale_date"))
             .where(F.col("sale_day").isNotNull() & ~F.coalesce(late, F.lit(False))))
    daily = timed.groupBy("sale_day").agg(
        F.sum("price").alias("Total_Sales"),
        F.sum("quantity").cast("bigint").alias("Total_Quantity"),
        F.count(F.lit(1)).alias("sale_rows"),
    )
    writer = (daily.writeStream.outputMode("update")
              .foreachBatch(lambda df, batch_id: snapshots.write_batch(df, updates_root, batch_id)))
    return start(writer, checkpoint, available_now)


def read_daily_sales(spark: SparkSession, updates_root: str) -> DataFrame:
    """Per sale day, the row of the last micro-batch that changed it."""
    return snapshots.read_latest_per_key(spark, updates_root, DAILY_SCHEMA, ["sale_day"])
