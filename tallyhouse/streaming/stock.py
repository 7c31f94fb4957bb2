"""Warnings about stock that runs low, as sales arrive."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from tallyhouse.functions.bands import ITEM_LIMITS
from tallyhouse.operators.clean import VALID_VERSION_ORDER
from tallyhouse.operators.joins import lookup_join, materialized
from tallyhouse.schemas import VEHICLE_SALES
from tallyhouse.sources import snapshots
from tallyhouse.streaming.sales import DISK_STATE
from tallyhouse.streaming.sources import parquet_stream, start, stream_session

# in_stock is the present stock; the others tell of the product's alert, if there was one.
LEVELS_SCHEMA = StructType([
    StructField("product_name", StringType()), StructField("in_stock", LongType()),
    StructField("transaction_id", LongType()), StructField("alert_at", TimestampType()),
    StructField("stock_left", LongType()),
])


# Each task sorts the sales it reads by transaction, so it reads this much of a file at most.
READ_BYTES = 32 << 20


def low_stock_alerts(spark: SparkSession, source: str, stock: DataFrame, levels_root: str,
                     checkpoint: str, counted_at: datetime | str, low: int = ITEM_LIMITS[0],
                     file_glob: str | None = None, max_files_per_trigger: int | None = None,
                     available_now: bool = True,
                     state_partitions: int | None = None) -> StreamingQuery:
    """Notes for each product the first sale that takes its stock below ``low``.

    ``stock`` holds product_name and stock_quantity as counted at ``counted_at``; products
    that are low already are not watched.  Files must arrive in order of received_at.
    Each transaction counts once, with its first record; the query's state remembers the
    transactions on disk.  Each batch writes the stock levels and alerts as a new snapshot
    and starts from that of the batch before it, also when it runs again after a stop.
    """
    spark = stream_session(
        spark, state_partitions or int(spark.conf.get("spark.sql.shuffle.partitions")))
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", DISK_STATE)
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(READ_BYTES))
    counted = F.lit(counted_at).cast("timestamp")
    watched = stock.where(F.col("stock_quantity") >= low).select(
        "product_name", F.col("stock_quantity").alias("in_stock"),
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in LEVELS_SCHEMA.fields[2:]])

    def lower_stock(batch: DataFrame, batch_id: int) -> None:
        levels = snapshots.read_latest_snapshot(
            batch.sparkSession, levels_root, LEVELS_SCHEMA, before=batch_id)
        if levels.isEmpty():
            levels = watched
        sold = materialized(batch.where(F.col("received_at") >= counted), "new-sales")
        snapshots.write_batch(levels_after(levels, sold, low), levels_root, batch_id)

    stream = parquet_stream(spark, source, VEHICLE_SALES, file_glob, max_files_per_trigger)
    writer = first_records(stream).writeStream.outputMode("update").foreachBatch(lower_stock)
    return start(writer, checkpoint, available_now)


def first_records(stream: DataFrame) -> DataFrame:
    """The first record of each transaction, in the batch in which it arrives.

    All rows of a batch see the same current time.  A transaction is new if the time that
    the state holds for it is that of the running batch.
    """
    earliest = F.max(F.struct((-F.unix_micros("received_at")).alias("age"),
                              *VALID_VERSION_ORDER[1:], "received_at"))
    return (stream.withColumn("seen_at", F.current_timestamp())
            .groupBy("transaction_id")
            .agg(earliest.alias("first"), F.min("seen_at").alias("seen_at"))
            .where(F.col("seen_at") == F.current_timestamp())
            .select("transaction_id", "first.product_name", "first.quantity",
                    "first.received_at"))


def levels_after(levels: DataFrame, sold: DataFrame, low: int) -> DataFrame:
    """Stock levels and alerts after the sales ``sold``, in order of arrival.

    Stock is followed within each hour of a product at the same time, from the total
    of the hours before it, so a much sold product doesn't depend on one task.
    """
    hour = F.floor(F.unix_seconds("received_at") / 3600)
    sales = sold.where("product_name is not null").select(
        "product_name", "transaction_id", "received_at", hour.alias("hour"),
        F.coalesce("quantity", F.lit(0)).cast("bigint").alias("quantity"))
    by_hour = sales.groupBy("product_name", "hour").agg(F.sum("quantity").alias("quantity"))
    earlier = Window.partitionBy("product_name").orderBy("hour").rowsBetween(
        Window.unboundedPreceding, -1)
    open_levels = levels.where("transaction_id is null").select("product_name", "in_stock")
    starts = by_hour.join(open_levels, "product_name").select(
        F.col("product_name").alias("watched"), F.col("hour").alias("from_hour"),
        (F.col("in_stock") - F.coalesce(F.sum("quantity").over(earlier), F.lit(0)))
        .alias("at_start"))
    so_far = Window.partitionBy("product_name", "hour").orderBy(
        "received_at", "transaction_id").rowsBetween(Window.unboundedPreceding, 0)
    followed = lookup_join(sales.withColumn("gone", F.sum("quantity").over(so_far)), starts,
                           ["product_name", "hour"], ["watched", "from_hour"], "inner")
    left = F.col("at_start") - F.col("gone")
    alerts = followed.where(left < low).groupBy("product_name").agg(
        F.min(F.struct("received_at", "transaction_id", left.alias("left"))).alias("alert"))
    totals = by_hour.groupBy("product_name").agg(F.sum("quantity").alias("quantity"))
    return (levels.join(totals, "product_name", "left").join(alerts, "product_name", "left")
            .select("product_name",
                    (F.col("in_stock") - F.coalesce("quantity", F.lit(0))).alias("in_stock"),
                    F.coalesce("transaction_id", "alert.transaction_id").alias("transaction_id"),
                    F.coalesce("alert_at", "alert.received_at").alias("alert_at"),
                    F.coalesce("stock_left", "alert.left").alias("stock_left")))


def read_low_stock_alerts(spark: SparkSession, levels_root: str) -> DataFrame:
    """The alerts so far: one row per product whose stock fell into the LOW band."""
    levels = snapshots.read_latest_snapshot(spark, levels_root, LEVELS_SCHEMA)
    return levels.where("transaction_id is not null").drop("in_stock")
