"""The history of all sales, from which any report can be repeated as of a past moment."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType, TimestampType

from tallyhouse.operators import history
from tallyhouse.schemas import VEHICLE_SALES
from tallyhouse.sources import versioned

_ARRIVALS = StructType([*VEHICLE_SALES.fields, StructField("version", IntegerType()),
                        StructField("valid_to", TimestampType())])


def add_to_history(spark: SparkSession, root: str, sales: DataFrame,
                   compact_after: int = 8) -> DataFrame:
    """Adds sale records to the history table at ``root``, which the first call makes.

    Returns the history.  It depends on the records alone: adding them in several batches, or
    a batch twice, gives the same table.  A batch is appended; only the sales that it
    touches are numbered anew when the table is read.  After ``compact_after``
    batches the table is written as a new base.
    """
    batch = sales.select("*", F.lit(None).cast("int").alias("version"),
                         F.lit(None).cast("timestamp").alias("valid_to"))
    if not versioned.start(spark, root, batch, _ARRIVALS, history.numbered_arrivals):
        versioned.append_delta(spark, root, batch, _ARRIVALS)
        if versioned.pending_deltas(spark, root) >= compact_after:
            versioned.compact(spark, root, _ARRIVALS, "transaction_id",
                              history.numbered_arrivals)
    return read_history(spark, root)


def read_history(spark: SparkSession, root: str) -> DataFrame:
    """All versions of all sales in the history table at ``root``."""
    return history.versions(versioned.read_current(
        spark, root, _ARRIVALS, "transaction_id", history.numbered_arrivals))


def sales_as_of(spark: SparkSession, root: str, moment: datetime | str) -> DataFrame:
    """The sales as they were known at ``moment``, in the stored columns.

    The reports take this table like the sales themselves.
    """
    known = history.valid_at(read_history(spark, root), moment)
    return known.withColumnRenamed("valid_from", "received_at").select(
        *VEHICLE_SALES.fieldNames())
