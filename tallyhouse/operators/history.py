"""Every version of each sale, with the time in which it was valid."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.clean import VALID_VERSION_ORDER
from tallyhouse.operators.latest import latest_per_key
from tallyhouse.schemas import VEHICLE_SALES

_STORED = [c for c in VEHICLE_SALES.fieldNames() if c != "received_at"]


def numbered_arrivals(sales: DataFrame) -> DataFrame:
    """One row per sale and arrival time, with version and valid_to.

    Of different records of a sale that arrived at the same moment, the one that
    :func:`~tallyhouse.operators.clean.valid_sales` would take counts.  An arrival that
    repeats the sale as it was has no version number.  These arrivals are kept, since a record
    that comes later with the same arrival time must still be compared with them.
    """
    # Dealt by sale beforehand, the rows are shuffled once for all steps.
    by_id = sales.select(*VEHICLE_SALES.fieldNames()).repartition("transaction_id")
    arrivals = latest_per_key(by_id, ["transaction_id", "received_at"], VALID_VERSION_ORDER[1:])
    by_sale = Window.partitionBy("transaction_id")
    onwards = by_sale.orderBy("received_at")
    later = by_sale.orderBy(F.desc("received_at")).rowsBetween(Window.unboundedPreceding, -1)
    content = F.struct(*_STORED)
    changed = ~content.eqNullSafe(F.lag(content).over(onwards))
    number = F.count(F.when(F.col("_changed"), 1)).over(
        onwards.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    next_change = F.last(F.when(F.col("_changed"), F.col("received_at")), ignorenulls=True)
    return arrivals.withColumn("_changed", changed).select(
        *VEHICLE_SALES.fieldNames(),
        F.when(F.col("_changed"), number).cast("int").alias("version"),
        F.when(F.col("_changed"), next_change.over(later)).alias("valid_to"))


def versions(arrivals: DataFrame) -> DataFrame:
    """The versions among numbered arrivals, each valid from valid_from until before valid_to.

    valid_to is NULL for the current version.
    """
    return arrivals.where("version is not null").select(
        "transaction_id", "version", *[c for c in _STORED if c != "transaction_id"],
        F.col("received_at").alias("valid_from"), "valid_to")


def valid_at(history: DataFrame, moment: datetime | str) -> DataFrame:
    """The sales as they were known at ``moment``: one version of each sale received by then."""
    then = F.lit(moment).cast("timestamp")
    return history.where((F.col("valid_from") <= then)
                         & (F.col("valid_to").isNull() | (F.col("valid_to") > then)))
