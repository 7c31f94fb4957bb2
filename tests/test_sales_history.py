"""Sales history, column profiles and stock alerts; small rows are made up here."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.history import numbered_arrivals
from tallyhouse.operators.inventory import counted_stock
from tallyhouse.operators.profile import profile_columns
from tallyhouse.plans import streams
from tallyhouse.plans.history import add_to_history, sales_as_of
from tallyhouse.schemas import INVENTORY_COUNTS, VEHICLE_SALES
from tallyhouse.streaming import stock
from tallyhouse.streaming.sources import run_to_end


def at(day, hour=0):
    return dt.datetime(2025, 12, day, hour)


def sales(spark, rows):
    """Sale rows from (transaction, product, quantity, price, received_at)."""
    return spark.createDataFrame(
        [(i, 1, "x", quantity, None if price is None else Decimal(price), None, product, received)
         for i, product, quantity, price, received in rows], VEHICLE_SALES)


ROWS = [
    (1, "a", 1, "5", at(1)), (1, "a", 1, "5", at(1)), (1, "a", 1, "5", at(2)),
    (1, "a", 1, "4", at(2)), (1, "a", None, "5", at(3)), (1, "a", 1, "5", at(4)),
    (2, None, None, None, at(3)), (2, None, None, None, at(4)), (3, "b", 2, "1", at(9)),
]
VERSIONS = [(1, 1, 1, at(1), at(3)), (1, 2, None, at(3), at(4)), (1, 3, 1, at(4), None),
            (2, 1, None, at(3), None), (3, 1, 2, at(9), None)]


def _told(history):
    return sorted((r.transaction_id, r.version, r.quantity, r.valid_from, r.valid_to)
                  for r in history.collect())


@pytest.mark.parametrize("cuts", [[9], [1, 4, 6, 9]])
def test_history_does_not_depend_on_batches(spark, scratch, cuts):
    rows, start = sorted(ROWS, key=lambda r: r[4]), 0
    for cut in cuts:
        for _ in range(2):
            history = add_to_history(spark, scratch, sales(spark, rows[start:cut]),
                                     compact_after=3)
        start = cut
    assert _told(history) == VERSIONS


def test_history_shuffles_the_sales_once(spark, scratch):
    sales(spark, ROWS).write.parquet(f"{scratch}/in")
    numbered = numbered_arrivals(spark.read.parquet(f"{scratch}/in"))
    plan = numbered._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_past_sales_stay_as_they_were(spark, scratch):
    early = [r for r in ROWS if r[4] <= at(3)]
    add_to_history(spark, scratch, sales(spark, early))
    known = sorted(map(tuple, sales_as_of(spark, scratch, at(3)).collect()), key=str)
    add_to_history(spark, scratch, sales(spark, ROWS))
    assert sorted(map(tuple, sales_as_of(spark, scratch, at(3)).collect()), key=str) == known
    assert [r[0] for r in known] == [1, 2]
    assert sales_as_of(spark, scratch, at(1) - dt.timedelta(1)).count() == 0
    assert sales_as_of(spark, scratch, at(30)).count() == 3


def test_profile_of_odd_columns(spark):
    table = spark.createDataFrame(
        [("", 10, None), ("B", 9, None), ("B ", None, None), ("", 9, None), ("b", 10, None)],
        "name STRING, n INT, gone DATE")
    got = {r.column_name: tuple(r)[2:] for r in profile_columns({"t": table}).collect()}
    assert got == {"name": (5, 0, 4, "", "b", "", 2), "n": (5, 1, 2, "9", "10", "9", 2),
                   "gone": (5, 5, 0, None, None, None, None)}
    empty = profile_columns({"t": table.where("false")}).collect()
    assert {tuple(r)[2:] for r in empty} == {(0, 0, 0, None, None, None, None)}


def test_profile_gives_times_in_utc(spark):
    moments = spark.sql("SELECT timestamp '2025-03-30T02:05:09.00012Z' AS t "
                        "UNION ALL SELECT timestamp '1969-12-31T23:59:59.5Z'")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        row = profile_columns({"t": moments}).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert (row.min_value, row.max_value) == ("1969-12-31T23:59:59.500000Z",
                                              "2025-03-30T02:05:09.000120Z")


def test_stock_alerts_survive_restarts(spark, scratch):
    counts = spark.createDataFrame(
        [("c", name, n, None) for name, n in [("a", 15), ("a", 5), ("b", 9), ("d", 12), ("e", 30)]],
        INVENTORY_COUNTS)
    batches = [
        [(1, "a", 50, "1", at(1) - dt.timedelta(1)), (2, "a", 4, "1", at(1)),
         (3, "a", 4, "1", at(1, 5)), (4, "e", 21, "1", at(1, 6)), (4, "e", 21, "1", at(1, 6))],
        [(1, "a", 50, "1", at(2)), (3, "a", 9, "1", at(2)), (5, "a", -3, "1", at(2, 1)),
         (6, "d", None, "1", at(2, 1)), (7, "b", 5, "1", at(2, 1))],
        [(9, "a", 2, "1", at(3)), (8, "a", 4, "1", at(3)), (10, "e", -9, "1", at(3)),
         (11, "e", 9, "1", at(4)), (12, None, 9, "1", at(4))],
    ]
    for rows in batches:
        sales(spark, rows).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        run_to_end(stock.low_stock_alerts(
            spark, f"{scratch}/in", counted_stock(counts), f"{scratch}/levels",
            f"{scratch}/checkpoint", at(1), state_partitions=2))
    got = sorted(tuple(r) for r in stock.read_low_stock_alerts(spark, f"{scratch}/levels").collect())
    assert got == [("a", 9, at(3), 9), ("e", 4, at(1, 6), 9)]


def test_tasks_hold_a_million_transactions_at_most(spark):
    assert streams._state_partitions_for(spark, 100_000_000) >= 100


def test_a_batch_that_runs_again_changes_nothing(spark):
    levels = spark.createDataFrame([("a", 12, None, None, None)], stock.LEVELS_SCHEMA)
    sold = sales(spark, [(1, "a", 1, "1", at(1)), (2, "a", 2, "1", at(1, 1)),
                         (3, "a", 1, "1", at(1, 1))])
    once = stock.levels_after(levels, sold, 10).collect()
    assert [tuple(r) for r in once] == [("a", 8, 2, at(1, 1), 9)]
    more = stock.levels_after(spark.createDataFrame(once, stock.LEVELS_SCHEMA),
                              sold.withColumn("received_at", F.lit(at(5))), 10)
    assert [tuple(r) for r in more.collect()] == [("a", 4, 2, at(1, 1), 9)]
