"""The current-sales table: deltas, compaction, and interrupted writes."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from tallyhouse.operators.latest import latest_per_key
from tallyhouse.plans import jobs
from tallyhouse.schemas import VEHICLE_SALES
from tallyhouse.sources import versioned
from tallyhouse.sources.tables import read_table

T0 = dt.datetime(2024, 1, 1, 9)
T1 = dt.datetime(2024, 1, 5, 9)

# made-up sale records: one correction of transaction 1 arrives later
FIRST = [(1, 7, "Tools", 2, D("10.00"), "2024-01-01", "Hammer", T0),
         (2, 7, "Tools", 1, D("5.00"), "2024-01-01", "Saw", T0)]
LATER = [(1, 7, "Tools", 2, D("12.00"), "2024-01-01", "Hammer", T1)]


def _prices(df):
    return sorted(r.price for r in df.collect())


def test_interrupted_delta_is_invisible_and_rewritten(spark, scratch):
    root = f"{scratch}/current"
    jobs.merge_sales(spark, root, spark.createDataFrame(FIRST, VEHICLE_SALES))
    # a writer that died after writing the next delta but before logging it
    spark.createDataFrame(LATER, VEHICLE_SALES).write.parquet(f"{root}/delta/2-unlogged")
    assert _prices(jobs.current_sales(spark, root)) == [D("5.00"), D("10.00")]
    merged = jobs.merge_sales(spark, root, spark.createDataFrame(LATER, VEHICLE_SALES))
    assert _prices(merged) == [D("5.00"), D("12.00")]
    assert [s for s, _, _ in versioned.log_entries(spark, root)] == [1, 2]


def test_merging_the_same_batch_again_changes_nothing(spark, scratch):
    root = f"{scratch}/current"
    batch = spark.createDataFrame(FIRST + LATER, VEHICLE_SALES)
    once = sorted(jobs.merge_sales(spark, root, batch).collect())
    twice = sorted(jobs.merge_sales(spark, root, batch).collect())
    assert once == twice
    assert len(once) == 2


def test_compacted_and_delta_reads_agree(spark, sf001, scratch):
    sales = read_table(spark, sf001, "vehicle_sales")
    want = sorted(latest_per_key(sales).collect(), key=str)
    cuts = ["2024-05-01", "2024-09-01", "2025-01-01", "2025-05-01", "2025-09-01"]
    arrived = F.col("received_at")
    bounds = [None, *cuts, None]
    for compact_after in (2, 100):
        root = f"{scratch}/current-{compact_after}"
        for lo, hi in zip(bounds, bounds[1:]):
            cond = F.lit(True)
            if lo:
                cond = cond & (arrived >= lo)
            if hi:
                cond = cond & (arrived < hi)
            current = jobs.merge_sales(spark, root, sales.where(cond), compact_after)
        kinds = [k for _, k, _ in versioned.log_entries(spark, root)]
        # the first merge writes a base; six merges leave five deltas or one since compaction
        assert kinds == ["base"] + ["delta"] * (1 if compact_after == 2 else 5)
        assert sorted(current.collect(), key=str) == want


def test_many_touched_keys_fall_back_to_a_full_ranking(spark, sf001, scratch):
    sales = read_table(spark, sf001, "vehicle_sales")
    root = f"{scratch}/current"
    jobs.merge_sales(spark, root, sales, compact_after=1)
    jobs.merge_sales(spark, root, sales.limit(500), compact_after=100)
    small = versioned.read_current(spark, root, VEHICLE_SALES, "transaction_id",
                                   latest_per_key, max_broadcast_keys=10)
    large = jobs.current_sales(spark, root)
    assert sorted(small.collect(), key=str) == sorted(large.collect(), key=str)
