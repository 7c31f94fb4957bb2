"""Per-batch snapshots: a micro-batch written again never doubles rows."""

from __future__ import annotations

from pyspark.sql.types import LongType, StringType, StructField, StructType

from tallyhouse.sources import snapshots

SCHEMA = StructType([StructField("k", StringType()), StructField("v", LongType())])


def test_repeated_attempts_count_once(spark, scratch):
    root = f"{scratch}/snap"
    first = spark.createDataFrame([("a", 1), ("b", 2)], SCHEMA)
    second = spark.createDataFrame([("a", 5)], SCHEMA)
    snapshots.write_batch(first, root, 0)
    snapshots.write_batch(first, root, 0)   # the same batch run again after a failure
    snapshots.write_batch(second, root, 1)
    snapshots.write_batch(second, root, 1)
    latest = sorted(tuple(r) for r in snapshots.read_latest_snapshot(spark, root, SCHEMA).collect())
    assert latest == [("a", 5)]
    per_key = sorted(tuple(r) for r in
                     snapshots.read_latest_per_key(spark, root, SCHEMA, ["k"]).collect())
    assert per_key == [("a", 5), ("b", 2)]


def test_nothing_written_yet_reads_as_empty(spark, scratch):
    assert snapshots.read_latest_snapshot(spark, f"{scratch}/none", SCHEMA).count() == 0
    assert snapshots.read_latest_per_key(spark, f"{scratch}/none", SCHEMA, ["k"]).count() == 0


def test_half_written_attempts_do_not_count(spark, scratch):
    root = f"{scratch}/snap"
    rows = spark.createDataFrame([("a", 1), ("b", 2)], SCHEMA)
    snapshots.write_batch(rows, root, 0)
    # an attempt that wrote some of its files and was never recorded
    rows.limit(1).write.parquet(f"{root}/batches/batch_id=0/attempt={'f' * 32}")
    rows.limit(1).write.parquet(f"{root}/batches/batch_id=1/attempt={'f' * 32}")
    assert snapshots.read_latest_snapshot(spark, root, SCHEMA).count() == 2
    assert snapshots.read_latest_per_key(spark, root, SCHEMA, ["k"]).count() == 2
