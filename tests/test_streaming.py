"""Streaming jobs: results equal the batch reports, across stops and restarts.

The sales table is split, in arrival order, into several Parquet files that
are added to the source folder in two steps, with a stop in between.
"""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from tallyhouse.operators import expenses as expense_ops
from tallyhouse.operators import sales as sales_ops
from tallyhouse.sources.tables import read_table
from tallyhouse.streaming import expenses as expense_streams
from tallyhouse.streaming import sales as sales_streams
from tallyhouse.streaming.sources import run_to_end


def _split(src: str, dest: str, parts: int) -> list[str]:
    table = pq.read_table(src)
    step = -(-table.num_rows // parts)
    os.makedirs(dest, exist_ok=True)
    paths = []
    for i in range(parts):
        path = f"{dest}/chunk-{i:03d}.parquet"
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


@pytest.fixture()
def chunks(sf001, scratch):
    """Sales chunks staged outside the source folder, to be moved in step by step."""
    return _split(f"{sf001}/vehicle_sales.parquet", f"{scratch}/staged", 6)


def _arrive(paths, source):
    os.makedirs(source, exist_ok=True)
    for p in paths:
        os.replace(p, f"{source}/{os.path.basename(p)}")


def _same(a, b):
    return sorted(a.collect(), key=str) == sorted(b.collect(), key=str)


def test_monthly_sales_survives_restart(spark, sf001, scratch, chunks):
    source, report, ckpt = f"{scratch}/in", f"{scratch}/report", f"{scratch}/ckpt"
    _arrive(chunks[:3], source)
    run_to_end(sales_streams.monthly_sales(spark, source, report, ckpt, max_files_per_trigger=1))
    partial = sales_streams.read_monthly_sales(spark, report).count()
    assert partial > 0
    _arrive(chunks[3:], source)
    run_to_end(sales_streams.monthly_sales(spark, source, report, ckpt, max_files_per_trigger=1))
    want = sales_ops.monthly_sales(read_table(spark, sf001, "vehicle_sales"))
    assert _same(sales_streams.read_monthly_sales(spark, report), want)
    # a further restart with nothing new changes nothing
    run_to_end(sales_streams.monthly_sales(spark, source, report, ckpt))
    assert _same(sales_streams.read_monthly_sales(spark, report), want)


def test_dedupe_emits_each_distinct_row_once_across_restart(spark, sf001, scratch, chunks):
    source, out, ckpt = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt"
    _arrive(chunks[:2], source)
    run_to_end(sales_streams.dedupe_sales(spark, source, out, ckpt, max_files_per_trigger=1))
    _arrive(chunks[2:], source)
    run_to_end(sales_streams.dedupe_sales(spark, source, out, ckpt, max_files_per_trigger=1))
    got = spark.read.parquet(out)
    want = read_table(spark, sf001, "vehicle_sales").distinct()
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_dedupe_keeps_rows_however_late_they_arrive(spark, odd, scratch):
    paths = _split(f"{odd}/vehicle_sales.parquet", f"{scratch}/staged", 3)
    source, out, ckpt = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt"
    for path in paths:
        _arrive([path], source)
        run_to_end(sales_streams.dedupe_sales(spark, source, out, ckpt))
    want = read_table(spark, odd, "vehicle_sales").distinct()
    got = spark.read.parquet(out)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0


def test_late_flags_match_batch(spark, sf001, scratch, chunks):
    source, out, ckpt = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt"
    _arrive(chunks[:4], source)
    run_to_end(sales_streams.late_sales(spark, source, out, ckpt, max_files_per_trigger=2))
    _arrive(chunks[4:], source)
    run_to_end(sales_streams.late_sales(spark, source, out, ckpt, max_files_per_trigger=2))
    want = sales_ops.late_arrivals(read_table(spark, sf001, "vehicle_sales"))
    got = spark.read.parquet(out)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_daily_windows_with_wide_allowance_equal_batch(spark, sf001, scratch, chunks):
    source, out, ckpt = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt"
    _arrive(chunks, source)
    run_to_end(sales_streams.daily_sales_windowed(spark, source, out, ckpt,
                                                  allowance_days=3650,
                                                  max_files_per_trigger=1))
    want = sales_ops.daily_sales(read_table(spark, sf001, "vehicle_sales")).where(
        "sale_day IS NOT NULL")
    assert _same(sales_streams.read_daily_sales(spark, out), want)


def test_daily_windows_close_days(spark, sf001, scratch, chunks):
    source, out, ckpt = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt"
    _arrive(chunks, source)
    run_to_end(sales_streams.daily_sales_windowed(spark, source, out, ckpt,
                                                  allowance_days=2,
                                                  max_files_per_trigger=1))
    got = {r.sale_day: r.sale_rows for r in sales_streams.read_daily_sales(spark, out).collect()}
    sales = read_table(spark, sf001, "vehicle_sales")
    in_time = sales.where(
        "coalesce(date_diff(to_date(received_at), try_cast(substr(trim(sale_date), 1, 10) AS date))"
        " <= 2, true)")
    want = {r.sale_day: r.sale_rows for r in sales_ops.daily_sales(in_time)
            .where("sale_day IS NOT NULL").collect()}
    assert got == want
    # one batch for all files closes the same days
    run_to_end(sales_streams.daily_sales_windowed(spark, source, f"{out}2", f"{ckpt}2",
                                                  allowance_days=2))
    again = sales_streams.read_daily_sales(spark, f"{out}2").collect()
    assert {r.sale_day: r.sale_rows for r in again} == want


def test_expense_totals_stream(spark, sf001, scratch):
    paths = _split(f"{sf001}/expense_records.parquet", f"{scratch}/staged", 4)
    source, report, ckpt = f"{scratch}/in", f"{scratch}/report", f"{scratch}/ckpt"
    _arrive(paths[:1], source)
    run_to_end(expense_streams.expenses_by_category(spark, source, report, ckpt))
    _arrive(paths[1:], source)
    run_to_end(expense_streams.expenses_by_category(spark, source, report, ckpt,
                                                    max_files_per_trigger=1))
    want = expense_ops.expenses_by_category(read_table(spark, sf001, "expense_records"))
    assert _same(expense_streams.read_expenses_by_category(spark, report), want)


def test_monthly_sales_stopped_mid_stream_then_resumed(spark, sf001, scratch, chunks):
    import time
    source, report, ckpt = f"{scratch}/in", f"{scratch}/report", f"{scratch}/ckpt"
    _arrive(chunks, source)
    running = sales_streams.monthly_sales(spark, source, report, ckpt,
                                          max_files_per_trigger=1, available_now=False)
    deadline = time.time() + 120
    while time.time() < deadline:
        progress = running.lastProgress
        if progress and progress["batchId"] >= 1:
            break
        time.sleep(0.2)
    running.stop()
    run_to_end(sales_streams.monthly_sales(spark, source, report, ckpt, max_files_per_trigger=1))
    want = sales_ops.monthly_sales(read_table(spark, sf001, "vehicle_sales"))
    assert _same(sales_streams.read_monthly_sales(spark, report), want)


def test_streams_accept_uri_folders(spark, sf0001):
    from tallyhouse.plans import streams
    uri = "file://" + sf0001 + "/"
    got = streams.stream_monthly_sales(spark, uri)
    want = sales_ops.monthly_sales(read_table(spark, sf0001, "vehicle_sales"))
    assert _same(got, want)
