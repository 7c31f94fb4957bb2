"""Physical plans: no Python evaluation, pruned scans, bounded shuffles."""

from __future__ import annotations

import contextlib
import io
import re

from tallyhouse.plans import catalog, expenses, inventory, sales


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def _count(plan: str, node: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node}\b", plan, re.M))


def test_reports_have_no_python_and_read_only_their_columns(spark, sf001):
    cases = [
        (sales.monthly_sales, "struct<price:decimal(18,2),sale_date:string>"),
        (sales.sales_by_product, "struct<price:decimal(18,2),product_name:string>"),
        (inventory.inventory_levels, "struct<product_category:string,quantity:int>"),
        (expenses.expenses_by_category, "struct<category:string,amount:decimal(18,2)>"),
        (expenses.monthly_expenses, "struct<amount:decimal(18,2),expense_date:date>"),
    ]
    for query, read_schema in cases:
        plan = _plan(query(spark, sf001))
        assert "EvalPython" not in plan and "PythonUDF" not in plan
        assert f"ReadSchema: {read_schema}" in plan
        assert _count(plan, "Exchange") == 1
        assert "partial_sum" in plan


def test_top_k_is_not_a_full_sort(spark, sf001):
    plan = _plan(sales.top_products_by_sales(spark, sf001))
    assert "TakeOrderedAndProject" in plan


def test_catalogue_joins_broadcast_the_small_side(spark, sf001):
    assert "BroadcastHashJoin" in _plan(catalog.assign_product(spark, sf001))
    plan = _plan(catalog.sales_catalog_check(spark, sf001))
    assert "BroadcastHashJoin" in plan and "LeftAnti" in plan


def test_net_result_needs_no_join(spark, sf001):
    plan = _plan(sales.monthly_net_result(spark, sf001))
    assert "Join" not in plan
    assert _count(plan, "Exchange") == 1


def _before_first_exchange(df) -> str:
    """The plan lines below the deepest exchange: the work done before any shuffle."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    lines = out.getvalue().splitlines()
    deepest = max(i for i, line in enumerate(lines) if "Exchange" in line)
    return "\n".join(lines[deepest:])


def test_hot_copies_are_combined_before_shuffling(spark):
    from pyspark.sql import functions as F

    from tallyhouse.operators.expenses import duplicate_expense_rows
    from tallyhouse.operators.latest import latest_per_key
    # made-up table: a third of all rows are copies of one expense, the rest unique
    rows = spark.range(30000).select(
        F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id") + 100).alias("expense_id"),
        F.lit("Rent").alias("category"), F.lit(1).cast("decimal(18,2)").alias("amount"),
        F.to_date(F.lit("2024-01-01")).alias("expense_date"), F.lit("x").alias("description"),
    )
    dup = duplicate_expense_rows(rows)
    assert "partial_count" in _before_first_exchange(dup)
    assert [(r.expense_id, r.copies, r.distinct_versions) for r in dup.collect()] == [(7, 10000, 1)]
    latest = latest_per_key(rows.withColumnRenamed("expense_id", "transaction_id")
                            .withColumn("received_at", F.current_timestamp())
                            .withColumn("price", F.lit(1)).withColumn("quantity", F.lit(1)))
    assert "WindowGroupLimit" in _before_first_exchange(latest)
    assert latest.count() == 20001


def test_sale_dates_are_parsed_once_per_scan(spark, sf0001):
    import inspect

    for name, query in inspect.getmembers(sales, inspect.isfunction):
        if name.startswith("_") or query.__module__ != sales.__name__:
            continue
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            query(spark, sf0001).explain()
        plan = out.getvalue()
        scans = len(re.findall(r"FileScan parquet \[[^\]]*sale_date", plan))
        assert plan.count("RLIKE(") <= scans, name
