"""Catalogue flattening and drawing a product for each sale."""

from __future__ import annotations

import contextlib
import io
from tallyhouse.plans.catalog import sales_catalog_check
from tallyhouse.sources.tables import read_table


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_shuffled_catalogue_check_reads_only_its_columns(spark, sf001):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_of(sales_catalog_check(spark, sf001))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "SortMergeJoin" in plan
    assert ("ReadSchema: struct<transaction_id:bigint,product_category:string,"
            "product_name:string,received_at:timestamp>") in plan
