"""Price outliers against a brute-force check with exact medians."""

from __future__ import annotations

import duckdb
import pytest

from tallyhouse.operators.quality import price_outliers
from tallyhouse.plans import sales
from tallyhouse.schemas import VEHICLE_SALES


def _brute_force(tables_dir: str, factor: float) -> set[int]:
    rows = duckdb.sql(f"""
        WITH m AS (SELECT product_name, quantile_disc(price, 0.5) AS med
                   FROM '{tables_dir}/vehicle_sales.parquet'
                   WHERE price IS NOT NULL AND product_name IS NOT NULL GROUP BY 1)
        SELECT s.transaction_id FROM '{tables_dir}/vehicle_sales.parquet' s
        JOIN m USING (product_name)
        WHERE m.med > 0 AND s.price / m.med > {factor}""").fetchall()
    return {r[0] for r in rows}


@pytest.mark.parametrize("factor", [5.0, 20.0])
def test_matches_exact_medians(spark, sf001, odd, factor):
    for tables in (sf001, odd):
        got = {r.transaction_id for r in sales.sales_price_outliers(spark, tables, factor).collect()}
        assert got == _brute_force(tables, factor)


def test_small_hand_made_groups(spark):
    from decimal import Decimal as D
    import datetime as dt
    t = dt.datetime(2024, 1, 1)
    # made-up rows: one price keyed in a hundred times too high
    rows = [(i, 1, "C", 1, D(p), "2024-01-01", "P", t)
            for i, p in enumerate(["100.00", "110.00", "95.00", "10000.00", "105.00"])]
    rows.append((9, 1, "C", 1, None, "2024-01-01", "P", t))
    rows.append((10, 1, "C", 1, D("5.00"), "2024-01-01", None, t))
    got = price_outliers(spark.createDataFrame(rows, VEHICLE_SALES)).collect()
    assert [(r.transaction_id, r.median_price) for r in got] == [(3, D("105.00"))]
