"""Segments and recommendations, held against plain versions; small rows are made up here."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import numpy as np

from tallyhouse.operators.recommend import recommend_products
from tallyhouse.operators.segments import customer_values, segment_customers
from tallyhouse.plans import customers
from tallyhouse.plans.sql_parts import DATED_SALES_CTE
from tallyhouse.schemas import VEHICLE_SALES
from tests.oracle import duck


def sales(spark, rows):
    """Sale rows from (customer, product, price, day)."""
    return spark.createDataFrame(
        [(i, customer, "x", 1, None if price is None else Decimal(price), day, product,
          dt.datetime(2025, 1, 1)) for i, (customer, product, price, day) in enumerate(rows)],
        VEHICLE_SALES)


MOST_BOUGHT_HITS_SQL = f"""
WITH {DATED_SALES_CTE},
     bought AS (SELECT DISTINCT customer_id, product_name FROM dated
                WHERE product_name IS NOT NULL AND sale_day < DATE '2025-10-01'),
     later AS (SELECT DISTINCT customer_id, product_name FROM dated
               WHERE product_name IS NOT NULL AND sale_day >= DATE '2025-10-01'),
     popular AS (SELECT product_name, COUNT(*) AS buyers FROM bought GROUP BY 1
                 ORDER BY 2 DESC, 1 LIMIT 300),
     offers AS (SELECT c.customer_id, p.product_name
                FROM (SELECT DISTINCT customer_id FROM bought) c CROSS JOIN popular p
                ANTI JOIN bought b ON b.customer_id = c.customer_id
                                      AND b.product_name = p.product_name
                QUALIFY row_number() OVER (PARTITION BY c.customer_id
                                           ORDER BY buyers DESC, p.product_name) <= 5)
SELECT COUNT(*) FROM offers JOIN later USING (customer_id, product_name)
"""


def test_recommendations_hit_as_often_as_the_most_bought_products(spark, sf001):
    offers = customers.recommend_products(spark, sf001).collect()
    con = duck(sf001)
    later = set(con.execute(f"""WITH {DATED_SALES_CTE} SELECT DISTINCT customer_id, product_name
        FROM dated WHERE sale_day >= DATE '2025-10-01'""").fetchall())
    before = set(con.execute(f"""WITH {DATED_SALES_CTE} SELECT DISTINCT customer_id, product_name
        FROM dated WHERE sale_day < DATE '2025-10-01' AND product_name IS NOT NULL""").fetchall())
    pairs = [(o.customer_id, o.product_name) for o in offers]
    assert len(set(pairs)) == len(pairs) == 5 * len({c for c, _ in before})
    assert not before & set(pairs)
    hits = len(later & set(pairs))
    most_bought = con.execute(MOST_BOUGHT_HITS_SQL).fetchone()[0]
    assert hits >= 0.9 * most_bought


def test_similar_purchases_decide(spark):
    day = "2025-01-01"
    rows = [(c, p, "1", day) for c in range(400) for p in ("oil", "filter")]
    rows += [(c, "wax", "1", day) for c in range(400, 1400)]
    rows += [(5000, "oil", "1", day), (5001, "wax", "1", day), (5001, "wax", "1", day),
             (5002, "oil", "1", "2025-12-01"), (5003, "oil", "1", None), (5003, None, "1", day)]
    got = recommend_products(sales(spark, rows), dt.date(2025, 10, 1), 2).collect()
    of = {c: [r.product_name for r in sorted(got, key=lambda r: r.Rank) if r.customer_id == c]
          for c in (5000, 5001, 5002, 5003, 3)}
    assert of == {5000: ["filter", "wax"], 5001: ["oil", "filter"], 5002: [], 5003: [],
                  3: ["wax"]}


def test_nothing_to_learn_from(spark):
    assert recommend_products(sales(spark, []), dt.date(2025, 10, 1)).count() == 0
    assert segment_customers(sales(spark, [])).count() == 0


def _spread(points, segments):
    return sum(((points[segments == s] - points[segments == s].mean(axis=0)) ** 2).sum()
               for s in np.unique(segments))


def _plain_grouping(points, k, rng):
    centres = points[rng.choice(len(points), k, replace=False)]
    nearest = None
    while True:
        moved = ((points[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
        if nearest is not None and (moved == nearest).all():
            return _spread(points, nearest)
        nearest = moved
        centres = np.array([points[nearest == s].mean(axis=0) if (nearest == s).any()
                            else centres[s] for s in range(k)])


def test_segments_are_as_close_as_the_best_of_ten_plain_groupings(spark, sf001):
    rows = customers.segment_customers(spark, sf001).collect()
    points = np.array([[r.days_since, r.purchases, float(r.Total_Price)] for r in rows])
    points = np.log1p(np.maximum(points, 0))
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    segments = np.array([r.segment for r in rows])
    assert set(segments) == {1, 2, 3, 4, 5}
    rng = np.random.default_rng(1)
    least = min(_plain_grouping(points, 5, rng) for _ in range(10))
    assert _spread(points, segments) <= 1.1 * least


def test_customer_values(spark):
    rows = [(1, "a", "5", "2025-01-01"), (1, "b", None, "2025-01-03"), (2, "a", None, "2025-01-11"),
            (3, "a", "7", "bad"), (4, "a", "-9", "2025-01-01"), (4, "a", "100", None)]
    got = sorted(tuple(r) for r in customer_values(sales(spark, rows)).collect())
    assert got == [(1, 8, 2, Decimal("5.00")), (2, 0, 1, Decimal("0.00")),
                   (4, 10, 1, Decimal("-9.00"))]


def test_equal_customers_share_a_segment(spark):
    rows = [(c, "a", "5", "2025-01-01") for c in range(6)]
    assert {r.segment for r in segment_customers(sales(spark, rows)).collect()} == {1}
    two = rows + [(9, "a", "5000", "2025-01-01")]
    segment = {r.customer_id: r.segment for r in segment_customers(sales(spark, two)).collect()}
    assert len(set(segment.values())) == 2 and segment[9] not in {segment[c] for c in range(6)}
