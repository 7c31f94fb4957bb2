"""Every query that has an expected-result statement returns exactly what DuckDB returns
over the same tables, on the regular tables and on the copy with odd rows."""

from __future__ import annotations

import pytest

from tallyhouse.plans import (
    catalog,
    customers,
    expenses,
    files,
    inventory,
    products,
    profile,
    sales,
    streams,
)
from tests.oracle import check

MODULES = (sales, expenses, inventory, catalog, customers, products, files, profile,
           streams)
FRAGMENTS = {"SALE_DAY_SQL", "FOLDED_CATEGORY_SQL", "DATED_SALES_CTE", "LATEST_SALES_SQL"}


def _cases():
    for mod in MODULES:
        for attr in sorted(vars(mod)):
            if attr.endswith("_SQL") and attr not in FRAGMENTS:
                name = attr[: -len("_SQL")].lower()
                yield pytest.param(getattr(mod, name), getattr(mod, attr), id=name)


CASES = list(_cases())


def test_every_expected_result_statement_has_a_query():
    assert len(CASES) >= 40


@pytest.mark.parametrize("query,sql", CASES)
def test_matches_expected_sf001(spark, sf001, query, sql):
    check(query(spark, sf001), sql, sf001)


@pytest.mark.parametrize("query,sql", CASES)
def test_matches_expected_odd_rows(spark, odd, query, sql):
    check(query(spark, odd), sql, odd)
