"""Approximate KPIs stay within their stated error bounds of the exact answer."""

import pytest

from supplyspark.jobs import JOBS
from supplyspark.plans.star_sql import with_star
from tests.compare import duck_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_customers_within_five_percent(spark, data_root, folder):
    source = f"{data_root}/{folder}"
    _, exact = duck_rows(source, with_star(
        "SELECT strftime(OrderDate, '%Y-%m'), count(DISTINCT CustomerID) FROM fo GROUP BY 1"))
    exact = dict(exact)
    got = {r.YearMonth: r.EstimatedCustomers for r in JOBS["approx_distinct_customers_by_month"](spark, source).collect()}
    assert set(got) == set(exact)
    for month, n in exact.items():
        assert abs(got[month] - n) <= 0.05 * n, (month, got[month], n)


def _rank_ok(values, v, q, tol=0.01):
    n = len(values)
    le = sum(1 for x in values if x <= v) / n
    lt = sum(1 for x in values if x < v) / n
    return le >= q - tol and lt <= q + tol


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_transit_percentiles_rank_error(spark, data_root, folder):
    source = f"{data_root}/{folder}"
    _, rows = duck_rows(source, with_star("SELECT CarrierName, DeliveryDays FROM fs WHERE DeliveryDays IS NOT NULL"))
    by_carrier = {}
    for c, d in rows:
        by_carrier.setdefault(c, []).append(d)
    for r in JOBS["approx_transit_percentiles_by_carrier"](spark, source).collect():
        values = by_carrier[r.CarrierName]
        assert r.Shipments == len(values)
        for q, v in ((0.5, r.P50), (0.9, r.P90), (0.99, r.P99)):
            assert _rank_ok(values, v, q), (r.CarrierName, q, v)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_order_value_quartiles_rank_error(spark, data_root, folder):
    source = f"{data_root}/{folder}"
    _, rows = duck_rows(source, with_star("SELECT Category, Revenue FROM fo"))
    by_cat = {}
    for c, v in rows:
        by_cat.setdefault(c, []).append(v)
    for r in JOBS["approx_order_value_quantiles_by_category"](spark, source).collect():
        values = by_cat[r.Category]
        assert r.Orders == len(values)
        for q, v in ((0.25, r.Q1), (0.5, r.Q2), (0.75, r.Q3)):
            assert v in values and _rank_ok(values, v, q), (r.Category, q, v)
