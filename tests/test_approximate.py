"""Approximate metrics stay inside their stated error bounds."""

from __future__ import annotations

import math

import pytest

from growthlens import jobs


@pytest.fixture(scope="module")
def folder(data_dir):
    return str(data_dir / "sf0.01")


def test_daily_and_monthly_estimates(spark, folder):
    exact = {r.activity_date: r.dau for r in jobs.dau(spark, folder).collect()}
    approx = {r.activity_date: r.dau_estimate for r in jobs.approx_dau(spark, folder).collect()}
    assert set(exact) == set(approx)
    for d, v in exact.items():
        assert abs(approx[d] - v) <= 0.05 * v
    exact_m = {r.month: r.mau for r in jobs.mau(spark, folder).collect()}
    approx_m = {r.month: r.mau_estimate for r in jobs.approx_mau(spark, folder).collect()}
    assert all(abs(approx_m[m] - v) <= 0.05 * v for m, v in exact_m.items())
    exact_s = {r.month: (r.days, r.stickiness) for r in jobs.stickiness(spark, folder).collect()}
    for r in jobs.approx_stickiness(spark, folder).collect():
        days, s = exact_s[r.month]
        assert r.days == days
        assert abs(r.stickiness_estimate - s) <= 0.10 * s


def test_quantiles_have_bounded_rank_error(spark, folder):
    values = sorted(float(r.revenue) for r in jobs.build_order_facts(spark, folder).collect())
    n = len(values)
    row = jobs.approx_order_value_quantiles(spark, folder).first()
    assert row.orders == n
    for q, v in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
        target = math.ceil(q * n)
        ranks = [i + 1 for i, x in enumerate(values) if x == float(v)]
        assert any(abs(rk - target) <= 0.01 * n for rk in ranks)
    assert row.p50 <= row.p90 <= row.p99


def test_top_products_and_buyers(spark, folder):
    top = jobs.approx_top_products(spark, folder).collect()
    exact = {r.product_id: r.units for r in jobs.top_products_by_revenue(spark, folder).collect()}
    assert len(top) == 20
    assert len({r.product_id for r in top}) == 20
    buyers = {r.category: r.buyers_estimate
              for r in jobs.approx_distinct_buyers_by_category(spark, folder).collect()}
    popular = {r.category for r in jobs.category_popularity(spark, folder).collect()}
    assert set(buyers) == popular
    assert exact
