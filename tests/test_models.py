"""Learned summaries: exact solutions on known inputs and the fixed-point
property of the clusters."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from growthlens import jobs
from growthlens.operators import models
from growthlens.plans.tables import ShopTables


def test_power_law_fit_recovers_parameters():
    days = np.arange(1, 31)
    a, b, rmse = models.fit_power_law(days, 0.4 * days ** -0.55)
    assert a == pytest.approx(0.4, rel=1e-6)
    assert b == pytest.approx(0.55, rel=1e-6)
    assert rmse == pytest.approx(0, abs=1e-9)


def test_power_law_fit_is_a_least_squares_optimum():
    rng = np.random.default_rng(3)
    days = np.arange(1, 31)
    rates = 0.3 * days ** -0.4 + rng.normal(0, 0.01, size=30)
    a, b, rmse = models.fit_power_law(days, rates)

    def sse(a_, b_):
        return float(np.sum((rates - a_ * days ** -b_) ** 2))

    best = sse(a, b)
    for da, db in [(1e-3, 0), (-1e-3, 0), (0, 1e-3), (0, -1e-3)]:
        assert sse(a + da, b + db) >= best


def test_least_squares_matches_numpy():
    rng = np.random.default_rng(5)
    x1, x2 = rng.normal(10, 3, 200), rng.poisson(4, 200).astype(float)
    y = 2.0 + 0.5 * x1 - 1.5 * x2 + rng.normal(0, 1, 200)
    cols = {"one": np.ones(200), "revenue_30d": x1, "active_30d": x2, "label": y}
    names = list(cols)
    row = {"n": 200}
    for i, a in enumerate(names):
        for b in names[i:]:
            row[f"{a}__{b}"] = float(cols[a] @ cols[b])
    out = models.solve_least_squares(pd.Series(row)).set_index("term")
    x = np.column_stack([np.ones(200), x1, x2])
    beta = np.linalg.lstsq(x, y, rcond=None)[0]
    assert out.loc["intercept", "coefficient"] == pytest.approx(beta[0], rel=1e-8)
    assert out.loc["revenue_30d", "coefficient"] == pytest.approx(beta[1], rel=1e-8)
    assert out.loc["active_30d", "coefficient"] == pytest.approx(beta[2], rel=1e-8)
    resid = y - x @ beta
    r2 = 1 - resid @ resid / np.sum((y - y.mean()) ** 2)
    assert out["r2"].iloc[0] == pytest.approx(r2, rel=1e-8)


def test_retention_fit_on_tables(spark, data_dir):
    row = jobs.retention_curve_fit(spark, str(data_dir / "sf0.01")).first()
    assert row.a > 0 and math.isfinite(row.b) and row.rmse >= 0
    assert row.r_90 == pytest.approx(row.a * 90 ** -row.b)


def test_clusters_are_a_lloyd_fixed_point(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    clusters = jobs.behavior_clusters(spark, folder)
    points = models.behaviour_points(ShopTables.from_raw(spark, folder))
    joined = clusters.join(points, "user_id").toPandas()
    assert sorted(joined["cluster"].unique()) == [0, 1, 2, 3]
    cents = joined.groupby("cluster")[["c_active", "c_orders", "c_revenue"]].first()
    means = joined.groupby("cluster")[["p_active", "p_orders", "p_revenue"]].mean()
    assert np.allclose(cents.to_numpy(), means.to_numpy(), atol=1e-9)
    p = joined[["p_active", "p_orders", "p_revenue"]].to_numpy()
    d = ((p[:, None, :] - cents.to_numpy()[None, :, :]) ** 2).sum(axis=2)
    own = d[np.arange(len(p)), joined["cluster"].to_numpy()]
    assert np.all(own <= d.min(axis=1) + 1e-9)


def test_ltv_forecast_terms(spark, data_dir):
    rows = jobs.ltv_forecast(spark, str(data_dir / "sf0.01")).collect()
    assert [r.term for r in rows] == ["intercept", "revenue_30d", "active_30d"]
    assert len({r.n for r in rows}) == 1 and rows[0].n > 0
    assert 0 <= rows[0].r2 <= 1


def test_clusters_must_settle(spark, data_dir):
    with pytest.raises(RuntimeError, match="still change cluster"):
        models.behavior_clusters(ShopTables.from_raw(spark, str(data_dir / "sf0.001")), max_iterations=1)


def test_decomposition_recovers_a_known_season():
    """A made-up two-year series with straight trend, one yearly wave and noise."""
    months = np.arange(24)
    season = 8 * np.cos(2 * np.pi * (months + 1) / 12) + 3 * np.sin(2 * np.pi * (months + 1) / 12)
    noise = np.random.default_rng(8).normal(0, 0.5, 24)
    trend, seasonal = models.decompose(100 + 2 * months + season + noise, months % 12 + 1)
    assert np.isnan(trend).sum() == 12
    assert np.abs(seasonal - season).max() < 1.0
    rest = (100 + 2 * months + season + noise - trend - seasonal)[6:18]
    assert 0.1 < rest.std() < 1.0


def test_seasonal_parts_add_up(spark, data_dir):
    rows = jobs.seasonal_decomposition(spark, str(data_dir / "sf0.01")).collect()
    known = [r for r in rows if r.trend is not None]
    assert len(known) == len(rows) - 12 and all(r.remainder is None for r in rows if r.trend is None)
    assert len({round(r.remainder, 6) for r in known}) > 6
