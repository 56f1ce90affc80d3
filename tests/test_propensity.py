"""The purchase model: its minimum, its special cases and its features."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest

from growthlens.operators import propensity
from growthlens.plans.tables import ShopTables
from growthlens.sources.raw import RAW_SCHEMAS

START = dt.datetime(2024, 1, 1, 12)


def shop(spark, users, orders, days=()):
    """Made-up users (id, registration day), paid orders and active days (user, day)."""
    at = lambda d: START + dt.timedelta(days=d)
    rows = {"campaigns": [], "products": [], "purchase_lines": [],
            "app_users": [(u, at(d), None, None, None) for u, d in users],
            "purchases": [(i, u, at(d), "paid", at(d), None) for i, (u, d) in enumerate(orders)],
            "activity": [(i, u, at(d), at(d), "search", None, None) for i, (u, d) in enumerate(days)]}
    t = ShopTables(spark)
    for name, table in rows.items():
        t.use(f"raw:{name}", spark.createDataFrame(table, RAW_SCHEMAS[name]))
    return t


def scores(t):
    return {r.user_id: r.purchase_probability for r in propensity.score_purchase_propensity(t).collect()}


def test_gradient_is_zero_at_the_weights(spark):
    draw = np.random.default_rng(2)
    x = draw.gamma(2.0, 1.0, (600, 3))
    y = (draw.random(600) < 1 / (1 + np.exp(-(x @ [1.5, -1.0, 0.4] - 1)))).astype(int)
    rows = spark.createDataFrame([(*map(float, a), int(b)) for a, b in zip(x, y)],
                                 "active double, bought double, age double, bought_next int")
    weights = propensity.fit_logistic(rows)
    p = 1 / (1 + np.exp(-(weights[0] + x @ weights[1:])))
    gradient = np.array([(p - y).mean(), *((p - y) @ x / 600 + 2 * propensity.PENALTY * weights[1:])])
    assert np.abs(gradient).max() < 1e-9
    assert weights[1] > 0 > weights[2]


def test_separated_users_still_settle(spark):
    rows = spark.createDataFrame([(float(i), 0.0, 0.0, int(i > 9)) for i in range(20)],
                                 "active double, bought double, age double, bought_next int")
    weights = propensity.fit_logistic(rows)
    assert np.isfinite(weights).all() and weights[1] > 0


def test_features_by_hand(spark):
    t = shop(spark, [(1, 0), (2, 50), (3, 70)], [(1, 5), (1, 60), (1, 90)], [(1, 31), (1, 32), (1, 60), (1, 61)])
    day = propensity.F.lit((START + dt.timedelta(days=60)).date())
    found = {r.user_id: tuple(r)[1:] for r in propensity.features_at(t, day).collect()}
    assert found == {1: pytest.approx((math.log(4), math.log(3), math.log(61))),
                     2: pytest.approx((0, 0, math.log(11)))}


def test_special_cases(spark):
    users = [(1, 0), (2, 0)]
    assert scores(shop(spark, users, [])) == {}
    assert scores(shop(spark, users, [(1, 40), (2, 41), (2, 60)])) == {1: 1.0, 2: 1.0}
    # Only a buyer without a sign-up ordered; then nobody known was there 30 days before.
    assert scores(shop(spark, users, [(9, 40)])) == {1: 0.0, 2: 0.0}
    assert scores(shop(spark, users, [(1, 10)])) == {1: None, 2: None}


def test_users_are_scored_by_what_they_did(spark):
    users = [(u, u % 7) for u in range(40)]
    orders = [(u, d) for u in range(0, 40, 2) for d in (20, 50, 75)] + [(1, 80)]
    found = scores(shop(spark, users, orders))
    assert len(found) == 40 and min(found[u] for u in range(0, 40, 2)) > max(found[u] for u in range(3, 40, 2))
