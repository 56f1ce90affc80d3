"""Survival curves and the log-rank test against a plain implementation."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from growthlens.operators import survival
from growthlens.plans.tables import ShopTables
from growthlens.sources.raw import RAW_SCHEMAS

START = dt.datetime(2024, 1, 1, 12)


def shop(spark, users, days):
    """Made-up users (id, channel number or None, registration day) and active days."""
    t = ShopTables(spark)
    rows = {
        "campaigns": [(c, f"c{c}", name, "brand", START.date(), None, None) for c, name in ((1, "search"), (2, "email"))],
        "app_users": [(u, START + dt.timedelta(days=at), c, None, None) for u, c, at in users],
        "activity": [(i, u, START + dt.timedelta(days=d), START, "search", None, None) for i, (u, d) in enumerate(days)],
    }
    for name, table in rows.items():
        t.use(f"raw:{name}", spark.createDataFrame(table, RAW_SCHEMAS[name]))
    return t


def plain_outcomes(users, days):
    """(channel, outcome, day or None, days observed), walking day by day."""
    as_of, found = max(d for _, d in days), []
    names = {1: "search", 2: "email", None: "organic", 9: "unknown"}
    for user, campaign, registered in users:
        if registered > as_of:
            continue
        active = {d - registered for u, d in days if u == user}
        observed = as_of - registered
        returned = next((d for d in range(1, observed + 1) if d in active), None)
        churned = next((d for d in range(30, observed + 1) if not active & set(range(d - 29, d + 1))), None)
        found += [(names[campaign], "return", returned, observed), (names[campaign], "churn", churned, observed)]
    return found


def at_risk(rows, day):
    return sum(observed >= day and (event is None or event >= day) for _, _, event, observed in rows)


@pytest.fixture(scope="module")
def made_up():
    draw = random.Random(4)
    users = [(u, draw.choice([1, 1, 2, None, 9]), draw.randrange(0, 130)) for u in range(120)]
    days = [(draw.randrange(0, 125), draw.randrange(0, 121)) for _ in range(900)]
    days += [(u, at) for u, _, at in users if at <= 120]
    return users, days


def test_curves(spark, made_up):
    outcomes = plain_outcomes(*made_up)
    found = {(r.channel, r.outcome, r.day_n): (r.events, r.at_risk, r.survival)
             for r in survival.return_and_churn_curves(shop(spark, *made_up)).collect()}
    expected = {}
    for channel, outcome in {row[:2] for row in outcomes}:
        rows, stay = [r for r in outcomes if r[:2] == (channel, outcome)], 1.0
        for day in sorted({r[2] for r in rows} - {None}):
            events, risk = sum(r[2] == day for r in rows), at_risk(rows, day)
            stay *= 1 - events / risk
            expected[channel, outcome, day] = (events, risk, pytest.approx(stay, abs=1e-12))
    assert len({key[0] for key in expected}) == 4 and found == expected


def test_log_rank(spark, made_up):
    outcomes = plain_outcomes(*made_up)
    found = {(r.channel, r.outcome): tuple(r)[2:] for r in survival.channel_survival_test(shop(spark, *made_up)).collect()}
    expected = {}
    for channel, outcome in {row[:2] for row in outcomes}:
        everyone = [r for r in outcomes if r[1] == outcome]
        own = [r for r in everyone if r[0] == channel]
        mean = variance = 0.0
        for day in {r[2] for r in everyone} - {None}:
            total, n, d = at_risk(everyone, day), at_risk(own, day), sum(r[2] == day for r in everyone)
            mean += n * d / total
            variance += d * (n / total) * (1 - n / total) * (total - d) / (total - 1) if total > 1 else 0
        events = sum(r[2] is not None for r in own)
        chi_square = pytest.approx((events - mean) ** 2 / variance) if variance else None
        expected[channel, outcome] = (len(own), events, pytest.approx(mean), pytest.approx(variance), chi_square)
    assert found == expected


def test_nobody_has_an_outcome_yet(spark):
    t = shop(spark, [(1, 1, 0), (2, None, 0)], [(1, 0), (2, 0)])
    assert survival.return_and_churn_curves(t).collect() == []
    assert {tuple(r)[2:] for r in survival.channel_survival_test(t).collect()} == {(1, 0, 0.0, 0.0, None)}


def test_everyone_returned(spark):
    """Then the curve is the plain share that has not come back, down to 0."""
    t = shop(spark, [(u, 1, 0) for u in range(4)], [(u, u + 1) for u in range(4)])
    curve = [r.survival for r in survival.return_and_churn_curves(t).where("outcome = 'return'").orderBy("day_n").collect()]
    assert curve == pytest.approx([0.75, 0.5, 0.25, 0.0])
