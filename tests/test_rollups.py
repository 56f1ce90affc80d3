"""Retention without users, and subtotals and lost value worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from growthlens.operators import acquisition, advertising, engagement, monetization
from growthlens.sources.raw import RAW_SCHEMAS
from tests.shop import shop_tables


def test_retention_without_users(spark):
    t = shop_tables(spark).use("raw:app_users", spark.createDataFrame([], RAW_SCHEMAS["app_users"]))
    for operator, days in ((engagement.retention, [1, 7, 30]), (engagement.retention_curve, list(range(31)))):
        rows = operator(t).orderBy("day_n").collect()
        assert [r.day_n for r in rows] == days
        assert {(r.new_users, r.retained, r.retention) for r in rows} == {(0, 0, None)}


def test_ad_subtotals(spark):
    """Made-up campaigns: two channels, one report of an unknown campaign."""
    day, at = dt.date(2024, 1, 1), dt.datetime(2024, 1, 2)
    campaigns = [(1, "a", " Search", "brand", day, None, None), (2, "b", "social", "brand", day, None, None)]
    reports = [(1, day, 1000, 10, Decimal("5.00"), at, "api"), (2, day, 3000, 10, Decimal("15.00"), at, "api"),
               (9, day, 0, 0, Decimal("1.00"), at, "api")]
    t = shop_tables(spark)
    t.use("raw:campaigns", spark.createDataFrame(campaigns, RAW_SCHEMAS["campaigns"]))
    t.use("raw:ad_stats", spark.createDataFrame(reports, RAW_SCHEMAS["ad_stats"]))
    rows = {(r.channel, r.campaign_type): (float(r.spend), r.cpm, r.cpc, r.ctr)
            for r in advertising.ad_efficiency_rollup(t).collect()}
    assert len(rows) == 3 + 3 + 2 + 1
    assert rows[None, "brand"] == (20.0, pytest.approx(5.0), 1.0, 0.005)
    assert rows["unknown", None] == (1.0, None, None, None)
    assert rows[None, None][0] == 21.0
    t.use("ad_stats", t.ad_stats.limit(0))
    empty = advertising.ad_efficiency_rollup(t).collect()
    assert [(r.channel, r.spend, r.clicks, r.cpm) for r in empty] == [(None, 0, 0, None)]


def test_lost_order_value(spark):
    """Made-up orders of 10.00 each: paid, never paid, refunded, cancelled before and after payment."""
    def changes(order, *statuses):
        return [(order, 1, dt.datetime(2024, 1, 5), s, dt.datetime(2024, 1, 5 + i), None)
                for i, s in enumerate(statuses)]

    log = (changes(1, "created", "paid") + changes(2, "created") + changes(3, "created", "paid", "refunded")
           + changes(4, "created", "cancelled") + changes(5, "created", "paid", "cancelled"))
    lines = [(o, 1, 1, 1, Decimal("10.00")) for o in range(1, 6)]
    t = shop_tables(spark)
    t.use("raw:purchases", spark.createDataFrame(log + log[:3], RAW_SCHEMAS["purchases"]))
    t.use("raw:purchase_lines", spark.createDataFrame(lines, RAW_SCHEMAS["purchase_lines"]))
    row, = monetization.revenue_leakage(t).collect()
    assert (row.orders, row.unpaid_orders, row.cancelled_orders, row.refunded_orders) == (5, 2, 1, 1)
    assert (float(row.order_value), float(row.unpaid_value), row.lost_share) == (50.0, 20.0, pytest.approx(0.8))


def test_recent_users_do_not_lower_a_channels_value(spark):
    t = shop_tables(spark)
    before = {(r.channel, r.horizon_days): r.ltv for r in acquisition.matured_channel_value(t).collect()}
    last = t.order_facts.agg({"order_date": "max"}).first()[0]
    late = [(900 + i, dt.datetime.combine(last, dt.time()), None, "mobile", "DE") for i in range(50)]
    grown = shop_tables(spark)
    grown.use("raw:app_users", t.raw("app_users").union(spark.createDataFrame(late, RAW_SCHEMAS["app_users"])))
    after = {(r.channel, r.horizon_days): r.ltv for r in acquisition.matured_channel_value(grown).collect()}
    assert after == before and {d for _, d in before} == {30, 90, 180}
