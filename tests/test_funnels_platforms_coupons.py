"""Hand-checked values of the funnel, platform, coupon, device-retention and
per-channel monthly ARPU queries. The small shop of tests/shop.py is reused;
where its rows carry no funnel events, platforms or coupon mix, made-up rows
for the test replace its raw activity or orders."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from growthlens.operators import engagement, monetization, sessions
from growthlens.sources.raw import RAW_SCHEMAS
from tests.shop import money, shop_tables, ts


@pytest.fixture(scope="module")
def t(spark):
    return shop_tables(spark)


def _events(spark, rows):
    """Raw activity from (event_id, user_id, time, event_type, platform)."""
    return spark.createDataFrame(
        [(eid, user, ts(when), ts(when) + dt.timedelta(seconds=5), kind, platform, "/")
         for eid, user, when, kind, platform in rows],
        RAW_SCHEMAS["activity"])


def test_daily_closed_funnel(spark):
    t = shop_tables(spark).use("raw:activity", _events(spark, [
        # User 1 views, adds to cart and buys without a checkout event.
        (1, 1, "2024-01-01 10:00", "product_view", "ios"),
        (2, 1, "2024-01-01 10:05", "add_to_cart", "ios"),
        (3, 1, "2024-01-01 10:10", "purchase", "ios"),
        # User 2 adds to cart and checks out without viewing a product.
        (4, 2, "2024-01-01 11:00", "add_to_cart", "web"),
        (5, 2, "2024-01-01 11:05", "checkout_start", "web"),
        (6, 3, "2024-01-02 09:00", "product_view", "web"),
        (7, 1, "2024-01-03 09:00", "screen_view", "ios"),
    ]))
    rows = {(str(r.activity_date), r.step): r
            for r in engagement.funnel_by_event_type(t).collect()}
    assert len(rows) == 12
    day1 = [rows[("2024-01-01", s)] for s in engagement.FUNNEL_STEPS]
    assert [r.active_users for r in day1] == [2, 2, 2, 2]
    assert [r.users for r in day1] == [1, 2, 1, 1]
    assert [r.funnel_users for r in day1] == [1, 1, 0, 0]
    assert [r.step_conversion for r in day1] == [0.5, 1.0, 0.0, None]
    assert [r.overall_conversion for r in day1] == [1.0, 1.0, 0.0, 0.0]
    quiet = [rows[("2024-01-03", s)] for s in engagement.FUNNEL_STEPS]
    assert [r.funnel_users for r in quiet] == [0, 0, 0, 0]
    assert quiet[0].step_conversion == 0.0 and quiet[0].overall_conversion is None


def test_platform_sessions_are_cut_per_platform(spark):
    t = shop_tables(spark).use("raw:activity", _events(spark, [
        (1, 1, "2024-01-01 10:00", "screen_view", " iOS"),
        (2, 1, "2024-01-01 10:20", "screen_view", "ios"),
        # Switching to the web starts a web session; the iOS one goes on.
        (3, 1, "2024-01-01 10:25", "screen_view", "web"),
        (4, 1, "2024-01-01 10:40", "screen_view", "IOS"),
        # More than 30 minutes after the last iOS event: a new session.
        (5, 1, "2024-01-01 11:30", "screen_view", "ios"),
        (6, 2, "2024-01-02 08:00", "screen_view", None),
        (7, 2, "2024-01-02 08:00", "screen_view", "\tWeb"),
    ]))
    rows = {r.platform: r for r in sessions.platform_engagement(t).collect()}
    assert set(rows) == {"ios", "web", "unknown"}
    ios = rows["ios"]
    assert (ios.active_users, ios.user_days, ios.events, ios.sessions) == (1, 1, 4, 2)
    assert ios.avg_session_seconds == pytest.approx((2400 + 0) / 2)
    assert ios.avg_events_per_session == pytest.approx(2.0)
    web = rows["web"]
    assert (web.active_users, web.user_days, web.events, web.sessions) == (2, 2, 2, 2)
    assert web.avg_dau == pytest.approx(2 / 2)
    assert ios.avg_dau == pytest.approx(1 / 2)
    assert rows["unknown"].sessions_per_user == pytest.approx(1.0)


def test_coupon_effect(spark):
    def order(order_id, user, when, coupon):
        return (order_id, user, ts(when), "paid", ts(when), coupon)

    purchases = spark.createDataFrame([
        order(1, 1, "2024-01-01 10:00", "save10"),
        order(2, 1, "2024-01-10 10:00", None),
        order(3, 2, "2024-01-01 12:00", "  "),
        order(4, 2, "2024-02-10 12:00", None),
        order(5, 3, "2024-01-05 09:00", " Save10"),
        # Created with a coupon, then cancelled: not a paid order.
        (6, 3, ts("2024-01-06 09:00"), "created", ts("2024-01-06 09:00"), "save10"),
        (6, 3, ts("2024-01-06 09:00"), "cancelled", ts("2024-01-06 10:00"), "save10"),
    ], RAW_SCHEMAS["purchases"])
    lines = spark.createDataFrame([
        (1, 1, 1, 1, money("10.00")), (2, 1, 2, 2, money("100.00")),
        (3, 1, 1, 1, money("10.00")), (4, 1, 1, 1, money("10.00")),
        (5, 1, 1, 3, money("10.00")), (6, 1, 1, 1, money("10.00")),
    ], RAW_SCHEMAS["purchase_lines"])
    t = shop_tables(spark).use("raw:purchases", purchases).use("raw:purchase_lines", lines)
    rows = {r.uses_coupon: r for r in monetization.coupon_effect(t).collect()}
    with_coupon, without = rows[True], rows[False]
    assert (with_coupon.orders, with_coupon.buyers, with_coupon.revenue) == (
        2, 2, Decimal("40.00"))
    assert with_coupon.aov == pytest.approx(20.0)
    assert with_coupon.units_per_order == pytest.approx(2.0)
    assert (without.orders, without.buyers, without.revenue) == (3, 2, Decimal("220.00"))
    assert without.units_per_order == pytest.approx(4 / 3)
    # Users 1 and 3 started with a coupon; only user 1 came back within 30 days.
    assert (with_coupon.first_buyers, with_coupon.repeaters) == (2, 1)
    assert with_coupon.repeat_rate == pytest.approx(0.5)
    assert (without.first_buyers, without.repeaters, without.repeat_rate) == (1, 0, 0.0)


def test_retention_by_device(t):
    rows = {(r.device, r.day_n): (r.retained, r.new_users)
            for r in engagement.retention_by_device(t).collect()}
    assert rows == {
        ("mobile", 1): (1, 3), ("mobile", 7): (2, 3), ("mobile", 30): (1, 3),
        ("desktop", 1): (2, 2), ("desktop", 7): (0, 2), ("desktop", 30): (0, 2),
        ("unknown", 1): (0, 1), ("unknown", 7): (0, 1), ("unknown", 30): (0, 1),
    }


def test_arpu_by_channel_month(t):
    rows = {(r.channel, str(r.month)): r
            for r in monetization.arpu_by_channel_month(t).collect()}
    assert len(rows) == 10
    search = rows[("search", "2024-01-01")]
    assert (search.users, search.payers, search.revenue) == (2, 1, Decimal("320.00"))
    assert (search.arpu, search.arppu) == (160.0, 320.0)
    quiet = rows[("search", "2024-02-01")]
    assert (quiet.users, quiet.payers, quiet.arpu, quiet.arppu) == (2, 0, 0.0, None)
    assert rows[("social", "2024-02-01")].revenue == Decimal("300.00")
    assert rows[("organic", "2024-02-01")].arppu == 50.0
    # Email's only user signed up in February: no base in January.
    assert rows[("email", "2024-01-01")].users == 0
    assert rows[("email", "2024-01-01")].arpu is None
    assert rows[("unknown", "2024-02-01")].users == 1
    active = {(r.channel, str(r.month)): r.users for r in
              monetization.arpu_by_channel_month(t, denominator="active").collect()}
    assert active[("search", "2024-01-01")] == 2 and active[("search", "2024-02-01")] == 0


def test_daily_ordered_funnel(spark):
    t = shop_tables(spark).use("raw:activity", _events(spark, [
        # User 1 views, adds to cart and buys without a checkout event.
        (1, 1, "2024-01-01 10:00", "product_view", "ios"),
        (2, 1, "2024-01-01 10:05", "add_to_cart", "ios"),
        (3, 1, "2024-01-01 10:10", "purchase", "ios"),
        # User 2 adds to cart and checks out before viewing a product.
        (4, 2, "2024-01-01 11:00", "add_to_cart", "web"),
        (5, 2, "2024-01-01 11:05", "checkout_start", "web"),
        (6, 2, "2024-01-01 11:10", "product_view", "web"),
        # User 3 views and adds at the same instant; the purchase before the
        # checkout does not count, the one after it does.
        (7, 3, "2024-01-01 09:00", "product_view", "web"),
        (8, 3, "2024-01-01 09:00", "add_to_cart", "web"),
        (9, 3, "2024-01-01 09:20", "purchase", "web"),
        (10, 3, "2024-01-01 09:30", "checkout_start", "web"),
        (11, 3, "2024-01-01 09:40", "purchase", "web"),
        # User 4 buys first and browses afterwards.
        (12, 4, "2024-01-02 08:00", "purchase", "ios"),
        (13, 4, "2024-01-02 08:10", "product_view", "ios"),
        (14, 4, "2024-01-02 08:20", "add_to_cart", "ios"),
        (15, 4, "2024-01-02 08:30", "checkout_start", "ios"),
        (16, 1, "2024-01-03 09:00", "screen_view", "ios"),
    ]))
    ordered = {(str(r.activity_date), r.step): r
               for r in engagement.ordered_funnel_by_event_type(t).collect()}
    closed = {(str(r.activity_date), r.step): r
              for r in engagement.funnel_by_event_type(t).collect()}
    assert len(ordered) == 12

    def column(rows, date, name):
        return [getattr(rows[(date, s)], name) for s in engagement.FUNNEL_STEPS]

    assert column(ordered, "2024-01-01", "active_users") == [3, 3, 3, 3]
    assert column(ordered, "2024-01-01", "users") == [3, 3, 2, 2]
    assert column(ordered, "2024-01-01", "funnel_users") == [3, 2, 1, 1]
    assert column(closed, "2024-01-01", "funnel_users") == [3, 3, 2, 1]
    assert column(ordered, "2024-01-01", "step_conversion") == pytest.approx(
        [1.0, 2 / 3, 0.5, 1.0])
    assert column(ordered, "2024-01-01", "overall_conversion") == pytest.approx(
        [1.0, 2 / 3, 1 / 3, 1 / 3])
    assert column(ordered, "2024-01-02", "funnel_users") == [1, 1, 1, 0]
    assert column(closed, "2024-01-02", "funnel_users") == [1, 1, 1, 1]
    quiet = [ordered[("2024-01-03", s)] for s in engagement.FUNNEL_STEPS]
    assert [r.funnel_users for r in quiet] == [0, 0, 0, 0]
    assert quiet[0].step_conversion == 0.0 and quiet[0].overall_conversion is None


def _deepest_ordered_step(events, steps):
    """Exhaustive search: the longest prefix of ``steps`` matched by events
    with non-decreasing times, trying every choice of event per step."""
    best = 0

    def extend(k, after):
        nonlocal best
        best = max(best, k)
        if k == len(steps):
            return
        for when, kind in events:
            if kind == steps[k] and (after is None or when >= after):
                extend(k + 1, when)

    extend(0, None)
    return best


def test_ordered_funnel_matches_exhaustive_search(spark):
    import random

    rng = random.Random(7)
    kinds = [*engagement.FUNNEL_STEPS, "screen_view"]
    rows, eid = [], 0
    # Made-up events: 40 users over two days, a few minutes apart, with ties.
    for user in range(1, 41):
        for date in ("2024-01-01", "2024-01-02"):
            for _ in range(rng.randint(0, 7)):
                eid += 1
                minute = rng.randint(0, 6)
                rows.append((eid, user, f"{date} 10:{minute:02d}", rng.choice(kinds), "web"))
    t = shop_tables(spark).use("raw:activity", _events(spark, rows))
    got = {(str(r.activity_date), r.step_no): r.funnel_users
           for r in engagement.ordered_funnel_by_event_type(t).collect()}
    per_day = {}
    for _, user, when, kind, _ in rows:
        per_day.setdefault((when[:10], user), []).append((when, kind))
    want = {}
    for (date, _), events in per_day.items():
        deepest = _deepest_ordered_step(events, engagement.FUNNEL_STEPS)
        for step_no in range(1, len(engagement.FUNNEL_STEPS) + 1):
            want[(date, step_no)] = want.get((date, step_no), 0) + (deepest >= step_no)
    assert got == want
