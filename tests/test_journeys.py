"""Last events before orders, viewed products, searches, ad alerts, recommendations
and shared users, on small tables made up for these tests."""

from __future__ import annotations

import datetime as dt
import random
from itertools import combinations

import pytest

from growthlens import jobs
from growthlens.operators import advertising, journeys, overlap, recommendations
from growthlens.plans.tables import ShopTables
from growthlens.sources.raw import RAW_SCHEMAS
from tests.shop import day, money, shop_tables, ts


def with_activity(spark, rows) -> ShopTables:
    """The small shop with other events: (event_id, user_id, time, type, page)."""
    raw = [(i, user, ts(at), ts(at), kind, "web", page) for i, user, at, kind, page in rows]
    return shop_tables(spark).use("raw:activity", spark.createDataFrame(raw, RAW_SCHEMAS["activity"]))


def test_last_event_before_an_order(spark):
    t = with_activity(spark, [
        (1, 3, "2024-01-15 09:30", "search", None), (2, 3, "2024-01-15 09:30", "add_to_cart", "/cart"),
        (2, 3, "2024-01-15 09:30", "add_to_cart", "/cart"), (3, 3, "2024-01-15 09:30", "purchase", None),
        (4, 3, "2024-01-15 09:30:01", "screen_view", None), (5, 1, "2024-01-01 10:00", "screen_view", None),
        (6, None, "2024-01-30 19:00", "screen_view", None), (7, 4, "2024-02-01 13:00:01", "screen_view", None),
    ])
    got = {r.order_id: (r.event_id, r.seconds_before) for r in journeys.last_event_before_order(t).collect()}
    # The greatest id of equal times; the nearest earlier slice, weeks before; none for user 4.
    weeks = int((ts("2024-01-30 20:00") - ts("2024-01-01 10:00")).total_seconds())
    assert got == {1: (5, weeks), 2: (5, weeks + 13 * 3600), 3: (2, 0), 5: (None, None),
                   4: (4, int((ts("2024-02-20 13:00") - ts("2024-01-15 09:30:01")).total_seconds()))}


def test_last_event_equals_a_plain_search(spark):
    rng, start = random.Random(3), ts("2024-01-01 00:00")
    events = [(i, rng.choice([1, 1, 1, 2, 3]), start + dt.timedelta(seconds=rng.randrange(0, 90_000, 30)))
              for i in range(600)]
    orders = [(i, rng.choice([1, 2, 3, 4]), start + dt.timedelta(seconds=rng.randrange(0, 200_000, 30)))
              for i in range(150)]
    frame = spark.createDataFrame([(*e, "search", None, None) for e in events],
                                  "event_id bigint, user_id bigint, event_ts timestamp_ntz, event_type string, "
                                  "platform string, page string")
    found = journeys.last_event_before(
        spark.createDataFrame(orders, "order_id bigint, user_id bigint, ordered_at timestamp_ntz"), frame).collect()
    want = {o: max(((at, e) for e, u, at in events if u == user and at <= when), default=(None, None))[1]
            for o, user, when in orders}
    assert {r.order_id: r.event and r.event.event_id for r in found} == want


def test_buyers_are_viewers_who_order_later(spark):
    t = with_activity(spark, [
        (1, 1, "2024-01-30 20:00", "screen_view", "/product/1?from=mail"), (2, 1, "2024-01-31 10:00", "search", "/product/2"),
        (3, 3, "2024-01-01 09:00", "product_view", "/product/1"), (4, 3, "2024-01-02 09:00", "product_view", "/product/1"),
        (5, 4, "2024-01-01 09:00", "product_view", "/product/01"), (6, 5, "2024-01-01 09:00", "product_view", "/product/1"),
        (7, 4, "2024-01-01 09:00", "product_view", "/Product/1"), (8, 4, "2024-01-01 09:00", "product_view", None),
    ])
    got = {r.product_id: tuple(r)[1:] for r in journeys.product_view_conversion(t).collect()}
    assert got == {1: (3, 2, pytest.approx(2 / 3)), 2: (1, 0, 0.0)}


def test_searches_and_the_products_found(spark):
    t = with_activity(spark, [
        (1, 1, "2024-01-01 10:00", "search", "/search?q=Red++Lamp&page=2"), (1, 1, "2024-01-01 10:00", "search", "/search?q=Red++Lamp&page=2"),
        (2, 1, "2024-01-01 10:30", "product_view", None), (3, 2, "2024-01-01 10:59", "search", "/search?q=+red\tlamp+"),
        (4, 2, "2024-01-01 11:29:00.000001", "product_view", None), (5, 2, "2024-01-01 12:00", "search", "/search?q=100%25"),
        (6, 2, "2024-01-01 12:00", "product_view", None), (7, 2, "2024-01-01 12:00", "search", "/search?q=++&x=1"),
        (8, 3, "2024-01-01 12:01", "search", "/search?q=red+lamp"), (9, 1, "2024-01-01 12:02", "product_view", None),
        (10, 3, "2024-01-01 12:03", "search", None), (11, 3, "2024-01-01 12:03", "search", "/help"),
    ])
    got = {r.term: tuple(r)[1:] for r in journeys.search_terms(t).collect()}
    assert got == {"red lamp": (3, 3, 1, pytest.approx(1 / 3)), "100%25": (1, 1, 0, 0.0)}


def test_alerts_need_history_and_a_break(spark):
    def reports(campaign, days, last):
        # Spend swings between 9 and 11: median 10, deviation 1. Then comes the judged day.
        for n, spend in enumerate(["9" if n % 2 else "11" for n in range(days)] + [last]):
            date = day("2024-03-01") + dt.timedelta(days=n)
            yield campaign, date, 1000, 10, money(spend), dt.datetime.combine(date, dt.time(23)), "api"
    rows = [*reports(1, 14, "15"), *reports(2, 14, "15.5"), *reports(3, 13, "99"), *reports(4, 14, "4")]
    t = shop_tables(spark).use("raw:ad_stats", spark.createDataFrame(rows, RAW_SCHEMAS["ad_stats"]))
    alerts = advertising.alert_ad_anomalies(t)
    judged = day("2024-03-15")
    assert sorted(map(tuple, alerts.where("metric = 'spend'").collect())) == [
        (2, judged, "spend", 15.5, 10.0, 1.0), (4, judged, "spend", 4.0, 10.0, 1.0)]
    assert {r.metric for r in alerts.collect()} == {"spend", "cpm", "cpc"}


def test_recommendations_skip_what_was_bought(spark):
    got = {}
    for r in recommendations.recommend_products(shop_tables(spark)).collect():
        got.setdefault(r.user_id, []).append((r["rank"], r.product_id, r.score))
    # Orders hold product 1 three times, product 2 three times, both together once.
    assert got[4] == [(1, 2, pytest.approx(1 / 3))]
    assert got[2] == got[5] == got[6] == [(1, 1, 0.0), (2, 2, 0.0)]
    assert 1 not in got and 3 not in got


def months_of(users_by_month):
    return [(i, u, ts(f"{m}-10 08:00"), ts(f"{m}-10 08:00"), "search", None, None)
            for i, (m, u) in enumerate((m, u) for m, users in users_by_month.items() for u in users)]


def test_shared_users_within_the_stated_error(spark):
    users = {"2024-01": range(0, 6000), "2024-02": range(4000, 9000), "2024-04": range(0, 500)}
    raw = spark.createDataFrame(months_of(users), RAW_SCHEMAS["activity"])
    active = {day(f"{m}-01"): set(users.get(m, ())) for m in ("2024-01", "2024-02", "2024-03", "2024-04")}
    for lg_k, error in ((overlap.SUMMARY_LG_K, 0), (10, 0.15)):
        halves = [overlap.summarize_days(raw.where(f"user_id % 2 = {n}"), lg_k) for n in (0, 1, 1)]
        found = overlap.overlap_of_months(halves[0].union(halves[1]).union(halves[2]), lg_k).collect()
        assert {(r.month, r.later_month) for r in found} == set(combinations(sorted(active), 2))
        for r in found:
            a, b = active[r.month], active[r.later_month]
            assert abs(r.shared_users - len(a & b)) <= error * len(a | b)
            assert abs(r.lost_users - len(a - b)) <= error * len(a | b)


def test_summaries_are_kept_between_runs(spark, data_dir, tmp_path):
    source, folder = str(data_dir / "sf0.001"), str(tmp_path / "summaries")
    once = sorted(jobs.approx_active_overlap(spark, source, folder).collect())
    assert once and sorted(jobs.approx_active_overlap(spark, source, folder).collect()) == once


def test_empty_tables(spark):
    t = ShopTables(spark)
    for name, schema in RAW_SCHEMAS.items():
        t.use(f"raw:{name}", spark.createDataFrame([], schema))
    for operator in (journeys.last_event_before_order, journeys.product_view_conversion, journeys.search_terms,
                     advertising.alert_ad_anomalies, recommendations.recommend_products):
        assert operator(t).collect() == []
    assert overlap.overlap_of_months(overlap.summarize_days(t.raw("activity"))).collect() == []
