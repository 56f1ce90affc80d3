"""Hand-checked values on the small shop in tests/shop.py."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from growthlens.operators import (
    acquisition,
    advertising,
    cohorts,
    engagement,
    monetization,
    quality,
    sessions,
)
from growthlens.sources import clean
from tests.shop import shop_tables


@pytest.fixture(scope="module")
def t(spark):
    return shop_tables(spark)


def by(df, key):
    return {r[key]: r for r in df.collect()}


def test_cleaning_removes_repeats_and_keeps_latest_valid_reports(t):
    ads = {(r.campaign_id, str(r.stat_date)): r for r in t.ad_stats.collect()}
    assert set(ads) == {(1, "2024-01-01"), (1, "2024-01-02"), (2, "2024-01-01"),
                        (3, "2024-01-01")}
    assert ads[(1, "2024-01-01")].impressions == 1000
    assert ads[(1, "2024-01-01")].versions == 2
    quarantined = clean.quarantined_ad_stats(t.raw("ad_stats")).collect()
    assert [(r.campaign_id, r.reason) for r in quarantined] == [
        (2, "clicks_exceed_impressions")]
    assert t.users.count() == 6
    assert t.activity.count() == 14
    assert {r.platform for r in t.activity.collect()} == {"ios"}
    orders = by(t.orders, "order_id")
    assert not orders[6].is_paid and orders[6].status == "cancelled"
    assert orders[1].coupon_code == "SAVE10" and orders[1].changes == 2
    assert t.lines.count() == 7
    labels = by(t.campaigns, "campaign_id")
    assert (labels[1].channel, labels[2].channel, labels[2].campaign_type) == (
        "search", "social", "performance")
    assert by(t.products, "product_id")[1].category == "books"


def test_advertising_ratios(t):
    cpm = by(advertising.cpm(t), "campaign_id")
    cpc = by(advertising.cpc(t), "campaign_id")
    ctr = by(advertising.ctr(t), "campaign_id")
    assert cpm[1].cpm == pytest.approx(40) and cpm[2].cpm == pytest.approx(45)
    assert cpm[3].cpm == pytest.approx(60)
    assert cpc[1].cpc == pytest.approx(2) and cpc[2].cpc == pytest.approx(4.5)
    assert cpc[3].cpc is None
    assert ctr[1].ctr == pytest.approx(0.02) and ctr[3].ctr == 0
    assert 4 not in cpm


def test_attribution_and_acquisition_cost(t):
    users = by(acquisition.attribute_users(t), "user_id")
    assert users[4].channel == "organic" and users[4].is_organic
    assert users[6].channel == "unknown" and not users[6].is_organic
    cac = by(acquisition.cac(t), "campaign_id")
    assert cac[1].cac == pytest.approx(80) and cac[2].cac == pytest.approx(90)
    assert cac[3].cac is None and cac[4].cac == 0
    ranked = by(acquisition.cac_by_channel(t), "channel")
    assert {c: (r.cac, r.rank) for c, r in ranked.items()} == {
        "email": (0.0, 1), "search": (80.0, 2), "social": (120.0, 3)}


def test_profit_and_romi(t):
    total = monetization.gross_profit(t).first()
    assert (total.revenue, total.cogs, total.gross_profit) == (
        Decimal("700.00"), Decimal("400.00"), Decimal("300.00"))
    romi = by(acquisition.romi(t), "campaign_id")
    assert romi[1].romi == pytest.approx(-0.175)
    assert romi[2].romi == pytest.approx(48 / 90) and romi[2].is_profitable
    assert romi[3].romi == pytest.approx(-1) and romi[4].romi is None


def test_engagement(t):
    dau = {str(r.activity_date): r.dau for r in engagement.dau(t).collect()}
    assert len(dau) == 60
    assert dau["2024-01-01"] == 2 and dau["2024-01-31"] == 2 and dau["2024-01-03"] == 0
    stick = {str(r.month): r for r in engagement.stickiness(t).collect()}
    assert stick["2024-01-01"].mau == 4
    assert stick["2024-01-01"].stickiness == pytest.approx(10 / 124)
    assert stick["2024-02-01"].days == 29
    assert stick["2024-02-01"].stickiness == pytest.approx(1 / 29)
    trend = {str(r.month): r for r in engagement.engagement_trend(t).collect()}
    assert trend["2024-01-01"].mau_change is None
    assert trend["2024-02-01"].mau_change == pytest.approx(-0.25)


def test_retention(t):
    ret = {r.day_n: (r.retained, r.new_users) for r in engagement.retention(t).collect()}
    assert ret == {1: (3, 6), 7: (2, 6), 30: (1, 6)}
    rolling = {r.day_n: r.retained for r in engagement.rolling_retention(t).collect()}
    assert rolling[1] >= ret[1][0] and rolling[1] >= rolling[7] >= rolling[30]


def test_monetisation(t):
    assert monetization.arpu(t).first().arpu == pytest.approx(700 / 6)
    assert monetization.arppu(t).first().arppu == pytest.approx(700 / 3)
    assert monetization.payer_share(t).first().payer_share == pytest.approx(0.5)
    ltv = {str(r.cohort_month): r.ltv for r in monetization.ltv(t).collect()}
    assert ltv == {"2024-01-01": pytest.approx(50), "2024-02-01": 0}
    assert monetization.average_order_value(t).first().aov == pytest.approx(140)
    weekdays = {r.weekday: r.orders for r in monetization.orders_by_weekday(t).collect()}
    assert weekdays == {1: 1, 2: 2, 3: 1, 4: 1}
    hours = {r.hour: r.orders for r in monetization.orders_by_hour(t).collect()}
    assert hours == {9: 2, 13: 2, 20: 1}
    assert monetization.repeat_purchase_rate(t).first().repeat_rate == pytest.approx(1 / 3)
    popular = by(monetization.category_popularity(t), "category")
    assert (popular["books"].units, popular["books"].rank) == (10, 1)
    profit = by(monetization.category_profitability(t), "category")
    assert profit["electronics"].gross_profit == Decimal("240.00")


def test_segments(t):
    seg = by(cohorts.segment_revenue(t, thresholds=(3, 5)), "segment")
    assert {s: (r.users, float(r.revenue)) for s, r in seg.items()} == {
        "inactive": (1, 0.0), "light": (3, 50.0), "regular": (1, 330.0), "power": (1, 320.0)}
    assert sum(r.user_share for r in seg.values()) == pytest.approx(1)


def test_cohort_matrix(t):
    rows = {(str(r.cohort_month), r.month_index): r for r in cohorts.cohort_matrix(t).collect()}
    assert rows[("2024-01-01", 0)].active_share == pytest.approx(1)
    assert rows[("2024-01-01", 1)].active_share == pytest.approx(0.5)
    assert rows[("2024-02-01", 0)].active_share == pytest.approx(0.5)
    assert ("2024-02-01", 1) not in rows


def test_sessions(t):
    rows = sessions.sessionize_activity(t).collect()
    assert sum(r.events for r in rows) == 14
    # User 2's two events are 40 minutes apart across midnight: two sessions.
    user2 = [r for r in rows if r.user_id == 2]
    assert len(user2) == 2 and all(r.duration_seconds == 0 for r in user2)


def test_quality_report(t):
    report = {(r.table_name, r.issue): r.rows for r in quality.data_quality_report(t).collect()}
    assert report[("ad_stats", "repeated_row")] == 1
    assert report[("ad_stats", "superseded")] == 2
    assert report[("ad_stats", "invalid_latest")] == 1
    assert report[("app_users", "repeated_row")] == 1
    assert report[("app_users", "unknown_campaign")] == 1
    assert report[("activity", "anonymous")] == 1
    assert report[("activity", "repeated_row")] == 1
    assert report[("purchases", "repeated_row")] == 1
    assert report[("purchase_lines", "invalid_line")] == 1
    assert report[("purchase_lines", "repeated_row")] == 1
    assert report[("products", "null_cost")] == 0
    assert len(report) == 17


def test_unit_economics(t):
    viable = by(acquisition.ltv_vs_cac(t), "channel")
    assert not any(r.is_viable for r in viable.values() if r.is_viable is not None)
    card = by(acquisition.channel_scorecard(t), "channel")
    assert card["organic"].spend is None and card["organic"].users == 1
    assert card["search"].cac == pytest.approx(80)


def test_churned_users(t):
    churned = by(engagement.churned_users(t), "user_id")
    # As of 29 February the window is 31 January to 29 February. User 1 was
    # active on 31 January and user 4 registered too late to be judged.
    assert set(churned) == {2}
    assert churned[2].last_active_date == dt.date(2024, 1, 2)
    assert churned[2].days_inactive == 58


def test_retention_as_of_drops_users_too_recent(t):
    rows = engagement.retention(t, as_of=dt.date(2024, 2, 29)).collect()
    assert {r.day_n: (r.retained, r.new_users) for r in rows} == {
        1: (3, 6), 7: (2, 5), 30: (1, 3)}


def test_longer_ltv_horizon_by_channel(t):
    rows = by(monetization.ltv(t, horizon_days=60, by=("channel",)), "channel")
    assert rows["search"].ltv == pytest.approx(160)
    assert rows["social"].ltv == pytest.approx(330)
    assert rows["email"].ltv == 0


def test_monthly_arpu_bases(t):
    registered = {str(r.month): r for r in monetization.monetization_trend(t).collect()}
    active = {str(r.month): r for r in
              monetization.monetization_trend(t, denominator="active").collect()}
    assert registered["2024-02-01"].arpu == pytest.approx(350 / 6)
    assert active["2024-02-01"].arpu == pytest.approx(350 / 3)
    assert registered["2024-01-01"].arppu == pytest.approx(175)


def test_top_categories_and_daily_campaign_ratios(t):
    assert [r.category for r in monetization.category_popularity(t, top=1).collect()] == [
        "books"]
    daily = {(r.campaign_id, str(r.stat_date)): r.cpm
             for r in advertising.cpm(t, by=("campaign_id", "stat_date")).collect()}
    assert daily[(1, "2024-01-01")] == pytest.approx(100)
    assert daily[(1, "2024-01-02")] == pytest.approx(20)
    with pytest.raises(ValueError):
        advertising.cpm(t, by=("channel",))
