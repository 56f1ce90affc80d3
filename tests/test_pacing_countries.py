"""Hand-checked values of campaign pacing and the country comparison.

The country test reuses the small shop of tests/shop.py; the pacing test
replaces its campaigns and ad reports with made-up rows that cover every
pacing outcome, a running campaign, one ending after the last report and
one whose end date lies before its start."""

from __future__ import annotations

from decimal import Decimal

import pytest

from growthlens.operators import advertising, engagement
from growthlens.sources.raw import RAW_SCHEMAS
from tests.shop import day, money, shop_tables, ts


def test_campaign_pacing(spark):
    campaigns = spark.createDataFrame([
        (1, "Short flight", "search", "performance", day("2024-01-01"), day("2024-01-03"),
         money("100.00")),
        # Still running and without a budget.
        (2, "Open", "social", "brand", day("2024-01-02"), None, None),
        # Ends long after the last report: the run is cut at that report.
        (3, "Long", "social", "brand", day("2024-01-04"), day("2030-01-01"), money("50.00")),
        # Ends before it starts: no run days.
        (4, "Broken", "email", "brand", day("2024-01-05"), day("2024-01-01"), money("10.00")),
    ], RAW_SCHEMAS["campaigns"])

    def report(campaign, when, spend):
        return (campaign, day(when), 1000, 10, money(spend), ts(when + " 23:00"), "api")

    ad_stats = spark.createDataFrame([
        report(1, "2024-01-01", "120.00"),
        report(1, "2024-01-02", "80.00"),
        report(1, "2024-01-04", "5.00"),
        report(2, "2024-01-03", "7.00"),
        report(3, "2024-01-05", "25.00"),
        # A campaign id without a campaign row.
        report(9, "2024-01-02", "3.00"),
    ], RAW_SCHEMAS["ad_stats"])
    t = shop_tables(spark).use("raw:campaigns", campaigns).use("raw:ad_stats", ad_stats)
    rows = {(r.campaign_id, str(r.stat_date)): r
            for r in advertising.campaign_pacing(t).collect()}
    assert {k: (r.in_run, r.spend, r.pacing) for k, r in rows.items()} == {
        (1, "2024-01-01"): (True, Decimal("120.00"), "over"),
        (1, "2024-01-02"): (True, Decimal("80.00"), "on_pace"),
        (1, "2024-01-03"): (True, Decimal("0.00"), "under"),
        (1, "2024-01-04"): (False, Decimal("5.00"), "outside_run"),
        (2, "2024-01-02"): (True, Decimal("0.00"), None),
        (2, "2024-01-03"): (True, Decimal("7.00"), None),
        (2, "2024-01-04"): (True, Decimal("0.00"), None),
        (2, "2024-01-05"): (True, Decimal("0.00"), None),
        (3, "2024-01-04"): (True, Decimal("0.00"), "under"),
        # Exactly half the budget is on pace.
        (3, "2024-01-05"): (True, Decimal("25.00"), "on_pace"),
        (9, "2024-01-02"): (False, Decimal("3.00"), "outside_run"),
    }
    assert rows[(1, "2024-01-01")].budget_used == pytest.approx(1.2)
    assert rows[(3, "2024-01-05")].budget_used == pytest.approx(0.5)
    assert rows[(2, "2024-01-03")].budget_used is None
    assert rows[(9, "2024-01-02")].daily_budget is None
    strict = {(r.campaign_id, str(r.stat_date)): r.pacing
              for r in advertising.campaign_pacing(t, under_share=0.9).collect()}
    assert strict[(1, "2024-01-02")] == "under"


def test_country_comparison(spark):
    t = shop_tables(spark)
    rows = {r.country: r for r in engagement.country_comparison(t).collect()}
    assert set(rows) == {"DE", "FR", "unknown"}
    de, fr, unknown = rows["DE"], rows["FR"], rows["unknown"]
    assert (de.users, de.payers, de.revenue) == (2, 1, Decimal("320.00"))
    assert (de.payer_share, de.arpu) == (0.5, 160.0)
    assert (de.d1_retention, de.d7_retention, de.d30_retention) == (1.0, 0.5, 0.5)
    assert (fr.users, fr.payers, fr.revenue, fr.arpu) == (2, 1, Decimal("50.00"), 25.0)
    assert (fr.d1_retention, fr.d7_retention, fr.d30_retention) == (0.5, 0.0, 0.0)
    # Users 3 and 6 gave no country.
    assert (unknown.users, unknown.payers, unknown.revenue) == (2, 1, Decimal("330.00"))
    assert (unknown.d1_retention, unknown.d7_retention, unknown.d30_retention) == (
        0.0, 0.5, 0.0)
