"""The daily KPI table under any split of its rows over refreshes."""

from __future__ import annotations

import random

import pytest

from growthlens.plans import daily_kpis
from growthlens.plans.step_tables import StepTables
from growthlens.sources.raw import RAW_SCHEMAS
from tests.shop import RAW, day, money, ts

TABLES = list(daily_kpis.KEPT)


def arrived(spark, rows):
    return {t: spark.createDataFrame(r, RAW_SCHEMAS[t]) for t, r in rows.items() if r}


def table(df):
    return {r.kpi_date: tuple(r)[1:] for r in df.collect()}


def test_figures_by_hand(spark, tmp_path):
    found = table(daily_kpis.refresh_daily_kpis(spark, str(tmp_path), arrived(spark, {t: RAW[t] for t in TABLES})))
    # Two sign-ups, users 1 and 2 active, no paid order; the restated report of campaign 1 counts.
    assert found[day("2024-01-01")] == (2, 2, 0, 0, 0, money("220.00"), 70)
    # Order 6 was cancelled, and nothing else is about 3 January.
    assert day("2024-01-03") not in found
    assert found[day("2024-01-30")] == (0, 1, 1, money("120.00"), money("52.00"), 0, 0)


def test_any_split_and_order_gives_the_same_table(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(daily_kpis, "MOST_FOLDERS", 1)
    whole = table(daily_kpis.refresh_daily_kpis(spark, str(tmp_path / "whole"), arrived(spark, {t: RAW[t] for t in TABLES})))
    draw = random.Random(1)
    parts = [{t: [] for t in TABLES} for _ in range(3)]
    for t in TABLES:
        for row in RAW[t]:
            for part in draw.sample(parts, draw.choice([1, 1, 2])):
                part[t].append(row)
    for part in parts:
        found = table(daily_kpis.refresh_daily_kpis(spark, str(tmp_path / "parts"), arrived(spark, part)))
    assert found == whole


def test_only_affected_dates_are_rewritten(spark, tmp_path):
    folder = str(tmp_path)
    daily_kpis.refresh_daily_kpis(spark, folder, arrived(spark, {t: RAW[t] for t in TABLES if t != "products"}))

    def refreshed(rows):
        before = set(StepTables(spark, folder).folders("kpis"))
        result = table(daily_kpis.refresh_daily_kpis(spark, folder, arrived(spark, rows)))
        new = [f"{folder}/{name}" for name in set(StepTables(spark, folder).folders("kpis")) - before]
        return result, {r.kpi_date for r in spark.read.parquet(*new).collect()} if new else set()

    # The cost of a product arrives after its orders.
    result, dates = refreshed({"products": RAW["products"][:1]})
    assert dates == {day("2024-01-15"), day("2024-01-30"), day("2024-02-01")}
    assert result[day("2024-02-01")][3:5] == (money("50.00"), money("30.00"))
    # A refund weeks later; user 4 stays active on that day.
    refund = (5, 4, ts("2024-02-01 13:00"), "refunded", ts("2024-03-20 10:00"), None)
    result, dates = refreshed({"purchases": [refund]})
    assert dates == {day("2024-02-01")}
    assert result[day("2024-02-01")] == (0, 1, 0, 0, 0, 0, 0)
    assert refreshed({})[1] == set()


def test_a_stopped_refresh_changes_nothing_and_can_be_repeated(spark, tmp_path, monkeypatch):
    folder = str(tmp_path)
    first = arrived(spark, {"app_users": RAW["app_users"], "purchases": RAW["purchases"]})
    before = table(daily_kpis.refresh_daily_kpis(spark, folder, first))
    late = arrived(spark, {"purchase_lines": RAW["purchase_lines"], "activity": RAW["activity"]})

    def stop(*_, **__):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m, pytest.raises(RuntimeError, match="stopped"):
        m.setattr(StepTables, "finish", stop)
        daily_kpis.refresh_daily_kpis(spark, folder, late)
    assert table(daily_kpis.daily_kpis(spark, folder)) == before
    again = table(daily_kpis.refresh_daily_kpis(spark, folder, late))
    assert again[day("2024-01-30")][:4] == (0, 1, 1, money("120.00"))
    assert table(daily_kpis.refresh_daily_kpis(spark, folder, late)) == again
