"""Physical plans: built-in expressions only, no cartesian products, and
filters and column pruning reaching the Parquet scans."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from growthlens import jobs
from growthlens.operators import advertising, recommendations, sessions
from growthlens.plans.publish import CLEAN_TABLES, FACT_TABLES, REPORTS, unwritten_table
from growthlens.plans.tables import ShopTables
from growthlens.reference_sql import query_names

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                "MapInPandas", "PythonUDF")
BATCH = [n for n in query_names() if not n.startswith("stream_")]


# Jobs that write their table first: their plans are looked at before that.
PUBLISHED = {*CLEAN_TABLES, *FACT_TABLES, *REPORTS, "sessionize_activity"}
STORED = {"alert_ad_anomalies": advertising.alert_ad_anomalies,
          "recommend_products": recommendations.recommend_products}


def unwritten(spark, folder, name):
    t = ShopTables.from_raw(spark, folder)
    if name in PUBLISHED:
        return unwritten_table(t, name)
    return STORED[name](t) if name in STORED else getattr(jobs, name)(spark, folder)


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def folder(data_dir):
    return str(data_dir / "sf0.001")


@pytest.mark.parametrize("name", BATCH)
def test_no_python_and_no_cartesian_product(spark, folder, name):
    plan = plan_of(unwritten(spark, folder, name))
    assert not any(node in plan for node in PYTHON_NODES), name
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


def test_ratio_scan_reads_only_needed_columns(spark, folder):
    plan = plan_of(jobs.cpm(spark, folder))
    schemas = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert any("impressions" in s and "page" not in s for s in schemas)
    assert not any("campaign_name" in s or "daily_budget" in s for s in schemas)


def test_anonymous_events_filtered_at_the_scan(spark, folder):
    plan = plan_of(ShopTables.from_raw(spark, folder).activity)
    assert "PushedFilters: [IsNotNull(user_id)]" in plan


def test_event_windows_are_partitioned_by_user_and_slice(spark, folder):
    plan = plan_of(sessions.sessionize_activity(ShopTables.from_raw(spark, folder)))
    window_specs = [line for line in plan.splitlines() if "Window [" in line or "windowspec" in line.lower()]
    assert window_specs
    assert "hashpartitioning(user_id" in plan


def test_ordered_funnel_holds_no_user_day_in_a_window(spark, folder):
    plan = plan_of(jobs.ordered_funnel_by_event_type(spark, folder))
    assert "Window" not in plan and "SortMergeJoin" not in plan
    assert "hashpartitioning(user_id" in plan and "minute" in plan
    schemas = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert schemas and not any("page" in s or "platform" in s for s in schemas)


def test_campaign_pacing_reads_the_last_report_day_once(spark, folder):
    plan = plan_of(jobs.campaign_pacing(spark, folder))
    assert sum(line.startswith("Subquery:") for line in plan.splitlines()) == 1


@pytest.mark.parametrize("name", ["dau", "mau", "stickiness", "engagement_trend", "rolling_active_users",
                                  "growth_accounting"])
def test_active_users_need_no_single_events(spark, folder, name):
    assert "event_id" not in plan_of(getattr(jobs, name)(spark, folder))


def test_ad_alerts_sort_earlier_figures_outside_the_loop_over_them(spark, folder):
    plan = plan_of(advertising.alert_ad_anomalies(ShopTables.from_raw(spark, folder)))
    loops = re.findall(r"lambdafunction\((.{40})", plan)
    assert loops and not any("sort" in loop or "element_at" in loop for loop in loops)


def test_sessions_join_nothing(spark, folder):
    assert "Join" not in plan_of(sessions.sessionize_activity(ShopTables.from_raw(spark, folder)))


def test_sessions_are_sorted_once_and_not_grouped_again(spark, folder):
    events = ShopTables.from_raw(spark, folder).known_events
    plan = plan_of(sessions.sessionize(events))
    assert len(re.findall(r"^\(\d+\) Sort", plan, re.M)) == 1
    assert len(re.findall(r"^\(\d+\) HashAggregate", plan, re.M)) == 2


def test_closed_funnel_needs_no_single_events(spark, folder):
    assert "event_id" not in plan_of(jobs.funnel_by_event_type(spark, folder))


def test_repeated_events_are_sorted_once(spark, folder):
    plan = plan_of(ShopTables.from_raw(spark, folder).activity)
    assert "Aggregate" not in plan and len(re.findall(r"^\(\d+\) Sort", plan, re.M)) == 1


@pytest.mark.parametrize("operator", [sessions.sessionize_activity, sessions.platform_engagement])
def test_more_tasks_share_the_events_of_a_larger_table(spark, operator):
    for splits in (5, 30):
        raw = spark.range(0, 60, 1, splits).selectExpr(
            "id event_id", "id % 7 user_id", "timestamp_ntz'2024-03-01' + make_dt_interval(0, id) event_ts",
            "timestamp_ntz'2024-03-02' received_at", "'view' event_type", "'web' platform", "'/' page")
        plan = plan_of(operator(ShopTables(spark).use("raw:activity", raw)))
        shared = re.findall(r"hashpartitioning\((\w+)#.*, (\d+)\), REPARTITION_BY_NUM", plan)
        assert {"event_id", "user_id"} == {column for column, _ in shared}
        assert {4 * splits} == {int(tasks) for _, tasks in shared}
