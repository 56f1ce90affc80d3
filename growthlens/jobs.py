"""Every query as a job of (spark, source_dir).

``source_dir`` holds the raw tables as ``<table>.parquet``. Each job builds
a fresh :class:`ShopTables` over it and returns the lazy result; nothing
runs until the caller acts on the DataFrame (the model jobs run their small
fitting steps when the DataFrame is evaluated, except k-means, which
iterates when called). Jobs that publish a table write it first, to ``folder``
or else to a new one in the shared checkpoint area, and return it read back.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growthlens.operators import (
    acquisition,
    advertising,
    approximate,
    cohorts,
    engagement,
    intervals,
    journeys,
    models,
    monetization,
    overlap,
    propensity,
    recommendations,
    sessions,
    survival,
)
from growthlens.plans import daily_kpis
from growthlens.plans.publish import publish_table
from growthlens.plans.tables import ShopTables
from growthlens.session import ensure_checkpoint_dir
from growthlens.sources.raw import read_raw

Job = Callable[[SparkSession, str], DataFrame]


def _job(operator: Callable[[ShopTables], DataFrame]) -> Job:
    def run(spark: SparkSession, source_dir: str) -> DataFrame:
        return operator(ShopTables.from_raw(spark, source_dir))

    run.__name__ = operator.__name__
    run.__qualname__ = operator.__name__
    run.__doc__ = operator.__doc__
    return run


def _new_folder(spark: SparkSession, name: str) -> str:
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def _published(name: str, doc: str) -> Callable[..., DataFrame]:
    def run(spark: SparkSession, source_dir: str, folder: str | None = None) -> DataFrame:
        return publish_table(spark, source_dir, name, folder or _new_folder(spark, name))

    run.__name__ = run.__qualname__ = name
    run.__doc__ = doc
    return run


def _stored(operator: Callable[[ShopTables], DataFrame]) -> Callable[..., DataFrame]:
    """A job that writes its result to a new table and returns that."""
    def run(spark: SparkSession, source_dir: str, folder: str | None = None) -> DataFrame:
        path = folder or _new_folder(spark, operator.__name__)
        operator(ShopTables.from_raw(spark, source_dir)).write.mode("error").parquet(path)
        return spark.read.parquet(path)

    run.__name__ = run.__qualname__ = operator.__name__
    run.__doc__ = operator.__doc__
    return run


# Clean tables.
load_campaigns = _published("load_campaigns", "Clean campaign dimension.")
load_ad_stats = _published("load_ad_stats", "Clean ad stats: latest valid restatement per campaign-day.")
load_app_users = _published("load_app_users", "Clean users: one row per user.")
load_activity = _published("load_activity", "Clean activity: one row per non-anonymous event.")
merge_purchase_changes = _published("merge_purchase_changes", "Current state of every order.")
load_purchase_lines = _published("load_purchase_lines", "Clean order lines with revenue.")
load_products = _published("load_products", "Clean product dimension.")

# Shared facts.
build_user_days = _published("build_user_days", "Distinct user-days with event counts.")
build_order_facts = _published("build_order_facts", "One row per paid order with totals.")
build_user_facts = _published("build_user_facts", "One row per user with attribution and totals.")
build_campaign_totals = _published("build_campaign_totals", "One row per campaign with totals.")


#: Parts in which raw rows are taken into the daily KPI table. Rows may be taken in
#: any order, and again, so a stopped refresh can be repeated.
REFRESH_PARTS = 3


def refresh_daily_kpis(spark: SparkSession, source_dir: str, folder: str | None = None) -> DataFrame:
    """Take the raw rows in ``source_dir``, part by part, into the daily KPI table in ``folder``."""
    folder = folder or _new_folder(spark, "daily-kpis")
    raw = {table: read_raw(spark, source_dir, table) for table in daily_kpis.KEPT}
    for part in range(REFRESH_PARTS):
        current = daily_kpis.refresh_daily_kpis(spark, folder, {
            table: rows.where(F.pmod(F.xxhash64(*rows.columns), F.lit(REFRESH_PARTS)) == part)
            for table, rows in raw.items()})
    return current


# Advertising.
cpm = _job(advertising.cpm)
cpc = _job(advertising.cpc)
ctr = _job(advertising.ctr)
daily_ad_performance = _job(advertising.daily_ad_performance)
campaign_pacing = _job(advertising.campaign_pacing)
ad_efficiency_rollup = _job(advertising.ad_efficiency_rollup)
alert_ad_anomalies = _stored(advertising.alert_ad_anomalies)

# Acquisition.
attribute_users = _job(acquisition.attribute_users)
cac = _job(acquisition.cac)
romi = _job(acquisition.romi)
ltv_vs_cac = _job(acquisition.ltv_vs_cac)
cac_by_channel = _job(acquisition.cac_by_channel)
ltv_by_channel = _job(acquisition.ltv_by_channel)
romi_by_campaign_type = _job(acquisition.romi_by_campaign_type)
traffic_vs_conversion = _job(acquisition.traffic_vs_conversion)
ltv_by_campaign = _job(acquisition.ltv_by_campaign)
payback_period_by_channel = _job(acquisition.payback_period_by_channel)
conversion_funnel_by_channel = _job(acquisition.conversion_funnel_by_channel)
time_to_first_purchase = _job(acquisition.time_to_first_purchase)
marketing_kpi_report = _published("marketing_kpi_report", "Delivery, cost, acquisition and value per campaign.")
channel_scorecard = _published("channel_scorecard", "Spend, cost, value and viability per channel.")
channel_metric_intervals = _job(intervals.channel_metric_intervals)
matured_channel_value = _job(acquisition.matured_channel_value)

# Engagement.
dau = _job(engagement.dau)
mau = _job(engagement.mau)
stickiness = _job(engagement.stickiness)
retention = _job(engagement.retention)
retention_by_channel = _job(engagement.retention_by_channel)
retention_by_cohort = _job(engagement.retention_by_cohort)
retention_by_device = _job(engagement.retention_by_device)
country_comparison = _job(engagement.country_comparison)
retention_curve = _job(engagement.retention_curve)
rolling_retention = _job(engagement.rolling_retention)
engagement_rollup = _job(engagement.engagement_rollup)
engagement_trend = _job(engagement.engagement_trend)
engagement_seasonality = _job(engagement.engagement_seasonality)
device_comparison = _job(engagement.device_comparison)
rolling_active_users = _job(engagement.rolling_active_users)
growth_accounting = _job(engagement.growth_accounting)
churned_users = _job(engagement.churned_users)
funnel_by_event_type = _job(engagement.funnel_by_event_type)
ordered_funnel_by_event_type = _job(engagement.ordered_funnel_by_event_type)

return_and_churn_curves = _job(survival.return_and_churn_curves)
channel_survival_test = _job(survival.channel_survival_test)

# Monetisation.
gross_profit = _job(monetization.gross_profit)
arpu = _job(monetization.arpu)
arppu = _job(monetization.arppu)
ltv = _job(monetization.ltv)
payer_share = _job(monetization.payer_share)
monetization_trend = _job(monetization.monetization_trend)
category_popularity = _job(monetization.category_popularity)
category_profitability = _job(monetization.category_profitability)
average_order_value = _job(monetization.average_order_value)
orders_by_weekday = _job(monetization.orders_by_weekday)
orders_by_hour = _job(monetization.orders_by_hour)
repeat_purchase_rate = _job(monetization.repeat_purchase_rate)
ltv_curve_by_cohort = _job(monetization.ltv_curve_by_cohort)
new_vs_returning_revenue = _job(monetization.new_vs_returning_revenue)
basket_size_distribution = _job(monetization.basket_size_distribution)
top_products_by_revenue = _job(monetization.top_products_by_revenue)
arpu_by_channel_month = _job(monetization.arpu_by_channel_month)
coupon_effect = _job(monetization.coupon_effect)
revenue_leakage = _job(monetization.revenue_leakage)
month_close_restatement = _job(monetization.month_close_restatement)
product_companions = _job(monetization.product_companions)

# Cohorts and segments.
cohort_matrix = _job(cohorts.cohort_matrix)
activity_segments = _job(cohorts.activity_segments)
segment_revenue = _job(cohorts.segment_revenue)
monetization_rollup = _job(cohorts.monetization_rollup)

# Sessions.
sessionize_activity = _published("sessionize_activity", "Sessions of every user.")
session_summary_daily = _job(sessions.session_summary_daily)
platform_engagement = _job(sessions.platform_engagement)

# Ways to an order.
last_event_before_order = _job(journeys.last_event_before_order)
product_view_conversion = _job(journeys.product_view_conversion)
search_terms = _job(journeys.search_terms)

# Approximate metrics.
approx_dau = _job(approximate.approx_dau)
approx_mau = _job(approximate.approx_mau)
approx_stickiness = _job(approximate.approx_stickiness)
approx_order_value_quantiles = _job(approximate.approx_order_value_quantiles)
approx_top_products = _job(approximate.approx_top_products)
approx_distinct_buyers_by_category = _job(approximate.approx_distinct_buyers_by_category)


def approx_active_overlap(spark: SparkSession, source_dir: str, folder: str | None = None) -> DataFrame:
    """Add summaries of the events in ``source_dir`` to those in ``folder``, and estimate
    from the stored summaries alone how many active users each two months share or lose."""
    path = folder or _new_folder(spark, "active-user-summaries")
    overlap.summarize_days(read_raw(spark, source_dir, "activity")).write.mode("append").parquet(path)
    return overlap.overlap_of_months(spark.read.parquet(path))


# Models.
retention_curve_fit = _job(models.retention_curve_fit)
ltv_forecast = _job(models.ltv_forecast)
behavior_clusters = _job(models.behavior_clusters)
seasonal_decomposition = _job(models.seasonal_decomposition)

score_purchase_propensity = _stored(propensity.score_purchase_propensity)
recommend_products = _stored(recommendations.recommend_products)

# Monitoring.
data_quality_report = _published("data_quality_report", "Counts of dirty rows in every raw table.")
