"""Advertising efficiency: CPM, CPC and CTR.

All ratios divide sums (never average per-day ratios), so a campaign's value
does not depend on how its rows are split by day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from growthlens.functions.columns import label_or, ratio
from growthlens.plans.facts import MONEY, UNKNOWN
from growthlens.plans.tables import ShopTables


CAMPAIGN_KEYS = ("campaign_id", "stat_date")


def campaign_delivery(t: ShopTables, by: Sequence[str] = ("campaign_id",)) -> DataFrame:
    """Spend, impressions and clicks per campaign present in the ad reports,
    with the campaign's channel ('unknown' for a missing campaign or label).

    ``by`` may add ``stat_date`` to the campaign id for daily figures.
    """
    by = list(by)
    if "campaign_id" not in by or not set(by) <= set(CAMPAIGN_KEYS):
        raise ValueError(f"by must be campaign_id, optionally with stat_date: {by}")
    totals = t.ad_stats.groupBy(*by).agg(
        F.sum("spend").cast(MONEY).alias("spend"),
        F.sum("impressions").cast("bigint").alias("impressions"),
        F.sum("clicks").cast("bigint").alias("clicks"),
    )
    labels = t.campaigns.select("campaign_id", "channel")
    return totals.join(labels, "campaign_id", "left").withColumn(
        "channel", label_or("channel", UNKNOWN))


def cpm(t: ShopTables, by: Sequence[str] = ("campaign_id",)) -> DataFrame:
    """Cost per thousand impressions per campaign: spend * 1000 / impressions."""
    return campaign_delivery(t, by).select(
        *by, "channel", "spend", "impressions",
        ratio(F.col("spend") * 1000, "impressions").alias("cpm"))


def cpc(t: ShopTables, by: Sequence[str] = ("campaign_id",)) -> DataFrame:
    """Cost per click per campaign: spend / clicks."""
    return campaign_delivery(t, by).select(
        *by, "channel", "spend", "clicks", ratio("spend", "clicks").alias("cpc"))


def ctr(t: ShopTables, by: Sequence[str] = ("campaign_id",)) -> DataFrame:
    """Click-through rate per campaign as a fraction: clicks / impressions."""
    return campaign_delivery(t, by).select(
        *by, "channel", "clicks", "impressions",
        ratio("clicks", "impressions").alias("ctr"))


def daily_ad_performance(t: ShopTables) -> DataFrame:
    """Spend, delivery, CPM, CPC and CTR per day and channel."""
    labels = t.campaigns.select("campaign_id", "channel")
    return (
        t.ad_stats.join(labels, "campaign_id", "left")
        .groupBy("stat_date", label_or("channel", UNKNOWN).alias("channel"))
        .agg(
            F.sum("spend").cast(MONEY).alias("spend"),
            F.sum("impressions").cast("bigint").alias("impressions"),
            F.sum("clicks").cast("bigint").alias("clicks"),
        )
        .select(
            "stat_date", "channel", "spend", "impressions", "clicks",
            ratio(F.col("spend") * 1000, "impressions").alias("cpm"),
            ratio("spend", "clicks").alias("cpc"),
            ratio("clicks", "impressions").alias("ctr"),
        )
    )


def campaign_pacing(t: ShopTables, under_share: float = 0.5) -> DataFrame:
    """Daily spend against the daily budget of every campaign over its run.

    A campaign runs from ``started_on`` to ``ended_on``; a running campaign
    (NULL ``ended_on``) and one ending after the last reported day are cut
    at that day, so the future is never counted as under-delivery. Each run
    day gets a row, with spend 0 when no report came in; a reported day
    outside the run is kept and marked ``outside_run`` so no spend is lost.
    ``pacing`` is ``over`` above the budget, ``under`` below ``under_share``
    of it, ``on_pace`` in between and NULL without a budget.

    Run days are one exploded calendar per campaign, bounded by the time
    span; the ad reports are already one row per campaign-day.
    """
    # The last reported day, evaluated once as a scalar subquery.
    span_end = t.ad_stats.agg(F.max("stat_date")).scalar()
    runs = t.campaigns.select("campaign_id", "started_on", "ended_on",
                              span_end.alias("span_end")).select(
        "campaign_id", "started_on",
        F.least(F.coalesce("ended_on", "span_end"), F.col("span_end")).alias("run_end"))
    no_days = F.array().cast("array<date>")
    run_days = runs.select(
        "campaign_id",
        F.explode(F.when(F.col("run_end") >= F.col("started_on"),
                         F.sequence("started_on", "run_end"))
                  .otherwise(no_days)).alias("stat_date"),
        F.lit(True).alias("in_run"),
    )
    reported = t.ad_stats.select("campaign_id", "stat_date", "spend")
    budgets = t.campaigns.select("campaign_id", "daily_budget")
    spend = F.coalesce(F.col("spend"), F.lit(0)).cast(MONEY)
    budget = F.col("daily_budget")
    return (
        run_days.join(reported, list(CAMPAIGN_KEYS), "full")
        .join(budgets, "campaign_id", "left")
        .select(
            "campaign_id",
            "stat_date",
            F.coalesce("in_run", F.lit(False)).alias("in_run"),
            budget.cast(MONEY).alias("daily_budget"),
            spend.alias("spend"),
            ratio(spend, budget).alias("budget_used"),
            F.when(F.col("in_run").isNull(), "outside_run")
            .when(budget.isNull(), None)
            .when(spend > budget, "over")
            .when(spend < budget * F.lit(under_share), "under")
            .otherwise("on_pace").alias("pacing"),
        )
    )


def ad_efficiency_rollup(t: ShopTables) -> DataFrame:
    """CPM, CPC and CTR over the whole period: per channel and campaign type,
    per channel, per campaign type and overall (NULL stands for all values).

    Reports are summed per campaign before the labels are joined, and the
    subtotals are built from the few label pairs. The overall row is there
    even without reports.
    """
    by = ["channel", "campaign_type"]
    sums = ["spend", "impressions", "clicks"]
    labels = t.campaigns.select("campaign_id", *by)
    pairs = (
        t.ad_stats.groupBy("campaign_id").agg(*[F.sum(c).alias(c) for c in sums])
        .join(labels, "campaign_id", "left")
        .groupBy(*[label_or(c, UNKNOWN).alias(c) for c in by]).agg(*[F.sum(c).alias(c) for c in sums])
    )
    parts = pairs.cube(*by).agg(F.grouping_id().alias("level"), *[F.sum(c).alias(c) for c in sums])
    overall = pairs.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in sums]).select(
        *[F.lit(None).cast("string").alias(c) for c in by], *sums)
    return parts.where("level < 3").select(*by, *sums).unionByName(overall).select(
        *by, F.col("spend").cast(MONEY), F.col("impressions").cast("bigint"), F.col("clicks").cast("bigint"),
        ratio(F.col("spend") * 1000, "impressions").alias("cpm"),
        ratio("spend", "clicks").alias("cpc"),
        ratio("clicks", "impressions").alias("ctr"))


def _middle(ordered: str) -> Column:
    """The median of a sorted, non-empty array; of an even number, the mean of the middle two."""
    size = F.size(ordered)
    upper = F.element_at(ordered, F.floor(size / 2).cast("int") + 1)
    lower = F.element_at(ordered, F.floor((size + 1) / 2).cast("int"))
    return (lower + upper) / 2


def _once(value: Column) -> Column:
    """``value`` as a generated column. Spark copies the expression of a plain column into all
    that use it, here into every step of a loop; a generated one is computed once a row."""
    return F.explode(F.array(value))


def alert_ad_anomalies(t: ShopTables, days: int = 28, least: int = 14, spreads: float = 5) -> DataFrame:
    """Campaign days whose spend, CPM, CPC or CTR breaks from the campaign's usual level.

    The usual level is the median of the ``days`` before, if at least ``least`` of them
    have the figure; a value is reported when it lies more than ``spreads`` times the
    median absolute deviation from it. Later reports of other days never change an alert.
    """
    metrics = {"spend": F.col("spend").cast("double"), "cpm": ratio(F.col("spend") * 1000, "impressions"),
               "cpc": ratio("spend", "clicks"), "ctr": ratio("clicks", "impressions")}
    before = Window.partitionBy("campaign_id").orderBy(F.unix_date("stat_date")).rangeBetween(-days, -1)
    figures = t.ad_stats.select("campaign_id", "stat_date", *[value.alias(m) for m, value in metrics.items()])
    # Lists leave out days without the figure.
    judged = figures.withColumns({f"{m}_before": F.collect_list(m).over(before) for m in metrics}).select(
        "campaign_id", "stat_date", F.inline(F.array(*[
            F.struct(F.lit(m).alias("metric"), F.col(m).alias("value"), F.col(f"{m}_before").alias("earlier"))
            for m in metrics])))
    return (
        judged.where(F.col("value").isNotNull() & (F.size("earlier") >= least))
        .select("*", _once(F.sort_array("earlier")).alias("ordered"))
        .select("*", _once(_middle("ordered")).alias("expected"))
        .select("*", _once(F.sort_array(F.transform("earlier", lambda v: F.abs(v - F.col("expected"))))).alias("off"))
        .select("*", _once(_middle("off")).alias("spread"))
        .where(F.abs(F.col("value") - F.col("expected")) > spreads * F.col("spread"))
        .select("campaign_id", "stat_date", "metric", "value", "expected", "spread")
    )
