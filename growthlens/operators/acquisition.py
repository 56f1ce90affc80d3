"""Acquisition economics: attribution, CAC, ROMI, LTV and their channel views.

Attribution is direct: a user belongs to the campaign in ``campaign_id``;
NULL means organic. Spend, users and revenue are each summed per campaign or
channel before they meet, so no join repeats a measure.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from growthlens.functions.columns import dense_rank_asc, dense_rank_desc, ratio
from growthlens.plans.facts import MONEY, UNKNOWN, orders_by_user_day
from growthlens.plans.tables import ShopTables


def _money_sum(c: str) -> F.Column:
    return F.sum(c).cast(MONEY).alias(c)


def attribute_users(t: ShopTables) -> DataFrame:
    """Every user with campaign, channel, campaign type and organic flag."""
    return t.attribution


def cac(t: ShopTables) -> DataFrame:
    """Acquisition cost per campaign: spend / users acquired (payers or not)."""
    return t.campaign_totals.select(
        "campaign_id", "channel", "spend", "users", ratio("spend", "users").alias("cac"))


def _romi(gross_profit: str = "gross_profit", spend: str = "spend") -> F.Column:
    return ratio(F.col(gross_profit) - F.col(spend), spend)


def romi(t: ShopTables) -> DataFrame:
    """Return on marketing investment per campaign: (gross profit - spend) / spend."""
    return (
        t.campaign_totals.select(
            "campaign_id", "channel", "campaign_type", "spend", "gross_profit",
            _romi().alias("romi"))
        .withColumn("is_profitable", F.col("romi") > 0)
    )


def channel_spend(t: ShopTables) -> DataFrame:
    """Spend, users, clicks and gross profit per channel of the campaign totals."""
    return t.campaign_totals.groupBy("channel").agg(
        _money_sum("spend"),
        F.sum("users").cast("bigint").alias("users"),
        F.sum("clicks").cast("bigint").alias("clicks"),
        _money_sum("gross_profit"),
    )


def channel_users(t: ShopTables) -> DataFrame:
    """Users, payers, repeat payers and 30-day revenue per attributed channel."""
    return t.user_facts.groupBy("channel").agg(
        F.count(F.lit(1)).alias("users"),
        F.count_if(F.col("orders") >= 1).alias("payers"),
        F.count_if(F.col("orders") >= 2).alias("repeat_payers"),
        _money_sum("revenue_30d"),
    )


def ltv_vs_cac(t: ShopTables) -> DataFrame:
    """Per paid channel: CAC against 30-day LTV; viable when CAC < LTV."""
    spend = channel_spend(t).where(F.col("channel") != UNKNOWN).select("channel", "spend", "users")
    value = channel_users(t).select("channel", "revenue_30d")
    zero = F.lit(0).cast(MONEY)
    return (
        spend.join(value, "channel", "left")
        .select("channel", "spend", "users",
                F.coalesce("revenue_30d", zero).alias("revenue_30d"))
        .withColumn("cac", ratio("spend", "users"))
        .withColumn("ltv", ratio("revenue_30d", "users"))
        .withColumn("ltv_to_cac", ratio("ltv", "cac"))
        .withColumn("is_viable", F.col("cac") < F.col("ltv"))
    )


def cac_by_channel(t: ShopTables) -> DataFrame:
    """Paid channels ranked by CAC, cheapest first."""
    return (
        channel_spend(t).where(F.col("channel") != UNKNOWN)
        .select("channel", "spend", "users", ratio("spend", "users").alias("cac"))
        .withColumn("rank", dense_rank_asc("cac"))
    )


def ltv_by_channel(t: ShopTables) -> DataFrame:
    """All channels, organic and unknown included, ranked by 30-day LTV."""
    return (
        channel_users(t)
        .select("channel", "users", F.col("revenue_30d").alias("revenue"),
                ratio("revenue_30d", "users").alias("ltv"))
        .withColumn("rank", dense_rank_desc("ltv"))
    )


def romi_by_campaign_type(t: ShopTables) -> DataFrame:
    """Campaign types ranked by ROMI."""
    return (
        t.campaign_totals.groupBy("campaign_type")
        .agg(_money_sum("spend"), _money_sum("gross_profit"))
        .withColumn("romi", _romi())
        .withColumn("rank", dense_rank_desc("romi"))
    )


def traffic_vs_conversion(t: ShopTables) -> DataFrame:
    """Each channel's traffic (clicks, users) against its payer conversion."""
    clicks = channel_spend(t).select("channel", "clicks")
    users = channel_users(t).select("channel", "users", "payers")
    return (
        clicks.join(users, "channel", "full")
        .select(
            "channel",
            "clicks",
            F.coalesce("users", F.lit(0)).cast("bigint").alias("users"),
            F.coalesce("payers", F.lit(0)).cast("bigint").alias("payers"),
        )
        .withColumn("conversion", ratio("payers", "users"))
        .withColumn("volume_rank", dense_rank_desc("users"))
        .withColumn("conversion_rank", dense_rank_desc("conversion"))
    )


def ltv_by_campaign(t: ShopTables) -> DataFrame:
    """30-day LTV for every campaign id that acquired users."""
    return (
        t.user_facts.where(F.col("campaign_id").isNotNull())
        .groupBy("campaign_id", "channel", "campaign_type")
        .agg(
            F.count(F.lit(1)).alias("users"),
            _money_sum("revenue_30d"),
        )
        .withColumn("ltv", ratio("revenue_30d", "users"))
    )


def payback_period_by_channel(t: ShopTables, horizon_days: int = 365) -> DataFrame:
    """Days after sign-up until a paid channel's cumulative gross profit per
    user covers its CAC, and the profit per user after ``horizon_days``."""
    base = ltv_vs_cac(t).select("channel", "users", "cac")
    users = t.user_facts.select("user_id", "registration_date", "channel")
    offset = F.datediff("order_date", "registration_date")
    profit_by_day = (
        orders_by_user_day(t.order_facts)
        .join(users, "user_id")
        .withColumn("day", offset)
        .where(F.col("day").between(0, horizon_days))
        .groupBy("channel", "day")
        .agg(F.sum("gross_profit").alias("profit"))
    )
    # One row per channel and day 0..horizon, so that days without orders
    # still carry the running total.
    days = base.select("channel", "users", "cac",
                       F.explode(F.sequence(F.lit(0), F.lit(horizon_days))).alias("day"))
    running = Window.partitionBy("channel").orderBy("day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    curve = (
        days.join(profit_by_day, ["channel", "day"], "left")
        .withColumn("cum", F.sum(F.coalesce(F.col("profit"), F.lit(0))).over(running))
        .withColumn("per_user", ratio("cum", "users"))
    )
    return curve.groupBy("channel", "users", "cac").agg(
        F.min(F.when(F.col("cac").isNotNull() & (F.col("per_user") >= F.col("cac")),
                     F.col("day"))).cast("int").alias("payback_day"),
        F.max(F.when(F.col("day") == horizon_days, F.col("per_user"))).alias("profit_365d"),
    )


def conversion_funnel_by_channel(t: ShopTables) -> DataFrame:
    """Per channel: users, users who came back after sign-up day, payers and
    repeat payers, with shares of users."""
    registration = t.users.select("user_id", "registration_date")
    returned = (
        t.user_days.join(registration, "user_id")
        .where(F.col("activity_date") > F.col("registration_date"))
        .groupBy("user_id")
        .agg(F.lit(True).alias("returned"))
    )
    return (
        t.user_facts.join(returned, "user_id", "left")
        .groupBy("channel")
        .agg(
            F.count(F.lit(1)).alias("users"),
            F.count_if(F.col("returned").isNotNull()).alias("returned"),
            F.count_if(F.col("orders") >= 1).alias("payers"),
            F.count_if(F.col("orders") >= 2).alias("repeat_payers"),
        )
        .withColumn("returned_share", ratio("returned", "users"))
        .withColumn("payer_share", ratio("payers", "users"))
        .withColumn("repeat_share", ratio("repeat_payers", "users"))
    )


def time_to_first_purchase(t: ShopTables) -> DataFrame:
    """Per channel, days from sign-up to first paid order: mean, median, max."""
    days = F.datediff(F.to_date("first_order_at"), "registration_date")
    return (
        t.user_facts.where(F.col("orders") >= 1)
        .withColumn("days", days)
        .groupBy("channel")
        .agg(
            F.count(F.lit(1)).alias("payers"),
            F.avg("days").alias("mean_days"),
            # The smallest d with at least half of the payers at or below it.
            F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY days)").cast("int")
            .alias("median_days"),
            F.max("days").cast("int").alias("max_days"),
        )
    )


def marketing_kpi_report(t: ShopTables) -> DataFrame:
    """One campaign-level report of delivery, cost, acquisition, profit and
    30-day value."""
    value = (
        t.user_facts.where(F.col("campaign_id").isNotNull())
        .groupBy("campaign_id")
        .agg(F.count_if(F.col("orders") >= 1).alias("payers"), _money_sum("revenue_30d"))
    )
    return (
        t.campaign_totals.join(value, "campaign_id", "left")
        .select(
            "campaign_id", "channel", "campaign_type", "spend", "impressions", "clicks", "users",
            F.coalesce("payers", F.lit(0)).cast("bigint").alias("payers"),
            ratio(F.col("spend") * 1000, "impressions").alias("cpm"),
            ratio("spend", "clicks").alias("cpc"),
            ratio("clicks", "impressions").alias("ctr"),
            ratio("spend", "users").alias("cac"),
            _romi().alias("romi"),
            ratio(F.coalesce("revenue_30d", F.lit(0)), "users").alias("ltv_30d"),
        )
    )


def channel_scorecard(t: ShopTables) -> DataFrame:
    """One channel-level scorecard: spend, CAC, 30-day LTV, ROMI, conversion
    and viability, organic and unknown included."""
    spend = channel_spend(t).select("channel", "spend", "clicks", "gross_profit")
    users = channel_users(t).select("channel", "users", "payers", "revenue_30d")
    return (
        spend.join(users, "channel", "full")
        .select(
            "channel", "spend", "clicks",
            F.coalesce("users", F.lit(0)).cast("bigint").alias("users"),
            F.coalesce("payers", F.lit(0)).cast("bigint").alias("payers"),
            "revenue_30d", "gross_profit",
        )
        .select(
            "channel", "spend", "clicks", "users", "payers",
            ratio("spend", "users").alias("cac"),
            ratio("revenue_30d", "users").alias("ltv_30d"),
            _romi().alias("romi"),
            ratio("payers", "users").alias("conversion"),
        )
        .withColumn("is_viable", F.col("cac") < F.col("ltv_30d"))
    )


def matured_channel_value(t: ShopTables, horizons: Sequence[int] = (30, 90, 180)) -> DataFrame:
    """CAC against the value per user after each horizon, per channel.

    Only users whose whole horizon lies before the last order day count, so
    recent sign-ups don't lower a channel's value.
    """
    as_of = t.order_facts.agg(F.max("order_date")).scalar()

    def mature(days: int) -> F.Column:
        return F.coalesce(F.date_add("registration_date", days - 1) <= as_of, F.lit(False))

    def per_horizon(measure, name: str) -> F.Column:
        return F.array(*[F.struct(F.lit(d).alias("horizon_days"), measure(d).alias(name)) for d in horizons])

    users = t.user_profile.groupBy("channel").agg(
        per_horizon(lambda d: F.count_if(mature(d)), "mature_users").alias("rows")).select(
        "channel", F.inline("rows"))
    offset = F.datediff("order_date", "registration_date")
    earned = (
        orders_by_user_day(t.order_facts)
        .join(t.user_profile.select("user_id", "registration_date", "channel"), "user_id")
        .groupBy("channel").agg(per_horizon(
            lambda d: F.sum(F.when(mature(d) & (offset >= 0) & (offset < d), F.col("revenue"))), "revenue").alias("rows"))
        .select("channel", F.inline("rows"))
    )
    return (
        users.join(earned, ["channel", "horizon_days"], "left")
        .join(cac_by_channel(t).select("channel", "cac"), "channel", "left")
        .select("channel", "horizon_days", "mature_users",
                F.coalesce("revenue", F.lit(0)).cast(MONEY).alias("revenue"), "cac")
        .withColumn("ltv", ratio("revenue", "mature_users"))
        .select("channel", "horizon_days", "mature_users", "revenue", "ltv", "cac",
                (F.col("cac") < F.col("ltv")).alias("is_viable"))
    )
