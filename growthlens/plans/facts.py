"""Fact tables that most metrics share.

* ``user_days``: one row per (user, calendar day) with activity.
* ``order_facts``: one row per paid order with units, revenue, cost of goods
  and gross profit.
* ``user_facts``: one row per user, payers or not, with attribution, cohort,
  orders, revenue, profit, 30-day revenue and active days.
* ``campaign_totals``: one row per campaign with spend, delivery, acquired
  users and their gross profit.

Every fact is reduced to its own key before it is joined, so a join never
repeats a measure (spend joined to users, or orders joined to activity).
Per-user inputs are first reduced to one row per user and day: whatever
share of events one account sends, it contributes at most one row per day
of the time span to any shuffle keyed by user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from growthlens.functions.columns import label_or, month_start

ORGANIC = "organic"
UNKNOWN = "unknown"
MONEY = "decimal(38,2)"


def _money_sum(c) -> F.Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast(MONEY)


def build_user_days(activity: DataFrame) -> DataFrame:
    """Distinct user-days with their number of events, from clean activity."""
    return activity.groupBy("user_id", "activity_date").agg(F.count(F.lit(1)).alias("events"))


def build_active_days(raw_activity: DataFrame) -> DataFrame:
    """Distinct user-days straight from raw events, anonymous ones left out."""
    return (raw_activity.where(F.col("user_id").isNotNull())
            .select("user_id", F.to_date("event_ts").alias("activity_date")).distinct())


def attribute_users(users: DataFrame, campaigns: DataFrame,
                    carry: tuple[str, ...] = ()) -> DataFrame:
    """Every user with campaign, channel, campaign type and an organic flag,
    plus the user columns named in ``carry``.

    A NULL campaign id is organic; an id that matches no campaign, or a
    campaign without a label, is 'unknown'. Organic users are split off
    before the join, so their NULL key never forms one hot join partition;
    the campaign table is small and adaptive execution broadcasts it.
    """
    labels = campaigns.select("campaign_id", "channel", "campaign_type")
    paid = (
        users.where(F.col("campaign_id").isNotNull())
        .join(labels, "campaign_id", "left")
        .select(
            "user_id",
            "campaign_id",
            label_or("channel", UNKNOWN).alias("channel"),
            label_or("campaign_type", UNKNOWN).alias("campaign_type"),
            F.lit(False).alias("is_organic"),
            *carry,
        )
    )
    organic = users.where(F.col("campaign_id").isNull()).select(
        "user_id",
        "campaign_id",
        F.lit(ORGANIC).alias("channel"),
        F.lit(ORGANIC).alias("campaign_type"),
        F.lit(True).alias("is_organic"),
        *carry,
    )
    return paid.unionByName(organic)


def build_user_profile(users: DataFrame, campaigns: DataFrame) -> DataFrame:
    """One row per user: registration day, cohort month, attribution, device
    and sign-up country (NULL as 'unknown')."""
    return attribute_users(users, campaigns, ("registration_date", "device", "country")).select(
        "user_id",
        "registration_date",
        month_start("registration_date").alias("cohort_month"),
        "campaign_id",
        "channel",
        "campaign_type",
        label_or("device", UNKNOWN).alias("device"),
        label_or("country", UNKNOWN).alias("country"),
    )


def _line_totals(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Units, revenue and cost of goods per order, from valid lines."""
    costs = products.select("product_id", "unit_cost")
    return (
        lines.join(costs, "product_id", "left")
        .groupBy("order_id")
        .agg(
            F.sum("quantity").cast("bigint").alias("units"),
            F.sum("revenue").cast(MONEY).alias("revenue"),
            F.sum(F.col("quantity") * F.coalesce(F.col("unit_cost"), F.lit(0))).cast(MONEY)
            .alias("cogs"),
        )
    )


def build_order_facts(orders: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """One row per paid order; a paid order without lines has zero totals."""
    paid = orders.where("is_paid").select("order_id", "user_id", "ordered_at")
    totals = _line_totals(lines, products)
    zero = F.lit(0).cast(MONEY)
    return paid.join(totals, "order_id", "left").select(
        "order_id",
        "user_id",
        "ordered_at",
        F.to_date("ordered_at").alias("order_date"),
        F.coalesce("units", F.lit(0)).cast("bigint").alias("units"),
        F.coalesce("revenue", zero).alias("revenue"),
        F.coalesce("cogs", zero).alias("cogs"),
        (F.coalesce("revenue", zero) - F.coalesce("cogs", zero)).cast(MONEY).alias("gross_profit"),
    )


def orders_by_user_day(order_facts: DataFrame) -> DataFrame:
    """Paid orders reduced to one row per (user, order day)."""
    return order_facts.groupBy("user_id", "order_date").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("revenue").alias("revenue"),
        F.sum("gross_profit").alias("gross_profit"),
        F.min("ordered_at").alias("first_order_at"),
    )


def build_user_facts(profile: DataFrame, order_facts: DataFrame, user_days: DataFrame,
                     ltv_days: int = 30) -> DataFrame:
    """One row per known user, with zeros for users without orders or activity.

    ``revenue_30d`` is the revenue of orders placed 0 to ``ltv_days - 1``
    days after the registration date.
    """
    registration = profile.select("user_id", "registration_date")
    day_offset = F.datediff("order_date", "registration_date")
    in_window = (day_offset >= 0) & (day_offset < ltv_days)
    per_user_orders = (
        orders_by_user_day(order_facts)
        .join(registration, "user_id")
        .groupBy("user_id")
        .agg(
            F.sum("orders").alias("orders"),
            F.sum("revenue").alias("revenue"),
            F.sum("gross_profit").alias("gross_profit"),
            F.sum(F.when(in_window, F.col("revenue"))).alias("revenue_30d"),
            F.min("first_order_at").alias("first_order_at"),
        )
    )
    active = user_days.groupBy("user_id").agg(F.count(F.lit(1)).alias("active_days"))
    zero = F.lit(0).cast(MONEY)
    return (
        profile.join(per_user_orders, "user_id", "left")
        .join(active, "user_id", "left")
        .select(
            "user_id",
            "registration_date",
            "cohort_month",
            "campaign_id",
            "channel",
            "campaign_type",
            "device",
            F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
            F.coalesce(F.col("revenue").cast(MONEY), zero).alias("revenue"),
            F.coalesce(F.col("gross_profit").cast(MONEY), zero).alias("gross_profit"),
            F.coalesce(F.col("revenue_30d").cast(MONEY), zero).alias("revenue_30d"),
            "first_order_at",
            F.coalesce("active_days", F.lit(0)).cast("bigint").alias("active_days"),
        )
    )


def build_campaign_totals(campaigns: DataFrame, ad_stats: DataFrame,
                          user_facts: DataFrame) -> DataFrame:
    """One row per campaign (and per campaign id found only in ad reports).

    Spend and acquired users are each reduced to one row per campaign before
    the join, so spend is never repeated once per user.
    """
    spend = ad_stats.groupBy("campaign_id").agg(
        F.sum("spend").alias("spend"),
        F.sum("impressions").alias("impressions"),
        F.sum("clicks").alias("clicks"),
    )
    acquired = (
        user_facts.where(F.col("campaign_id").isNotNull())
        .groupBy("campaign_id")
        .agg(F.count(F.lit(1)).alias("users"), F.sum("gross_profit").alias("gross_profit"))
    )
    labels = campaigns.select("campaign_id", "channel", "campaign_type")
    zero = F.lit(0).cast(MONEY)
    return (
        labels.join(spend, "campaign_id", "full")
        .join(acquired, "campaign_id", "left")
        .select(
            "campaign_id",
            label_or("channel", UNKNOWN).alias("channel"),
            label_or("campaign_type", UNKNOWN).alias("campaign_type"),
            F.coalesce(F.col("spend").cast(MONEY), zero).alias("spend"),
            F.coalesce("impressions", F.lit(0)).cast("bigint").alias("impressions"),
            F.coalesce("clicks", F.lit(0)).cast("bigint").alias("clicks"),
            F.coalesce("users", F.lit(0)).cast("bigint").alias("users"),
            F.coalesce(F.col("gross_profit").cast(MONEY), zero).alias("gross_profit"),
        )
    )
