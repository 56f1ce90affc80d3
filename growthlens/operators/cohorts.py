"""Cohorts and behaviour segments.

A cohort is the month of registration. Month offsets are whole calendar
months (12 * year difference + month difference).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from growthlens.functions.columns import dense_rank_desc, month_index, month_start, ratio
from growthlens.operators.monetization import first_purchases
from growthlens.plans.facts import MONEY, orders_by_user_day
from growthlens.plans.tables import ShopTables

SEGMENT_THRESHOLDS = (8, 15)


def cohort_matrix(t: ShopTables) -> DataFrame:
    """Activity and revenue of every cohort in every month since registration,
    up to the last month with activity or a paid order."""
    cohorts = t.user_profile.select("user_id", "cohort_month")
    last_activity = t.user_days.agg(F.max("activity_date")).scalar()
    last_order = t.order_facts.agg(F.max("order_date")).scalar()
    last_month = F.trunc(F.greatest(last_activity, last_order), "month")

    active = (
        t.user_days.groupBy("user_id", month_start("activity_date").alias("month"))
        .agg(F.count(F.lit(1)).alias("days"))
        .join(cohorts, "user_id")
        .groupBy("cohort_month", month_index("cohort_month", "month").alias("month_index"))
        .agg(F.count(F.lit(1)).alias("active_users"), F.sum("days").alias("user_days"))
    )
    revenue = (
        orders_by_user_day(t.order_facts)
        .groupBy("user_id", month_start("order_date").alias("month"))
        .agg(F.sum("revenue").alias("revenue"))
        .join(cohorts, "user_id")
        .groupBy("cohort_month", month_index("cohort_month", "month").alias("month_index"))
        .agg(F.sum("revenue").alias("revenue"))
    )
    grid = (
        t.user_profile.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
        .select("cohort_month", "cohort_size", F.explode(F.sequence(
            F.lit(0), F.greatest(F.lit(0), month_index("cohort_month", last_month))
        )).alias("month_index"))
    )
    return (
        grid.join(active, ["cohort_month", "month_index"], "left")
        .join(revenue, ["cohort_month", "month_index"], "left")
        .select(
            "cohort_month",
            F.col("month_index").cast("int"),
            F.col("cohort_size").cast("bigint"),
            F.coalesce("active_users", F.lit(0)).cast("bigint").alias("active_users"),
            ratio(F.coalesce("active_users", F.lit(0)), "cohort_size").alias("active_share"),
            ratio("user_days", "active_users").alias("days_per_active_user"),
            ratio(F.coalesce("revenue", F.lit(0)), "cohort_size").alias("revenue_per_user"),
        )
    )


def segment_of(active_days: str, thresholds: Sequence[int] = SEGMENT_THRESHOLDS) -> F.Column:
    """'inactive' for 0 days, 'light' below the first threshold, 'regular'
    below the second, 'power' from the second on."""
    light_below, regular_below = thresholds
    d = F.col(active_days)
    return (
        F.when(d <= 0, "inactive")
        .when(d < light_below, "light")
        .when(d < regular_below, "regular")
        .otherwise("power")
    )


def activity_segments(t: ShopTables,
                      thresholds: Sequence[int] = SEGMENT_THRESHOLDS) -> DataFrame:
    """Every user's activity segment from their number of active days."""
    return t.user_facts.select("user_id", "active_days",
                               segment_of("active_days", thresholds).alias("segment"))


def segment_revenue(t: ShopTables, thresholds: Sequence[int] = SEGMENT_THRESHOLDS) -> DataFrame:
    """Users, revenue, ARPU and shares per activity segment, ranked by revenue."""
    everyone = Window.partitionBy()
    return (
        t.user_facts.groupBy(segment_of("active_days", thresholds).alias("segment"))
        .agg(F.count(F.lit(1)).alias("users"), F.sum("revenue").cast(MONEY).alias("revenue"))
        .withColumn("arpu", ratio("revenue", "users"))
        .withColumn("user_share", ratio("users", F.sum("users").over(everyone)))
        .withColumn("revenue_share", ratio("revenue", F.sum("revenue").over(everyone)))
        .withColumn("rank", dense_rank_desc("revenue"))
    )


def monetization_rollup(t: ShopTables) -> DataFrame:
    """ARPU, ARPPU, payer share, basket value and repeat rate per channel,
    sign-up device and activity segment, with all subtotals (NULL stands for
    all values). The overall row is there even without users.
    """
    by = ["channel", "device", "segment"]
    sums = ["users", "payers", "orders", "revenue", "repeaters"]
    repeaters = first_purchases(t).where("repeats").select("user_id", F.lit(1).alias("repeats"))
    groups = (
        t.user_facts.withColumn("segment", segment_of("active_days")).join(repeaters, "user_id", "left")
        .groupBy(*by).agg(F.count(F.lit(1)).alias("users"), F.count_if(F.col("orders") >= 1).alias("payers"),
                          F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue"),
                          F.count("repeats").alias("repeaters"))
    )
    parts = groups.cube(*by).agg(F.grouping_id().alias("level"), *[F.sum(c).alias(c) for c in sums])
    overall = groups.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in sums]).select(
        *[F.lit(None).cast("string").alias(c) for c in by], *sums)
    return parts.where("level < 7").select(*by, *sums).unionByName(overall).select(
        *by, *[F.col(c).cast(MONEY if c == "revenue" else "bigint") for c in sums],
        ratio("revenue", "users").alias("arpu"), ratio("revenue", "payers").alias("arppu"),
        ratio("payers", "users").alias("payer_share"), ratio("revenue", "orders").alias("aov"),
        ratio("repeaters", "payers").alias("repeat_rate"))
