"""Approximate metrics for quick dashboards over very large inputs.

Distinct counts use Spark's HyperLogLog sketches (``hll_sketch_agg``, from
Apache DataSketches). A sketch ignores repeated events, so the raw events
need no deduplication shuffle; sketches are built map-side and merged, and
monthly counts union the daily sketches instead of rescanning events. Small
sets are kept as lists of hash coupons, so days with few users are counted
essentially exactly; at 2^14 buckets the relative standard error of large
counts is about 0.8%. Quantiles use Spark's Greenwald-Khanna
``percentile_approx``, whose result is always an input value with a rank
error of at most 1 / accuracy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from growthlens.functions.columns import label_or, month_start, ratio
from growthlens.plans.facts import MONEY, UNKNOWN
from growthlens.plans.tables import ShopTables

# log2 of the number of sketch buckets: about 0.8% relative standard error,
# so a 5% bound per row is six standard errors away.
SKETCH_LG_K = 14
QUANTILE_ACCURACY = 10_000


def _known_events(t: ShopTables) -> DataFrame:
    """Raw events with a user, without deduplication: sketches ignore repeats."""
    return t.raw("activity").where(F.col("user_id").isNotNull()).select(
        "user_id", F.to_date("event_ts").alias("activity_date"))


def daily_user_sketches(t: ShopTables, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """One distinct-user sketch per active day."""
    return _known_events(t).groupBy("activity_date").agg(
        F.hll_sketch_agg("user_id", lg_k).alias("sketch"))


def _calendar(daily: DataFrame) -> DataFrame:
    bounds = daily.agg(F.min("activity_date").alias("lo"), F.max("activity_date").alias("hi"))
    return bounds.select(F.explode(F.sequence("lo", "hi")).alias("activity_date"))


def approx_dau(t: ShopTables, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Estimated distinct active users per day of the observed range."""
    daily = daily_user_sketches(t, lg_k)
    return _calendar(daily).join(daily, "activity_date", "left").select(
        "activity_date",
        F.coalesce(F.hll_sketch_estimate("sketch"), F.lit(0)).cast("double").alias("dau_estimate"))


def _monthly_estimates(daily: DataFrame) -> DataFrame:
    """Observed days, summed daily estimates and the estimated MAU per month,
    the MAU from the union of the month's daily sketches."""
    days = _calendar(daily).groupBy(month_start("activity_date").alias("month")).agg(
        F.count(F.lit(1)).alias("days"))
    sketches = daily.groupBy(month_start("activity_date").alias("month")).agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("mau_estimate"),
        F.sum(F.hll_sketch_estimate("sketch")).alias("user_days"))
    return days.join(sketches, "month", "left").select(
        "month", F.col("days").cast("bigint"),
        F.coalesce("user_days", F.lit(0)).cast("double").alias("user_days"),
        F.coalesce("mau_estimate", F.lit(0)).cast("double").alias("mau_estimate"))


def approx_mau(t: ShopTables, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Estimated distinct active users per month of the observed range."""
    return _monthly_estimates(daily_user_sketches(t, lg_k)).select("month", "mau_estimate")


def approx_stickiness(t: ShopTables, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Estimated stickiness: mean estimated DAU of the month / estimated MAU."""
    return _monthly_estimates(daily_user_sketches(t, lg_k)).select(
        "month", "days",
        ratio("user_days", F.col("days") * F.col("mau_estimate")).alias("stickiness_estimate"))


def approx_order_value_quantiles(t: ShopTables,
                                 accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median, 90th and 99th percentile of paid order value."""
    q = F.percentile_approx("revenue", [0.5, 0.9, 0.99], accuracy)
    return t.order_facts.agg(F.count(F.lit(1)).alias("orders"), q.alias("q")).select(
        "orders",
        F.col("q")[0].cast(MONEY).alias("p50"),
        F.col("q")[1].cast(MONEY).alias("p90"),
        F.col("q")[2].cast(MONEY).alias("p99"),
    )


def approx_top_products(t: ShopTables, top: int = 20) -> DataFrame:
    """Top products by units sold in paid orders.

    Units per product are summed map-side by partial aggregation, so each
    task ships at most one row per product; with a catalogue-sized key space
    the exact sums cost no more than a sketch and carry no error.
    """
    paid = t.orders.where("is_paid").select("order_id")
    return (
        t.lines.join(paid, "order_id")
        .groupBy("product_id")
        .agg(F.sum("quantity").cast("double").alias("units_estimate"))
        .orderBy(F.desc("units_estimate"), F.asc("product_id"))
        .limit(top)
    )


def approx_distinct_buyers_by_category(t: ShopTables, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Estimated distinct buyers per product category of paid orders."""
    paid = t.orders.where("is_paid").select("order_id", "user_id")
    categories = t.products.select("product_id", "category")
    return (
        t.lines.select("order_id", "product_id").join(paid, "order_id")
        .join(categories, "product_id", "left")
        .groupBy(label_or("category", UNKNOWN).alias("category"))
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).cast("double")
             .alias("buyers_estimate"))
    )
