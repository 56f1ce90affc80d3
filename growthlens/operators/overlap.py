"""Active users that months share or lose, from small summaries of each day.

A summary is a theta sketch: a uniform sample of user hashes that can be united,
intersected and subtracted. Summaries of the same day may be stored more than
once, for new events or after a repeated run; uniting them counts a user once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from growthlens.functions.columns import month_start

#: log2 of the hashes a summary keeps. Results stray from the truth by about 0.6 %
#: of the two months' users (one standard error); up to 32,768 users they are exact.
SUMMARY_LG_K = 15


def summarize_days(raw_activity: DataFrame, lg_k: int = SUMMARY_LG_K) -> DataFrame:
    """One summary of the active users of each day; repeated events change nothing."""
    known = raw_activity.where("user_id IS NOT NULL")
    return known.groupBy(F.to_date("event_ts").alias("activity_date")).agg(
        F.theta_sketch_agg("user_id", lg_k).alias("active"))


def overlap_of_months(summaries: DataFrame, lg_k: int = SUMMARY_LG_K) -> DataFrame:
    """Estimated users active in both of two months, and in the earlier one only.

    One row for every pair of months from the first to the last active day.
    """
    bounds = summaries.agg(F.min(month_start("activity_date")).alias("first"),
                           F.max(month_start("activity_date")).alias("last"))
    step = F.expr("INTERVAL 1 MONTH")
    pairs = (bounds.select("last", F.explode(F.sequence("first", "last", step)).alias("month"))
             .where("month < last")
             .select("month", F.explode(F.sequence(F.add_months("month", 1), "last", step)).alias("later_month")))
    months = summaries.groupBy(month_start("activity_date").alias("month")).agg(
        F.theta_union_agg("active", lg_k).alias("active"))
    later = months.select(F.col("month").alias("later_month"), F.col("active").alias("later_active"))
    shared = F.theta_sketch_estimate(F.theta_intersection("active", "later_active"))
    lost = F.coalesce(F.theta_sketch_estimate(F.theta_difference("active", "later_active")),
                      F.theta_sketch_estimate("active"))
    return pairs.join(months, "month", "left").join(later, "later_month", "left").select(
        "month", "later_month",
        *(F.coalesce(c, F.lit(0)).cast("double").alias(n) for c, n in ((shared, "shared_users"), (lost, "lost_users"))))
