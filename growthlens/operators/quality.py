"""Counts of dirty rows in every raw table, for monitoring the loads."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from growthlens.plans.tables import ShopTables
from growthlens.sources import clean

# Columns that identify a row; rows equal on them are identical copies.
ROW_IDENTITY = {
    "ad_stats": ["campaign_id", "stat_date", "reported_at"],
    "app_users": ["user_id"],
    "activity": ["event_id"],
    "purchases": ["order_id", "updated_at"],
    "purchase_lines": ["order_id", "line_no"],
}


def _issue(table: str, issue: str, counted: DataFrame) -> DataFrame:
    """``counted`` is a one-row frame with a ``rows`` column."""
    return counted.select(F.lit(table).alias("table_name"), F.lit(issue).alias("issue"),
                          F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"))


def _count(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("rows"))


def _repeats(t: ShopTables, table: str) -> DataFrame:
    keys = ROW_IDENTITY[table]
    raw = t.raw(table)
    return raw.agg((F.count(F.lit(1)) - F.count_distinct(*keys)).alias("rows"))


def _event_copies(t: ShopTables) -> DataFrame:
    """Repeated and anonymous events from one grouping of the raw events by
    event id (copies of an event are identical), so the largest raw table is
    scanned and shuffled once for both counts."""
    per_event = t.raw("activity").groupBy("event_id").agg(
        F.count(F.lit(1)).alias("copies"), F.first("user_id").alias("user_id"))
    return per_event.agg(
        (F.sum("copies") - F.count(F.lit(1))).alias("repeated"),
        F.count_if(F.col("user_id").isNull()).alias("anonymous"),
    )


def data_quality_report(t: ShopTables) -> DataFrame:
    """One row per (table, issue) with the number of affected rows."""
    campaign_ids = t.raw("campaigns").select("campaign_id")
    user_ids = t.users.select("user_id")
    latest = clean.latest_ad_reports(t.raw("ad_stats"))
    registration = t.users.select("user_id", "registered_at", "registration_date")

    # Events before sign-up: whole days before the registration day come from
    # the user-day table; only the registration day itself needs event times,
    # and that join is keyed by (user, day), so no account is one hot key.
    before_signup_days = (
        t.user_days.join(registration, "user_id")
        .where(F.col("activity_date") < F.col("registration_date"))
        .agg(F.sum("events").alias("rows"))
    )
    before_signup_same_day = (
        t.activity.join(registration.withColumnRenamed("registration_date", "activity_date"),
                        ["user_id", "activity_date"])
        .where(F.col("event_ts") < F.col("registered_at"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    before_signup = before_signup_days.select(
        (F.coalesce("rows", F.lit(0)) + F.coalesce(before_signup_same_day.scalar(), F.lit(0)))
        .alias("rows"))

    valid_lines = t.lines
    order_ids = t.raw("purchases").select("order_id")
    product_ids = t.raw("products").select("product_id")

    events = _event_copies(t)
    parts = [
        *[_issue(name, "repeated_row", _repeats(t, name))
          for name in ROW_IDENTITY if name != "activity"],
        _issue("activity", "repeated_row", events.select(F.col("repeated").alias("rows"))),
        _issue("ad_stats", "superseded", latest.agg(F.sum(F.col("versions") - 1).alias("rows"))),
        _issue("ad_stats", "invalid_latest", _count(latest.where(F.col("reason").isNotNull()))),
        _issue("ad_stats", "unknown_campaign",
               _count(t.ad_stats.join(campaign_ids, "campaign_id", "left_anti"))),
        _issue("app_users", "unknown_campaign",
               _count(t.users.where(F.col("campaign_id").isNotNull())
                      .join(campaign_ids, "campaign_id", "left_anti"))),
        _issue("activity", "anonymous", events.select(F.col("anonymous").alias("rows"))),
        _issue("activity", "unknown_user",
               t.user_days.join(user_ids, "user_id", "left_anti")
               .agg(F.sum("events").alias("rows"))),
        _issue("activity", "before_signup", before_signup),
        _issue("purchases", "unknown_user",
               _count(t.orders.join(user_ids, "user_id", "left_anti"))),
        _issue("purchase_lines", "invalid_line",
               _count(clean.quarantined_purchase_lines(t.raw("purchase_lines")))),
        _issue("purchase_lines", "unknown_order",
               _count(valid_lines.join(order_ids, "order_id", "left_anti"))),
        _issue("purchase_lines", "unknown_product",
               _count(valid_lines.join(product_ids, "product_id", "left_anti"))),
        _issue("products", "null_cost", _count(t.products.where(F.col("unit_cost").isNull()))),
    ]
    return reduce(DataFrame.unionByName, parts)
