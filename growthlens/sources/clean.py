"""Cleaning steps that turn each raw table into its clean table.

Each source has repeated deliveries and dirty labels. The cleaning rules are:

* campaigns, products: one row per key, labels trimmed and lower-cased.
* ad_stats: identical repeats count once; for each campaign-day the report
  with the latest ``reported_at`` wins; a latest report with missing or
  negative numbers, or more clicks than impressions, is quarantined and no
  earlier version replaces it.
* app_users: one row per user.
* activity: one row per event; anonymous events are quarantined.
* purchases: the change log is applied as upserts by order, latest
  ``updated_at`` wins.
* purchase_lines: one row per (order, line); lines with a non-positive
  quantity or a missing or negative price are quarantined.

All steps are order-insensitive: reordering or repeating input rows never
changes the output. Each one is a single shuffle on the table's key, with
map-side partial aggregation absorbing the repeats.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from growthlens.functions.columns import clean_label, trimmed_label

# White space trimmed from labels: spaces and tabs, or any white space
# (spaces, tabs, line breaks) for campaign labels.
SPACES_AND_TABS = "[ \t]"
ANY_SPACE = r"\s"


def _clean(c: str, space: str = SPACES_AND_TABS) -> Column:
    return clean_label(c, space)


# -- campaigns ---------------------------------------------------------------

def clean_campaigns(raw: DataFrame) -> DataFrame:
    """One row per campaign with normalised channel and campaign_type."""
    return raw.select(
        "campaign_id",
        "campaign_name",
        _clean("channel", ANY_SPACE).alias("channel"),
        _clean("campaign_type", ANY_SPACE).alias("campaign_type"),
        "started_on",
        "ended_on",
        "daily_budget",
    )


# -- ad_stats ----------------------------------------------------------------

AD_STATS_COLUMNS = ["campaign_id", "stat_date", "impressions", "clicks", "spend",
                    "reported_at", "source", "versions"]


def latest_ad_reports(raw: DataFrame) -> DataFrame:
    """The latest report of every campaign-day, its version count and, when it
    is invalid, the reason it must be quarantined (NULL when valid)."""
    latest = (
        raw.groupBy("campaign_id", "stat_date")
        .agg(
            F.max_by(F.struct("impressions", "clicks", "spend", "reported_at", "source"),
                     "reported_at").alias("r"),
            # Different rows of a campaign-day never share reported_at, so the
            # distinct report times are the distinct rows.
            F.size(F.collect_set("reported_at")).cast("bigint").alias("versions"),
        )
        .select("campaign_id", "stat_date", "r.*", "versions")
    )
    m = [F.col("impressions"), F.col("clicks"), F.col("spend")]
    reason = (
        F.when(m[0].isNull() | m[1].isNull() | m[2].isNull(), "null_metric")
        .when((m[0] < 0) | (m[1] < 0) | (m[2] < 0), "negative_metric")
        .when(m[1] > m[0], "clicks_exceed_impressions")
    )
    return latest.withColumn("reason", reason)


def clean_ad_stats(raw: DataFrame) -> DataFrame:
    """One valid row per campaign-day: its latest restatement."""
    return latest_ad_reports(raw).where(F.col("reason").isNull()).select(*AD_STATS_COLUMNS)


def quarantined_ad_stats(raw: DataFrame) -> DataFrame:
    """Campaign-days whose latest restatement is invalid, with the reason."""
    return latest_ad_reports(raw).where(F.col("reason").isNotNull())


# -- app_users ---------------------------------------------------------------

def clean_app_users(raw: DataFrame) -> DataFrame:
    """One row per user; repeated sign-up rows are identical copies."""
    return raw.dropDuplicates(["user_id"]).select(
        "user_id",
        "registered_at",
        F.to_date("registered_at").alias("registration_date"),
        "campaign_id",
        _clean("device").alias("device"),
        "country",
    )


# -- activity ----------------------------------------------------------------

ACTIVITY_COLUMNS = ["event_id", "user_id", "event_ts", "received_at", "activity_date",
                    "event_type", "platform", "page"]


def _activity_columns(raw: DataFrame) -> DataFrame:
    return raw.select(
        "event_id",
        "user_id",
        "event_ts",
        "received_at",
        F.to_date("event_ts").alias("activity_date"),
        "event_type",
        _clean("platform").alias("platform"),
        "page",
    )


def known_events(raw: DataFrame) -> DataFrame:
    """Non-anonymous events with clean columns, repeats included, for metrics that
    repeats don't change."""
    return _activity_columns(raw.where(F.col("user_id").isNotNull()))


#: Tasks for each split of raw events that is read: sorting and grouping take
#: several times the memory of the compressed file.
TASKS_PER_SPLIT = 4


def tasks_for(stored: DataFrame) -> int:
    """How many tasks should share the rows of a stored table: the more, the larger it is."""
    return TASKS_PER_SPLIT * max(1, stored.rdd.getNumPartitions())


def _one_row_per_event(raw: DataFrame, tasks: int) -> DataFrame:
    """Repeats of an event are identical, so any one row of each event_id will do.

    Few events repeat: looking for an earlier row once they are sorted costs one
    sort, where grouping them would sort or hash all events before the shuffle
    too. event_id is spread evenly, so this shuffle has no hot key even when one
    account sends a large share of the events.
    """
    earlier = F.lag(F.lit(1)).over(Window.partitionBy("event_id").orderBy("event_id"))
    return raw.repartition(tasks, "event_id").withColumn("earlier", earlier).where(F.col("earlier").isNull()).drop("earlier")


def clean_activity(raw: DataFrame) -> DataFrame:
    """One row per non-anonymous event. Late, early or pre-sign-up events stay."""
    return _activity_columns(_one_row_per_event(raw.where(F.col("user_id").isNotNull()), tasks_for(raw)))


def quarantined_activity(raw: DataFrame) -> DataFrame:
    """Distinct anonymous events (NULL user_id)."""
    return _activity_columns(
        raw.where(F.col("user_id").isNull()).dropDuplicates(["event_id"])
    ).withColumn("reason", F.lit("anonymous"))


# -- purchases ---------------------------------------------------------------

ORDER_COLUMNS = ["order_id", "user_id", "ordered_at", "status", "updated_at", "coupon_code",
                 "changes", "is_paid"]


def merge_purchase_changes(raw: DataFrame) -> DataFrame:
    """Current state of every order: its change with the latest updated_at."""
    return (
        raw.groupBy("order_id")
        .agg(
            F.max_by(F.struct("user_id", "ordered_at", "status", "updated_at", "coupon_code"),
                     "updated_at").alias("r"),
            F.size(F.collect_set("updated_at")).cast("bigint").alias("changes"),
        )
        .select(
            "order_id",
            "r.user_id",
            "r.ordered_at",
            "r.status",
            "r.updated_at",
            F.upper(trimmed_label("r.coupon_code", ANY_SPACE)).alias("coupon_code"),
            "changes",
            (F.col("r.status") == "paid").alias("is_paid"),
        )
    )


def order_outcomes(raw: DataFrame) -> DataFrame:
    """Per order: when it was placed, its current status and whether it was ever paid."""
    return raw.groupBy("order_id").agg(
        F.min("ordered_at").alias("ordered_at"),
        F.max_by("status", "updated_at").alias("status"),
        F.coalesce(F.bool_or(F.col("status") == "paid"), F.lit(False)).alias("was_paid"),
    )


# -- purchase_lines ----------------------------------------------------------

LINE_COLUMNS = ["order_id", "line_no", "product_id", "quantity", "unit_price", "revenue"]


def _line_reason() -> Column:
    return (
        F.when(F.col("quantity") <= 0, "non_positive_quantity")
        .when(F.col("unit_price").isNull(), "null_price")
        .when(F.col("unit_price") < 0, "negative_price")
    )


def _distinct_lines(raw: DataFrame) -> DataFrame:
    return raw.dropDuplicates(["order_id", "line_no"]).withColumn("reason", _line_reason())


def clean_purchase_lines(raw: DataFrame) -> DataFrame:
    """Valid distinct lines with revenue = quantity * unit_price."""
    return (
        _distinct_lines(raw)
        .where(F.col("reason").isNull())
        .withColumn("revenue", (F.col("quantity") * F.col("unit_price")).cast("decimal(38,2)"))
        .select(*LINE_COLUMNS)
    )


def quarantined_purchase_lines(raw: DataFrame) -> DataFrame:
    """Distinct invalid lines with the reason."""
    return _distinct_lines(raw).where(F.col("reason").isNotNull())


# -- products ----------------------------------------------------------------

def clean_products(raw: DataFrame) -> DataFrame:
    """One row per product with a normalised category."""
    return raw.select(
        "product_id",
        _clean("category").alias("category"),
        "title",
        "list_price",
        "unit_cost",
    )
