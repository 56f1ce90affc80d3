"""Streaming upserts of the ad report stream and the order change log.

Both streams deliver restatements of a key (a campaign-day, an order).
Each micro-batch reduces its rows to one partial per key: the latest row of
the batch and the distinct report (or update) times it saw. The current
table merges all partials: the latest row by time, and the number of
distinct times over all batches as the version count. A key has only a
handful of restatements, so the time sets stay small. The merge is
order-insensitive and ignores repeats, so rows arriving in any batches, in
any order, or delivered twice give the same table, and the stream keeps no
deduplication state at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    ArrayType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from growthlens.sources.clean import AD_STATS_COLUMNS, ORDER_COLUMNS, ANY_SPACE
from growthlens.functions.columns import trimmed_label
from growthlens.streaming.common import (
    read_change_log,
    read_stream,
    start_change_log,
)

def _all_times() -> F.Column:
    """Distinct times over all partials of a key."""
    return F.array_distinct(F.flatten(F.collect_list("times")))


def _distinct_times() -> F.Column:
    return F.size(_all_times()).cast("bigint")


# -- ad reports ----------------------------------------------------------------

AD_REPORT = StructType([
    StructField("impressions", LongType()),
    StructField("clicks", LongType()),
    StructField("spend", DecimalType(18, 2)),
    StructField("reported_at", TimestampNTZType()),
    StructField("source", StringType()),
])
AD_PARTIALS = StructType([
    StructField("campaign_id", LongType()),
    StructField("stat_date", DateType()),
    StructField("latest", AD_REPORT),
    StructField("times", ArrayType(TimestampNTZType())),
])


def _ad_partials(batch: DataFrame) -> DataFrame:
    return batch.groupBy("campaign_id", "stat_date").agg(
        F.max_by(F.struct(*AD_REPORT.names), "reported_at").alias("latest"),
        F.collect_set("reported_at").alias("times"),
    )


def _merge_ad_partials(partials: DataFrame) -> DataFrame:
    return partials.groupBy("campaign_id", "stat_date").agg(
        F.max_by("latest", "latest.reported_at").alias("latest"), _all_times().alias("times"))


def start_ad_stats_upsert(spark: SparkSession, landing_dir: str, target: str,
                          checkpoint: str, available_now: bool = False,
                          max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Upsert arriving ad reports by campaign and day."""
    reports = read_stream(spark, landing_dir, "ad_stats", max_files_per_trigger)
    return start_change_log(reports, _ad_partials, _merge_ad_partials, target, checkpoint,
                            "ad_stats_upsert", available_now)


def _merged_ad_reports(spark: SparkSession, target: str) -> DataFrame:
    merged = (
        read_change_log(spark, target, AD_PARTIALS)
        .groupBy("campaign_id", "stat_date")
        .agg(F.max_by("latest", "latest.reported_at").alias("r"),
             _distinct_times().alias("versions"))
        .select("campaign_id", "stat_date", "r.*", "versions")
    )
    m = [F.col("impressions"), F.col("clicks"), F.col("spend")]
    reason = (
        F.when(m[0].isNull() | m[1].isNull() | m[2].isNull(), "null_metric")
        .when((m[0] < 0) | (m[1] < 0) | (m[2] < 0), "negative_metric")
        .when(m[1] > m[0], "clicks_exceed_impressions")
    )
    return merged.withColumn("reason", reason)


def ad_stats_table(spark: SparkSession, target: str) -> DataFrame:
    """Current clean ad stats: valid latest restatement per campaign-day."""
    return (_merged_ad_reports(spark, target).where(F.col("reason").isNull())
            .select(*AD_STATS_COLUMNS))


def ad_stats_quarantine(spark: SparkSession, target: str) -> DataFrame:
    """Campaign-days whose latest restatement is invalid, with the reason."""
    return _merged_ad_reports(spark, target).where(F.col("reason").isNotNull())


# -- orders --------------------------------------------------------------------

ORDER_CHANGE = StructType([
    StructField("user_id", LongType()),
    StructField("ordered_at", TimestampNTZType()),
    StructField("status", StringType()),
    StructField("updated_at", TimestampNTZType()),
    StructField("coupon_code", StringType()),
])
ORDER_PARTIALS = StructType([
    StructField("order_id", LongType()),
    StructField("latest", ORDER_CHANGE),
    StructField("times", ArrayType(TimestampNTZType())),
])


def _order_partials(batch: DataFrame) -> DataFrame:
    return batch.groupBy("order_id").agg(
        F.max_by(F.struct(*ORDER_CHANGE.names), "updated_at").alias("latest"),
        F.collect_set("updated_at").alias("times"),
    )


def _merge_order_partials(partials: DataFrame) -> DataFrame:
    return partials.groupBy("order_id").agg(
        F.max_by("latest", "latest.updated_at").alias("latest"), _all_times().alias("times"))


def start_order_state(spark: SparkSession, landing_dir: str, target: str, checkpoint: str,
                      available_now: bool = False,
                      max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Upsert arriving order changes by order id."""
    changes = read_stream(spark, landing_dir, "purchases", max_files_per_trigger)
    return start_change_log(changes, _order_partials, _merge_order_partials, target, checkpoint,
                            "order_state", available_now)


def order_state_table(spark: SparkSession, target: str) -> DataFrame:
    """Current state of every order seen so far."""
    return (
        read_change_log(spark, target, ORDER_PARTIALS)
        .groupBy("order_id")
        .agg(F.max_by("latest", "latest.updated_at").alias("r"),
             _distinct_times().alias("changes"))
        .select(
            "order_id", "r.user_id", "r.ordered_at", "r.status", "r.updated_at",
            F.upper(trimmed_label("r.coupon_code", ANY_SPACE)).alias("coupon_code"),
            "changes",
            (F.col("r.status") == "paid").alias("is_paid"),
        )
        .select(*ORDER_COLUMNS)
    )


# -- hourly orders ---------------------------------------------------------------

def hourly_orders_table(spark: SparkSession, target: str) -> DataFrame:
    """Orders and paid orders per creation hour, from the log that
    :func:`start_order_state` keeps."""
    hour = F.date_trunc("hour", "ordered_at").cast("timestamp_ntz")
    return (
        order_state_table(spark, target).groupBy(hour.alias("window_start"))
        .agg(F.count(F.lit(1)).alias("orders"), F.count_if("is_paid").alias("paid_orders"))
        .select("window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
                "orders", "paid_orders")
    )
