"""Declared schemas of the raw tables and the reader that enforces them.

Raw tables are read with these schemas rather than inferred ones, so a
source that changes a type fails loudly at read time instead of silently
changing results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(18, 2)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


RAW_SCHEMAS: dict[str, StructType] = {
    "campaigns": _schema(
        ("campaign_id", LongType()),
        ("campaign_name", StringType()),
        ("channel", StringType()),
        ("campaign_type", StringType()),
        ("started_on", DateType()),
        ("ended_on", DateType()),
        ("daily_budget", MONEY),
    ),
    "ad_stats": _schema(
        ("campaign_id", LongType()),
        ("stat_date", DateType()),
        ("impressions", LongType()),
        ("clicks", LongType()),
        ("spend", MONEY),
        ("reported_at", TimestampNTZType()),
        ("source", StringType()),
    ),
    "app_users": _schema(
        ("user_id", LongType()),
        ("registered_at", TimestampNTZType()),
        ("campaign_id", LongType()),
        ("device", StringType()),
        ("country", StringType()),
    ),
    "activity": _schema(
        ("event_id", LongType()),
        ("user_id", LongType()),
        ("event_ts", TimestampNTZType()),
        ("received_at", TimestampNTZType()),
        ("event_type", StringType()),
        ("platform", StringType()),
        ("page", StringType()),
    ),
    "purchases": _schema(
        ("order_id", LongType()),
        ("user_id", LongType()),
        ("ordered_at", TimestampNTZType()),
        ("status", StringType()),
        ("updated_at", TimestampNTZType()),
        ("coupon_code", StringType()),
    ),
    "purchase_lines": _schema(
        ("order_id", LongType()),
        ("line_no", IntegerType()),
        ("product_id", LongType()),
        ("quantity", IntegerType()),
        ("unit_price", MONEY),
    ),
    "products": _schema(
        ("product_id", LongType()),
        ("category", StringType()),
        ("title", StringType()),
        ("list_price", MONEY),
        ("unit_cost", MONEY),
    ),
}

RAW_TABLES = tuple(RAW_SCHEMAS)


def raw_path(root: str, table: str) -> str:
    """Location of a raw table: ``<root>/<table>.parquet`` (a file or a folder)."""
    return f"{root.rstrip('/')}/{table}.parquet"


def read_raw(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[table]).parquet(raw_path(root, table))
