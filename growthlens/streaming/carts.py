"""Carts left without a purchase, found while events stream in.

A cart is decided once no event can change it: a day after its last addition,
plus the hour that events may take to arrive. Between batches only the events of
that time are kept, so a batch costs what it brings and one day of history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType, TimestampNTZType

from growthlens.session import path_exists
from growthlens.streaming.activity import used_for_sessions
from growthlens.streaming.common import read_change_log, read_stream, with_trigger

CART, CHECKOUT, PURCHASE = "add_to_cart", "checkout_start", "purchase"
#: Stands for the latest event of any kind, which tells how far time has come.
LATEST = "latest"
TIME_TO_BUY, TIME_TO_ARRIVE = "INTERVAL '24' HOUR", "INTERVAL '1' HOUR"

OPEN_EVENTS = StructType([StructField("user_id", LongType()), StructField("event_ts", TimestampNTZType()),
                          StructField("event_type", StringType())])
ABANDONED = StructType([StructField("user_id", LongType()), StructField("cart_at", TimestampNTZType()),
                        StructField("reached_checkout", BooleanType())])


def unsold_carts(events: DataFrame) -> DataFrame:
    """Last additions to a cart that no purchase followed within a day.

    ``events`` has ``user_id``, ``event_ts`` and ``event_type``; repeats count
    once. Events are laid out by user and date, each date with a copy of the
    next one, so an account with very many events is spread over many tasks.
    """
    distinct = events.where(F.col("event_type").isin(CART, CHECKOUT, PURCHASE)).distinct()
    dated = distinct.withColumns({
        "date": F.explode(F.array(F.to_date("event_ts"), F.date_sub(F.to_date("event_ts"), 1))),
        "at": F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', event_ts)")})
    day_after = (Window.partitionBy("user_id", "date").orderBy("at")
                 .rangeBetween(Window.currentRow, 24 * 3_600_000_000))

    def followed_by(kind: str):
        return F.count_if(F.col("event_type") == kind).over(day_after)

    return (dated.withColumns({"carts": followed_by(CART), "purchases": followed_by(PURCHASE),
                               "checkouts": followed_by(CHECKOUT)})
            .where((F.col("event_type") == CART) & (F.col("date") == F.to_date("event_ts"))
                   & (F.col("carts") == 1) & (F.col("purchases") == 0))
            .select("user_id", F.col("event_ts").alias("cart_at"), (F.col("checkouts") > 0).alias("reached_checkout")))


def _decide(batch: DataFrame, batch_id: int, target: str) -> None:
    """Write the carts that this batch decides, then the events still needed.

    A batch that runs again after a failure reads what the one before it left
    and replaces its own output.
    """
    spark = batch.sparkSession
    earlier = f"{target}/open/batch_id={batch_id - 1}"
    held = (spark.read.schema(OPEN_EVENTS).parquet(earlier) if path_exists(spark, earlier)
            else spark.createDataFrame([], OPEN_EVENTS))
    before = held.where(F.col("event_type") == LATEST).agg(F.max("event_ts")).first()[0]
    decided_before = F.lit(before).cast("timestamp_ntz") - F.expr(f"{TIME_TO_BUY} + {TIME_TO_ARRIVE}")
    news = batch.where(used_for_sessions()).select(*OPEN_EVENTS.names)
    if before is not None:  # what comes later than any event may has had its carts decided
        news = news.where(F.col("event_ts") > decided_before)
    events = held.unionByName(news)
    now = events.agg(F.max("event_ts")).first()[0]
    decided = F.lit(now).cast("timestamp_ntz") - F.expr(f"{TIME_TO_BUY} + {TIME_TO_ARRIVE}")
    unsold_carts(events).where(F.col("cart_at") <= decided).write.mode("overwrite").parquet(
        f"{target}/carts/batch_id={batch_id}")
    still_open = events.where(F.col("event_type").isin(CART, CHECKOUT, PURCHASE) & (F.col("event_ts") > decided))
    latest = events.agg(F.max("event_ts").alias("event_ts")).select(
        F.lit(None).cast("long").alias("user_id"), "event_ts", F.lit(LATEST).alias("event_type"))
    still_open.distinct().unionByName(latest).write.mode("overwrite").parquet(f"{target}/open/batch_id={batch_id}")


def start_abandoned_carts(spark: SparkSession, landing_dir: str, target: str, checkpoint: str,
                          available_now: bool = False,
                          max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Add each abandoned cart to ``target`` once, as soon as it is decided.

    Events without a user, or that took over an hour to arrive, are dropped.
    """
    events = read_stream(spark, landing_dir, "activity", max_files_per_trigger)
    writer = (events.writeStream.queryName("abandoned_carts").option("checkpointLocation", checkpoint)
              .outputMode("append")
              .foreachBatch(lambda batch, batch_id: _decide(batch, batch_id, target.rstrip("/"))))
    return with_trigger(writer, available_now).start()


def abandoned_carts_table(spark: SparkSession, target: str) -> DataFrame:
    """All carts found abandoned so far."""
    return read_change_log(spark, f"{target.rstrip('/')}/carts", ABANDONED)
