"""Streaming jobs over the client event stream (read in arrival order).

* user days: every batch's distinct events are added to the user-day table;
  no event is dropped for lateness.
* daily active users: an event counts only if it arrives before 00:00 of the
  third day after its date; later events are dropped.
* sessions: events that arrive within an hour of happening are cut into
  sessions with a 30-minute inactivity gap; a session is emitted once the
  watermark shows it is closed.

Repeated deliveries of an event are identical. The tables count an event or a
(user, day) pair once when they are read, so neither depends on the order in
which files arrive. Sessions must close, so they drop what arrives behind the
watermark; :func:`late_rows_dropped` tells how much that was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    DateType,
    LongType,
    StructField,
    StructType,
    TimestampNTZType,
)

from growthlens.session import path_exists
from growthlens.streaming.common import (
    instant,
    read_change_log,
    read_stream,
    start_change_log,
    with_trigger,
)

# Events must arrive before 00:00 of this many days after their date.
DAU_LATENESS_DAYS = 3
# Margin for client clocks that run slightly ahead of the server.
CLOCK_SKEW = "1 hour"
SESSION_GAP = "30 minutes"
SESSION_MAX_DELAY_SECONDS = 3600


def _known(events: DataFrame) -> DataFrame:
    return events.where(F.col("user_id").isNotNull())


# -- user days ---------------------------------------------------------------

USER_DAY_EVENTS = StructType([
    StructField("event_id", LongType()),
    StructField("user_id", LongType()),
    StructField("activity_date", DateType()),
])


def user_day_events(events: DataFrame) -> DataFrame:
    """Known events with their day."""
    return _known(events).select("event_id", "user_id", F.to_date("event_ts").alias("activity_date"))


def start_user_days(spark: SparkSession, landing_dir: str, target: str, checkpoint: str,
                    available_now: bool = False,
                    max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Add each batch's distinct events to the log behind the user-day table.

    However late or out of order a file arrives, its events count.
    """
    events = read_stream(spark, landing_dir, "activity", max_files_per_trigger)
    return start_change_log(user_day_events(events), DataFrame.distinct, DataFrame.distinct, target, checkpoint,
                            "user_days", available_now)


def user_days_table(spark: SparkSession, target: str) -> DataFrame:
    """The current user-day table; redelivered events count once."""
    return (
        read_change_log(spark, target, USER_DAY_EVENTS).dropDuplicates(["event_id"])
        .groupBy("user_id", "activity_date").agg(F.count(F.lit(1)).alias("events"))
    )


# -- daily active users --------------------------------------------------------

ACTIVE_DAYS = StructType([
    StructField("user_id", LongType()),
    StructField("activity_date", DateType()),
])


def in_time_for_dau(lateness_days: int = DAU_LATENESS_DAYS) -> F.Column:
    """The event arrived before 00:00 of the ``lateness_days``-th day after its date."""
    deadline = F.date_add(F.to_date("event_ts"), lateness_days).cast("timestamp_ntz")
    return F.col("received_at") < deadline


def start_activity_dau(spark: SparkSession, landing_dir: str, target: str, checkpoint: str,
                       available_now: bool = False,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Add each batch's distinct (user, day) pairs to the log behind the counts.

    Only an event's own arrival time decides whether it is too late; the order
    in which files are read does not matter.
    """
    events = read_stream(spark, landing_dir, "activity", max_files_per_trigger)
    in_time = _known(events).where(in_time_for_dau()).select(
        "user_id", F.to_date("event_ts").alias("activity_date"))
    return start_change_log(in_time, DataFrame.distinct, DataFrame.distinct, target, checkpoint,
                            "activity_dau", available_now)


def activity_dau_table(spark: SparkSession, target: str) -> DataFrame:
    """Current daily active users per date with at least one counted event."""
    return (
        read_change_log(spark, target, ACTIVE_DAYS).distinct()
        .groupBy("activity_date").agg(F.count(F.lit(1)).alias("dau"))
    )


# -- sessions ------------------------------------------------------------------

SESSION_COLUMNS = ["user_id", "session_start", "session_end", "events", "duration_seconds"]
SESSION_SINK = StructType([
    StructField("user_id", LongType()),
    StructField("session_start", TimestampNTZType()),
    StructField("session_end", TimestampNTZType()),
    StructField("events", LongType()),
])


def used_for_sessions(max_delay_seconds: int = SESSION_MAX_DELAY_SECONDS) -> F.Column:
    """The event is known and arrived at most ``max_delay_seconds`` after it happened."""
    delay = F.expr("timestampdiff(MICROSECOND, event_ts, received_at)")
    return F.col("user_id").isNotNull() & (delay <= max_delay_seconds * 1_000_000)


def session_stream(events: DataFrame, gap: str = SESSION_GAP, margin: str = CLOCK_SKEW) -> DataFrame:
    """Closed sessions of the used events.

    The watermark trails the latest event time by the lateness limit plus
    ``margin``. A session closes once the watermark passes its last event plus
    the gap. Files that land out of order by more than ``margin`` lose events.
    """
    return (
        events.where(used_for_sessions())
        .withColumn("t", instant("event_ts"))
        .withWatermark("t", f"{SESSION_MAX_DELAY_SECONDS} seconds {margin}")
        .dropDuplicatesWithinWatermark(["event_id"])
        .groupBy("user_id", F.session_window("t", gap))
        .agg(F.min("event_ts").alias("session_start"), F.max("event_ts").alias("session_end"),
             F.count(F.lit(1)).alias("events"))
        .select("user_id", "session_start", "session_end", "events")
    )


def start_sessions(spark: SparkSession, landing_dir: str, target: str, checkpoint: str,
                   available_now: bool = False,
                   max_files_per_trigger: int | None = None,
                   margin: str = CLOCK_SKEW) -> StreamingQuery:
    """Emit every session to ``target`` once it is closed.

    Sessions are merged inside each input partition before the shuffle by
    user, so an account that sends a large share of a batch's events ships
    a few partial sessions per task instead of all its events. This sets the
    session option for that merge when the query starts.
    """
    spark.conf.set("spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition", "true")
    events = read_stream(spark, landing_dir, "activity", max_files_per_trigger)
    writer = (
        session_stream(events, margin=margin).writeStream.queryName("sessions")
        .option("checkpointLocation", checkpoint)
        .option("path", target)
        .format("parquet")
        .outputMode("append")
    )
    return with_trigger(writer, available_now).start()


def late_rows_dropped(query: StreamingQuery) -> int:
    """Rows that recent batches of ``query`` dropped behind the watermark."""
    return sum(state.numRowsDroppedByWatermark for progress in query.recentProgress
               for state in progress.stateOperators)


def _with_duration(df: DataFrame) -> DataFrame:
    seconds = F.expr("timestampdiff(MICROSECOND, session_start, session_end)") / 1_000_000
    return df.select("user_id", "session_start", "session_end",
                     F.col("events").cast("bigint"),
                     F.floor(seconds).cast("bigint").alias("duration_seconds"))


def open_sessions(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Sessions still open in the job's state (not yet emitted)."""
    meta = spark.read.format("state-metadata").load(checkpoint)
    ops = [r["operatorId"] for r in
           meta.where(F.col("operatorName").contains("sessionWindow")).collect()]
    if not ops:
        return spark.createDataFrame([], SESSION_SINK)
    state = spark.read.format("statestore").option("operatorId", ops[0]).load(checkpoint)
    # The state row holds the grouping columns, the session window and the
    # aggregation buffers in the order of session_stream's aggregates.
    names = state.schema["value"].dataType.names
    return state.select(
        F.col("value.user_id").alias("user_id"),
        F.col(f"value.`{names[2]}`").alias("session_start"),
        F.col(f"value.`{names[3]}`").alias("session_end"),
        F.col(f"value.`{names[4]}`").alias("events"),
    )


def sessions_table(spark: SparkSession, target: str, checkpoint: str | None = None) -> DataFrame:
    """Closed sessions; with ``checkpoint``, also the sessions still open."""
    closed = (spark.read.schema(SESSION_SINK).parquet(target) if path_exists(spark, target)
              else spark.createDataFrame([], SESSION_SINK))
    if checkpoint:
        closed = closed.unionByName(open_sessions(spark, checkpoint))
    return _with_duration(closed)
