"""Sessions: a user's events split wherever more than 30 minutes pass
without an event (a gap of exactly 30 minutes continues the session).

One account may send a large share of all events, and its events may form
one session lasting the whole time span, so the events are never gathered
per user. Instead:

1. Events are counted per user and time slice as long as the gap. Two events
   of one slice always belong to one session, so only the slice's first and
   last event time and its number of events survive.
2. A window over those slices (at most two rows per hour of the time span per
   user) starts a session wherever a slice begins more than the gap after the
   end of the one before.
3. Only these starts stay. Running totals at a start and at the next one give
   the session's end and events, in the same order and without grouping again.

The result equals a plain per-user ordered scan, but no task ever holds a
user's single events.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from growthlens.functions.columns import label_or, ratio
from growthlens.plans.facts import UNKNOWN
from growthlens.plans.tables import ShopTables

SESSION_GAP_SECONDS = 30 * 60


def epoch_micros(ts: str) -> F.Column:
    """Microseconds since 1970-01-01 of a wall-clock timestamp, without any
    time-zone shift (so daylight-saving changes never bend a gap)."""
    return F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', {ts})")


def _shared(rows: DataFrame, tasks: int | None, *columns: str) -> DataFrame:
    return rows.repartition(tasks, *columns) if tasks else rows


def sessionize(events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS,
               keys: Sequence[str] = ("user_id",), tasks: int | None = None) -> DataFrame:
    """Sessions of ``events`` (columns ``keys`` and event_ts, one row per event).

    ``keys`` name whose events form one stream (the user, or the user and
    the platform). ``tasks`` share the work, by default as many as the session
    has shuffle partitions; with a number that follows the size of ``events``,
    the memory of a task doesn't grow with them. Returns the keys, session_start, session_end, events and
    duration_seconds.
    """
    keys = list(keys)
    gap = F.expr(f"INTERVAL '{gap_seconds}' SECOND")
    sliced = events.select(
        *keys, "event_ts", F.floor(epoch_micros("event_ts") / F.lit(gap_seconds * 1_000_000)).alias("slice"))
    slices = _shared(sliced, tasks, *keys, "slice").groupBy(*keys, "slice").agg(
        F.min("event_ts").alias("first_ts"), F.max("event_ts").alias("last_ts"), F.count(F.lit(1)).alias("events"))
    by_time = Window.partitionBy(*keys).orderBy("slice")
    before = by_time.rowsBetween(Window.unboundedPreceding, -1)
    whole = by_time.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    starts = _shared(slices, tasks, *keys).select(
        *keys, "slice", "first_ts",
        F.lag("last_ts").over(by_time).alias("previous_ts"), F.sum("events").over(before).alias("events_before"),
        F.max("last_ts").over(whole).alias("final_ts"), F.sum("events").over(whole).alias("all_events"),
    ).where(F.col("previous_ts").isNull() | (F.col("first_ts") > F.col("previous_ts") + gap))
    # A session ends where the next one's start left off, the last one with the stream.
    up_to_end = F.coalesce(F.lead("events_before").over(by_time), "all_events")
    return starts.select(
        *keys,
        F.col("first_ts").alias("session_start"),
        F.coalesce(F.lead("previous_ts").over(by_time), "final_ts").alias("session_end"),
        (up_to_end - F.coalesce("events_before", F.lit(0))).alias("events"),
    ).withColumn("duration_seconds", F.expr("timestampdiff(SECOND, session_start, session_end)"))


def sessionize_activity(t: ShopTables) -> DataFrame:
    """Sessions of every user's clean events (30-minute inactivity gap)."""
    return sessionize(t.activity.select("user_id", "event_ts"), tasks=t.activity_tasks)


def summarize_sessions_daily(sessions: DataFrame) -> DataFrame:
    """Daily session count, users, mean duration and mean events per session."""
    return sessions.groupBy(F.to_date("session_start").alias("session_date")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_distinct("user_id").alias("users"),
        F.avg("duration_seconds").alias("avg_duration_seconds"),
        F.avg("events").alias("avg_events"),
    )


def session_summary_daily(t: ShopTables) -> DataFrame:
    """Daily session statistics by the date a session starts."""
    return summarize_sessions_daily(sessionize_activity(t))


def platform_engagement(t: ShopTables) -> DataFrame:
    """Engagement per client platform (NULL platform is ``unknown``).

    Per platform: users and user-days active on it, mean DAU over the whole
    observed range, events, and sessions. A session is cut per user and
    platform, so moving from the app to the web starts a new one.
    """
    events = t.activity.select("user_id", "event_id", "event_ts", "activity_date",
                               label_or("platform", UNKNOWN).alias("platform"))
    per_user = (
        events.groupBy("platform", "user_id", "activity_date")
        .agg(F.count(F.lit(1)).alias("events"))
        .groupBy("platform", "user_id")
        .agg(F.count(F.lit(1)).alias("active_days"), F.sum("events").alias("events"),
             F.min("activity_date").alias("first_date"),
             F.max("activity_date").alias("last_date"))
    )
    activity = per_user.groupBy("platform").agg(
        F.count(F.lit(1)).alias("active_users"), F.sum("active_days").alias("user_days"),
        F.sum("events").alias("events"), F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"))
    visits = sessionize(events, keys=("user_id", "platform"), tasks=t.activity_tasks).groupBy("platform").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.avg("duration_seconds").alias("avg_session_seconds"),
        F.avg("events").alias("avg_events_per_session"))
    # The few platform rows together span the observed range of all activity.
    everything = Window.partitionBy()
    observed = F.datediff(F.max("last_date").over(everything),
                          F.min("first_date").over(everything)) + 1
    return activity.join(visits, "platform", "left").select(
        "platform",
        F.col("active_users").cast("bigint").alias("active_users"),
        F.col("user_days").cast("bigint").alias("user_days"),
        ratio("user_days", observed).alias("avg_dau"),
        F.col("events").cast("bigint").alias("events"),
        F.coalesce("sessions", F.lit(0)).cast("bigint").alias("sessions"),
        ratio("sessions", "active_users").alias("sessions_per_user"),
        "avg_session_seconds",
        "avg_events_per_session",
    )
