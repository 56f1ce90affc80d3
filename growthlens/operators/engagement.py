"""Engagement: DAU, MAU, stickiness, retention, growth accounting and churn.

Everything starts from ``user_days`` (one row per user and active day), so
repeated events or several events of one user on one day never change a
count, and one very active account contributes at most one row per day.
The observed range runs from the first to the last active day; days and
months without activity inside it are reported with zero counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from growthlens.functions.columns import month_start, ratio
from growthlens.plans.facts import MONEY, UNKNOWN, orders_by_user_day
from growthlens.plans.tables import ShopTables

RETENTION_DAYS = (1, 7, 30)


def observed_days(days: DataFrame) -> DataFrame:
    """Calendar of every date from the first to the last ``activity_date``."""
    bounds = days.agg(F.min("activity_date").alias("lo"), F.max("activity_date").alias("hi"))
    return bounds.select(F.explode(F.sequence("lo", "hi")).alias("activity_date"))


def dau(t: ShopTables) -> DataFrame:
    """Distinct active users on each day of the observed range."""
    counts = t.active_days.groupBy("activity_date").agg(F.count(F.lit(1)).alias("dau"))
    return (
        observed_days(counts).join(counts, "activity_date", "left")
        .select("activity_date", F.coalesce("dau", F.lit(0)).cast("bigint").alias("dau"))
    )


def _days_per_month(t: ShopTables) -> DataFrame:
    """Number of days of the observed range in each of its months."""
    return (observed_days(t.active_days).groupBy(month_start("activity_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("days")))


def _user_months(t: ShopTables) -> DataFrame:
    """Active days of each user in each month."""
    return (t.active_days.groupBy("user_id", month_start("activity_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("user_days")))


def _monthly(t: ShopTables) -> DataFrame:
    """Per month of the observed range: observed days, user-days and MAU."""
    days = _days_per_month(t)
    activity = _user_months(t).groupBy("month").agg(
        F.sum("user_days").alias("user_days"), F.count(F.lit(1)).alias("mau"))
    return (
        days.join(activity, "month", "left")
        .select(
            "month",
            F.col("days").cast("bigint").alias("days"),
            F.coalesce("user_days", F.lit(0)).cast("bigint").alias("user_days"),
            F.coalesce("mau", F.lit(0)).cast("bigint").alias("mau"),
        )
    )


def mau(t: ShopTables) -> DataFrame:
    """Distinct active users in each calendar month of the observed range."""
    return _monthly(t).select("month", "mau")


def stickiness(t: ShopTables) -> DataFrame:
    """Mean DAU of the month (user-days / observed days) divided by MAU."""
    return _monthly(t).select(
        "month", "days",
        ratio("user_days", "days").alias("avg_dau"),
        "mau",
        ratio("user_days", F.col("days") * F.col("mau")).alias("stickiness"),
    )


def engagement_rollup(t: ShopTables) -> DataFrame:
    """Monthly mean DAU, MAU and stickiness per channel and sign-up device, per
    channel, per device and overall (NULL stands for all values).

    A user has one channel and device, so subtotals are sums over the few
    label pairs of a month and users are never counted again.
    """
    by = ["channel", "device"]
    groups = (
        _user_months(t).join(t.user_profile.select("user_id", *by), "user_id", "left")
        .groupBy("month", *[F.coalesce(c, F.lit(UNKNOWN)).alias(c) for c in by])
        .agg(F.sum("user_days").alias("user_days"), F.count(F.lit(1)).alias("mau"))
    )
    levels = [["month", *by], ["month", "channel"], ["month", "device"], ["month"]]
    return (
        groups.groupingSets(levels, "month", *by)
        .agg(F.sum("user_days").alias("user_days"), F.sum("mau").alias("mau"))
        .join(_days_per_month(t), "month")
        .select("month", *by, "user_days", "mau", ratio("user_days", "days").alias("avg_dau"),
                ratio("user_days", F.col("days") * F.col("mau")).alias("stickiness"))
    )


def _change(c: str) -> F.Column:
    previous = F.lag(c).over(Window.orderBy("month"))
    return F.try_subtract(ratio(c, previous), F.lit(1.0))


def engagement_trend(t: ShopTables) -> DataFrame:
    """Monthly stickiness rows with the relative change on the month before."""
    # Months form a gap-free calendar, so the previous row is the previous month.
    return stickiness(t).select(
        "month", "days", "avg_dau", "mau", "stickiness",
        _change("avg_dau").alias("avg_dau_change"),
        _change("mau").alias("mau_change"),
        _change("stickiness").alias("stickiness_change"),
    )


def engagement_seasonality(t: ShopTables, metric: str = "avg_dau") -> DataFrame:
    """Seasonal index of a monthly metric by month of year over fully observed
    months: the month-of-year mean / the mean of those means. No trend is
    removed."""
    full = stickiness(t).where(F.col("days") == F.dayofmonth(F.last_day("month")))
    return (
        full.groupBy(F.month("month").alias("month_of_year"))
        .agg(F.count(F.lit(1)).alias("months_observed"), F.avg(metric).alias("mean_value"))
        .withColumn("seasonal_index",
                    ratio("mean_value", F.avg("mean_value").over(Window.partitionBy())))
        .select(F.col("month_of_year").cast("int"), "months_observed", "mean_value",
                "seasonal_index")
    )


def _day_offsets(t: ShopTables) -> DataFrame:
    """Each user-day with its distance in days from the user's registration day."""
    registration = t.user_profile.select("user_id", "registration_date", "channel",
                                         "cohort_month", "device", "country")
    return (
        t.user_days.join(registration, "user_id")
        .withColumn("day_n", F.datediff("activity_date", "registration_date"))
    )


def _retention(t: ShopTables, days: Sequence[int], by: Sequence[str],
               as_of=None) -> DataFrame:
    """Users active exactly ``day_n`` calendar days after registration, over
    all users of each group.

    By default users too recent to reach the day stay in the base, as the
    definition says. With ``as_of`` (a date), users whose day N falls after
    it leave both numerator and denominator of that day.
    """
    days = [int(d) for d in days]
    # Counted side by side, so that every day has a row even without users.
    counted = [F.lit(True) if as_of is None else F.date_add("registration_date", d) <= F.lit(as_of)
               for d in days]
    population = (
        t.user_profile.groupBy(*by).agg(F.array(*[
            F.struct(F.lit(d).alias("day_n"), F.count_if(c).alias("new_users"))
            for d, c in zip(days, counted)]).alias("counts"))
        .select(*by, F.inline("counts"))
    )
    if as_of is not None and by:
        population = population.where("new_users > 0")
    reached = _day_offsets(t).where(F.col("day_n").isin(days))
    if as_of is not None:
        reached = reached.where(F.col("activity_date") <= F.lit(as_of))
    retained = reached.groupBy(*by, "day_n").agg(F.count(F.lit(1)).alias("retained"))
    return (
        population.join(retained, [*by, "day_n"], "left")
        .select(*by, F.col("day_n").cast("int"),
                F.col("new_users").cast("bigint").alias("new_users"),
                F.coalesce("retained", F.lit(0)).cast("bigint").alias("retained"))
        .withColumn("retention", ratio("retained", "new_users"))
    )


def retention(t: ShopTables, days: Sequence[int] = RETENTION_DAYS, by: Sequence[str] = (),
              as_of=None) -> DataFrame:
    """Day-N retention (registration day is day 0), overall or per ``by``
    columns of the user profile (channel, cohort_month, device, ...)."""
    return _retention(t, days, list(by), as_of)


def retention_by_channel(t: ShopTables, days: Sequence[int] = RETENTION_DAYS,
                         as_of=None) -> DataFrame:
    """Day-N retention per acquisition channel."""
    return _retention(t, days, ["channel"], as_of)


def retention_by_cohort(t: ShopTables, days: Sequence[int] = RETENTION_DAYS,
                        as_of=None) -> DataFrame:
    """Day-N retention per registration-month cohort."""
    return _retention(t, days, ["cohort_month"], as_of)


def retention_by_device(t: ShopTables, days: Sequence[int] = RETENTION_DAYS,
                        as_of=None) -> DataFrame:
    """Day-N retention per sign-up device (NULL device is ``unknown``), to
    compare how mobile and desktop sign-ups come back."""
    return _retention(t, days, ["device"], as_of)


def retention_curve(t: ShopTables, max_day: int = 30) -> DataFrame:
    """Retention for every day 0..max_day after sign-up."""
    return _retention(t, range(0, max_day + 1), [])


def rolling_retention(t: ShopTables, days: Sequence[int] = RETENTION_DAYS) -> DataFrame:
    """Unbounded retention: users active on day N or any later day."""
    days = [int(d) for d in days]
    last_offset = _day_offsets(t).groupBy("user_id").agg(F.max("day_n").alias("last_day_n"))
    population = t.users.agg(F.count(F.lit(1)).alias("new_users"))
    reached = last_offset.agg(*[F.count_if(F.col("last_day_n") >= d).alias(f"d{d}")
                                for d in days])
    stacked = reached.select(F.explode(F.array(*[
        F.struct(F.lit(d).alias("day_n"), F.col(f"d{d}").alias("retained")) for d in days
    ])).alias("r")).select("r.*")
    return (
        stacked.withColumn("new_users", population.scalar())
        .select(F.col("day_n").cast("int"), F.col("new_users").cast("bigint"),
                F.col("retained").cast("bigint"))
        .withColumn("retention", ratio("retained", "new_users"))
    )


def device_comparison(t: ShopTables) -> DataFrame:
    """Engagement and monetisation of users by sign-up device."""
    return (
        t.user_facts.groupBy("device")
        .agg(
            F.count(F.lit(1)).alias("users"),
            F.avg("active_days").alias("avg_active_days"),
            F.sum("orders").alias("orders"),
            F.count_if(F.col("orders") >= 1).alias("payers"),
            F.sum("revenue").alias("revenue"),
        )
        .select(
            "device", "users", "avg_active_days",
            ratio("orders", "users").alias("orders_per_user"),
            ratio("payers", "users").alias("payer_share"),
            ratio("revenue", "users").alias("arpu"),
            ratio("revenue", "orders").alias("aov"),
        )
    )


def country_comparison(t: ShopTables, days: Sequence[int] = RETENTION_DAYS,
                       as_of=None) -> DataFrame:
    """Users, payer share, ARPU and day-N retention per sign-up country
    (NULL as ``unknown``), to compare markets on value and return rate."""
    days = [int(d) for d in days]
    # Paid orders reduced to one row per buyer; every other user has none.
    buyers = orders_by_user_day(t.order_facts).groupBy("user_id").agg(
        F.sum("revenue").alias("revenue"))
    money = (
        t.user_profile.select("user_id", "country").join(buyers, "user_id", "left")
        .groupBy("country").agg(
            F.count(F.lit(1)).alias("users"),
            F.count("revenue").alias("payers"),
            F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY).alias("revenue"),
        )
    )
    kept = _retention(t, days, ["country"], as_of).groupBy("country").agg(
        *[F.max(F.when(F.col("day_n") == d, F.col("retention"))).alias(f"d{d}_retention")
          for d in days])
    return money.join(kept, "country", "left").select(
        "country",
        F.col("users").cast("bigint").alias("users"),
        F.col("payers").cast("bigint").alias("payers"),
        ratio("payers", "users").alias("payer_share"),
        "revenue",
        ratio("revenue", "users").alias("arpu"),
        *[f"d{d}_retention" for d in days],
    )


def rolling_active_users(t: ShopTables, windows: Sequence[int] = (7, 28)) -> DataFrame:
    """DAU with distinct users active in the trailing 7 and 28 days.

    Each user-day counts the user for the dates from its day up to (not
    including) the earlier of the day ``window`` days later and the user's
    next active day, so a user is counted once per date. These intervals are
    added up as +1/-1 steps per date and summed along the calendar: the work
    is linear in user-days, without copying each user-day once per date of
    the window.
    """
    nxt = F.lead("activity_date").over(Window.partitionBy("user_id").orderBy("activity_date"))
    spans = t.active_days.select("user_id", "activity_date", nxt.alias("next_day"))
    steps = []
    for w in windows:
        end = F.least(F.date_add("activity_date", w),
                      F.coalesce("next_day", F.date_add("activity_date", w)))
        steps.append(F.struct(F.col("activity_date").alias("d"), F.lit(w).alias("w"),
                              F.lit(1).alias("step")))
        steps.append(F.struct(end.alias("d"), F.lit(w).alias("w"), F.lit(-1).alias("step")))
    deltas = (
        spans.select(F.explode(F.array(*steps)).alias("s"))
        .groupBy("s.d").pivot("s.w", list(windows)).agg(F.sum("s.step"))
        .withColumnRenamed("d", "activity_date")
    )
    running = Window.orderBy("activity_date").rowsBetween(Window.unboundedPreceding,
                                                          Window.currentRow)
    cols = {7: "wau", 28: "active_28d"}
    out = dau(t).join(deltas, "activity_date", "left")
    for w in windows:
        out = out.withColumn(cols.get(w, f"active_{w}d"),
                             F.sum(F.coalesce(F.col(str(w)), F.lit(0))).over(running)
                             .cast("bigint"))
    return out.select("activity_date", "dau", *[cols.get(w, f"active_{w}d") for w in windows])


def growth_accounting(t: ShopTables) -> DataFrame:
    """MAU split into new, retained and resurrected users, with churned users
    (active last month, not this month)."""
    user_months = t.active_days.select(
        "user_id", month_start("activity_date").alias("month")).distinct()
    w = Window.partitionBy("user_id").orderBy("month")
    flagged = user_months.select(
        "month",
        F.lag("month").over(w).alias("prev"),
        F.lead("month").over(w).alias("next"),
    )
    one_month_before = F.add_months("month", -1)
    states = flagged.select(
        "month",
        F.when(F.col("prev").isNull(), "new")
        .when(F.col("prev") == one_month_before, "retained")
        .otherwise("resurrected").alias("state"),
        # A user who is absent next month churns in the following month.
        F.when(F.col("next").isNull() | (F.col("next") != F.add_months("month", 1)),
               F.add_months("month", 1)).alias("churn_month"),
    )
    counts = states.groupBy("month").agg(
        F.count(F.lit(1)).alias("active"),
        F.count_if(F.col("state") == "new").alias("new"),
        F.count_if(F.col("state") == "retained").alias("retained"),
        F.count_if(F.col("state") == "resurrected").alias("resurrected"),
    )
    churn = (
        states.where(F.col("churn_month").isNotNull())
        .groupBy(F.col("churn_month").alias("month")).agg(F.count(F.lit(1)).alias("churned"))
    )
    months = mau(t).select("month")
    return (
        months.join(counts, "month", "left").join(churn, "month", "left")
        .select("month", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                           for c in ("active", "new", "retained", "resurrected", "churned")])
    )


def churned_users(t: ShopTables, inactive_days: int = 30) -> DataFrame:
    """Users registered at least ``inactive_days`` before the last observed day
    with no activity in the ``inactive_days`` days ending on it."""
    as_of = t.user_days.agg(F.max("activity_date")).scalar()
    last_active = t.user_days.groupBy("user_id").agg(
        F.max("activity_date").alias("last_active_date"))
    return (
        t.users.where(F.col("registration_date") <= F.date_sub(as_of, inactive_days))
        .join(last_active, "user_id", "left")
        .where(F.col("last_active_date").isNull()
               | (F.col("last_active_date") < F.date_sub(as_of, inactive_days - 1)))
        .select("user_id", "last_active_date",
                F.datediff(as_of, "last_active_date").cast("int").alias("days_inactive"))
    )


FUNNEL_STEPS = ("product_view", "add_to_cart", "checkout_start", "purchase")


def _step_flags(t: ShopTables, steps: Sequence[str]) -> DataFrame:
    """One pass over the events: per user-day, which steps had an event."""
    return t.known_events.groupBy("user_id", "activity_date").agg(
        *[F.max((F.col("event_type") == s).cast("int")).alias(f"s{i}")
          for i, s in enumerate(steps)])


def _funnel_rows(days: DataFrame, steps: Sequence[str]) -> DataFrame:
    """Stack per-day step counts (``active_users``, ``u<i>`` users with the
    step's event, ``f<i>`` users through the funnel up to it) into one row
    per day and step, with step and overall conversion."""
    rows = F.explode(F.array(*[
        F.struct(
            F.lit(i + 1).alias("step_no"), F.lit(s).alias("step"),
            F.col(f"u{i}").alias("users"), F.col(f"f{i}").alias("funnel_users"),
            F.col(f"f{i - 1}" if i else "active_users").alias("previous_users"),
        )
        for i, s in enumerate(steps)
    ])).alias("r")
    return (
        days.select("activity_date", "active_users", "f0", rows)
        .select(
            "activity_date",
            F.col("r.step_no").cast("int").alias("step_no"),
            "r.step",
            F.col("active_users").cast("bigint").alias("active_users"),
            F.col("r.users").cast("bigint").alias("users"),
            F.col("r.funnel_users").cast("bigint").alias("funnel_users"),
            ratio("r.funnel_users", "r.previous_users").alias("step_conversion"),
            ratio("r.funnel_users", "f0").alias("overall_conversion"),
        )
    )


def funnel_by_event_type(t: ShopTables, steps: Sequence[str] = FUNNEL_STEPS) -> DataFrame:
    """Daily closed purchase funnel over event types.

    For every observed day and step: ``users`` had an event of that type
    that day, and ``funnel_users`` had events of this and every earlier step
    that day (in any order). ``step_conversion`` divides funnel users by
    those of the step before (the first step by the day's active users);
    ``overall_conversion`` divides them by the first step's.
    """
    steps = list(steps)
    reached = [F.col(f"s{i}") for i in range(len(steps))]
    through = [reached[0]]
    for flag in reached[1:]:
        through.append(through[-1] * flag)
    daily = _step_flags(t, steps).groupBy("activity_date").agg(
        F.count(F.lit(1)).alias("active_users"),
        *[F.sum(c).alias(f"u{i}") for i, c in enumerate(reached)],
        *[F.sum(c).alias(f"f{i}") for i, c in enumerate(through)],
    )
    days = observed_days(daily).join(daily, "activity_date", "left").na.fill(0)
    return _funnel_rows(days, steps)


def ordered_funnel_by_event_type(t: ShopTables,
                                 steps: Sequence[str] = FUNNEL_STEPS) -> DataFrame:
    """Daily purchase funnel whose steps must happen in time order.

    Same rows and columns as :func:`funnel_by_event_type`, but a user passes
    step k on a day only with an event of step k at or after the time the
    user passed step k-1 that day. Passing is matched greedily: step k is
    passed at the earliest such event, which reaches every step that any
    ordering of the day's events could reach.

    Events are first reduced per user and minute to what the minute does to a
    user in the funnel: for each step passed so far, the step passed afterwards.
    A user-day is then at most 1,440 such rows, applied in order, so no task
    holds a busy user's raw events of a whole day.
    """
    steps = list(steps)
    number = F.array_position(F.array(*map(F.lit, steps)), F.col("event_type")).cast("int")
    minutes = t.known_events.withColumn("step", number).groupBy(
        "user_id", "activity_date", (F.hour("event_ts") * 60 + F.minute("event_ts")).alias("minute")
    ).agg(
        # Sorted by time, then step: one instant can pass several steps in order.
        F.sort_array(F.collect_set(F.when(F.col("step") > 0, F.struct("event_ts", "step")))).alias("events"),
        *[F.max((F.col("event_type") == s).cast("int")).alias(f"s{i}") for i, s in enumerate(steps)],
    )

    def after(passed: int) -> Column:
        return F.aggregate("events", F.lit(passed),
                           lambda at, e: F.when(e["step"] == at + 1, at + 1).otherwise(at))

    moves = F.when(F.size("events") > 0, F.struct(
        "minute", F.array(*[after(passed) for passed in range(len(steps) + 1)]).alias("to")))
    days = minutes.withColumn("moves", moves).groupBy("user_id", "activity_date").agg(
        F.sort_array(F.collect_list("moves")).alias("moves"),
        *[F.max(f"s{i}").alias(f"s{i}") for i in range(len(steps))],
    ).withColumn("passed", F.aggregate("moves", F.lit(0), lambda at, m: m["to"][at]))
    daily = days.groupBy("activity_date").agg(
        F.count(F.lit(1)).alias("active_users"),
        *[F.sum(f"s{i}").alias(f"u{i}") for i in range(len(steps))],
        *[F.count_if(F.col("passed") > i).alias(f"f{i}") for i in range(len(steps))],
    )
    return _funnel_rows(observed_days(daily).join(daily, "activity_date", "left").na.fill(0), steps)
