"""How fast users come back and how long they stay, from users observed for
different lengths of time.

A user is at risk of an outcome until it happens or observation ends. Each day's
share of outcomes among those still at risk multiplies into a survival curve
(Kaplan-Meier), so users too recent to judge bias nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from growthlens.plans.tables import ShopTables

RETURN, CHURN = "return", "churn"
CHURN_DAYS = 30


def user_outcomes(t: ShopTables) -> DataFrame:
    """One row per user and outcome: channel, days observed and the day of the
    outcome since registration, null if it has not happened.

    A user returns on their first active day after registration. They churn on
    the day that completes CHURN_DAYS days without activity, counted from the
    day after registration.
    """
    days = t.active_days
    as_of = days.agg(F.max("activity_date")).scalar()
    users = (t.user_profile.select("user_id", "channel", "registration_date")
             .withColumn("observed", F.datediff(as_of, "registration_date")).where("observed >= 0"))
    later = (days.join(users.select("user_id", "registration_date"), "user_id")
             .select("user_id", F.datediff("activity_date", "registration_date").alias("day")).where("day > 0"))
    before = F.coalesce(F.lag("day").over(Window.partitionBy("user_id").orderBy("day")), F.lit(0))
    per_user = (later.withColumn("before", before).groupBy("user_id").agg(
        F.min("day").alias("returned"), F.max("day").alias("last"),
        # A gap of more than CHURN_DAYS between active days had that many idle ones.
        F.min(F.when(F.col("day") - F.col("before") > CHURN_DAYS, F.col("before") + CHURN_DAYS)).alias("gap_ends")))
    churned = F.coalesce("gap_ends", F.coalesce("last", F.lit(0)) + CHURN_DAYS)
    return (users.join(per_user, "user_id", "left")
            .select("channel", "observed", F.explode(F.create_map(
                F.lit(RETURN), F.col("returned"),
                F.lit(CHURN), F.when(churned <= F.col("observed"), churned))).alias("outcome", "day_n")))


def _at_risk(outcomes: DataFrame, keys: list[str]) -> DataFrame:
    """Per day on which any user left the risk set: outcomes of that day and
    users still at risk on it.

    Users leave on the day of their outcome or after the last day observed. The
    rows summed in a window are one per key and day, not one per user.
    """
    left = F.coalesce("day_n", "observed")
    per_day = outcomes.groupBy(*keys, left.alias("day_n")).agg(
        F.count("*").alias("leaving"), F.count("day_n").alias("events"))
    onwards = Window.partitionBy(*keys).orderBy(F.desc("day_n"))
    return per_day.withColumn("at_risk", F.sum("leaving").over(onwards))


def return_and_churn_curves(t: ShopTables) -> DataFrame:
    """Survival curve of each channel's users until they return and until they churn."""
    keys = ["channel", "outcome"]
    until = Window.partitionBy(*keys).orderBy("day_n").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    days = _at_risk(user_outcomes(t), keys).where("events > 0")
    stay = 1 - F.col("events") / F.col("at_risk")
    # A day on which everyone left ends the curve at 0, whose logarithm is undefined.
    survival = F.when(F.min(stay).over(until) > 0, F.exp(F.sum(F.log(stay)).over(until))).otherwise(0.0)
    return days.withColumn("survival", survival).select(
        "channel", "outcome", F.col("day_n").cast("int"), "events", "at_risk", "survival")


def channel_survival_test(t: ShopTables) -> DataFrame:
    """Log-rank test of each channel's users against all others, per outcome."""
    outcomes = user_outcomes(t)
    left = F.coalesce("day_n", "observed")
    per_day = outcomes.groupBy("outcome", "channel", left.alias("day_n")).agg(
        F.count("*").alias("leaving"), F.count("day_n").alias("events"))
    overall = (_at_risk(outcomes, ["outcome"]).where("events > 0")
               .select("outcome", "day_n", F.col("events").alias("d"), F.col("at_risk").alias("all")))
    # Every channel has a row for every day with outcomes, whether or not its users left then.
    grid = (per_day.groupBy("outcome", "channel").agg(F.sum("leaving").alias("users"), F.sum("events").alias("total"))
            .join(overall, "outcome"))
    onwards = Window.partitionBy("outcome", "channel").orderBy(F.desc("day_n"))
    n, d, everyone = F.col("n"), F.col("d"), F.col("all")
    days = (grid.join(per_day.select("outcome", "channel", "day_n", "leaving"), ["outcome", "channel", "day_n"], "full")
            .withColumn("n", F.sum(F.coalesce("leaving", F.lit(0))).over(onwards)).where("d is not null"))
    share = n / everyone
    variance = F.when(everyone > 1, d * share * (1 - share) * (everyone - d) / (everyone - 1)).otherwise(0.0)
    tested = days.groupBy("channel", "outcome").agg(
        F.max("users").alias("users"), F.max("total").alias("events"),
        F.sum(n * d / everyone).alias("expected"), F.sum(variance).alias("variance"))
    # Channels are kept when nobody has had an outcome yet.
    everyone_else = per_day.groupBy("channel", "outcome").agg(
        F.sum("leaving").alias("users"), F.sum("events").alias("events"))
    return everyone_else.join(tested.select("channel", "outcome", "expected", "variance"), ["channel", "outcome"], "left").select(
        "channel", "outcome", "users", "events", F.coalesce("expected", F.lit(0.0)).alias("expected"),
        F.coalesce("variance", F.lit(0.0)).alias("variance")).withColumn(
        "chi_square", F.when(F.col("variance") > 0, (F.col("events") - F.col("expected")) ** 2 / F.col("variance")))
