"""Who is likely to buy next: a logistic model of recent activity, past orders
and time since sign-up.

Each Newton step sums the gradient and the second derivatives over all users in
one Spark aggregation; only the ten to fifteen sums come back.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from growthlens.plans.tables import ShopTables

WINDOW_DAYS = 30
PENALTY = 0.0005
FEATURES = ("active", "bought", "age")
MOST_STEPS = 100


def features_at(t: ShopTables, day: Column) -> DataFrame:
    """Features of every user registered by ``day``: logarithms of active days
    in the WINDOW_DAYS up to it, of orders so far and of days since sign-up."""
    users = t.user_profile.select("user_id", "registration_date").where(F.col("registration_date") <= day)
    active = (t.active_days.where(F.col("activity_date").between(F.date_sub(day, WINDOW_DAYS - 1), day))
              .groupBy("user_id").agg(F.count("*").alias("days")))
    orders = t.order_facts.where(F.col("order_date") <= day).groupBy("user_id").agg(F.count("*").alias("orders"))
    return (users.join(active, "user_id", "left").join(orders, "user_id", "left").select(
        "user_id", F.log1p(F.coalesce("days", F.lit(0))).alias("active"),
        F.log1p(F.coalesce("orders", F.lit(0))).alias("bought"),
        F.log1p(F.datediff(day, "registration_date")).alias("age")))


def probability(weights: np.ndarray) -> Column:
    score = F.lit(float(weights[0]))
    for weight, name in zip(weights[1:], FEATURES):
        score = score + F.lit(float(weight)) * F.col(name)
    return 1 / (1 + F.exp(-score))


def _loss(p: Column) -> Column:
    # Far from the data p can round to 0 or 1.
    tiny = F.lit(1e-300)
    return -F.when(F.col("bought_next") == 1, F.log(F.greatest(p, tiny))).otherwise(F.log(F.greatest(1 - p, tiny)))


def fit_logistic(rows: DataFrame, penalty: float = PENALTY) -> np.ndarray:
    """Weights (constant first) that minimise mean log loss plus ``penalty`` times
    the sum of the squared weights of the features.

    ``rows`` has FEATURES and ``bought_next`` (0 or 1), of both kinds. It is read
    once per step, or twice where a step overshoots and is halved.
    """
    terms = [F.lit(1.0), *map(F.col, FEATURES)]
    ridge = np.diag([0.0] + [2 * penalty] * len(FEATURES))

    def summed(weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        p, upper = probability(weights), [(i, j) for i in range(len(terms)) for j in range(i, len(terms))]
        found = rows.select(*FEATURES, "bought_next", p.alias("p")).agg(
            F.avg(_loss(F.col("p"))), *(F.avg((F.col("p") - F.col("bought_next")) * x) for x in terms),
            *(F.avg(F.col("p") * (1 - F.col("p")) * terms[i] * terms[j]) for i, j in upper)).first()
        curvature = np.zeros((len(terms), len(terms)))
        for (i, j), value in zip(upper, found[1 + len(terms):]):
            curvature[i, j] = curvature[j, i] = value
        return (found[0] + penalty * float(weights[1:] @ weights[1:]),
                np.array(found[1:1 + len(terms)]) + ridge @ weights, curvature + ridge)

    weights = np.zeros(len(terms))
    loss, gradient, curvature = summed(weights)
    for _ in range(MOST_STEPS):
        if np.abs(gradient).max() < 1e-11:
            return weights
        step = np.linalg.lstsq(curvature, gradient, rcond=None)[0]
        while True:
            after = summed(weights - step)
            if after[0] <= loss + 1e-15 or np.abs(step).max() < 1e-12:
                break
            step = step / 2
        weights = weights - step
        loss, gradient, curvature = after
        if np.abs(step).max() < 1e-12:
            return weights
    raise ArithmeticError("the model did not settle")


def score_purchase_propensity(t: ShopTables) -> DataFrame:
    """Probability of each user to order within 30 days of the last order date.

    Learned on the users of 30 days earlier, from who ordered since. If all or
    none of them did, everybody gets that share; without such users the
    probability is null. Without any order nobody is scored.
    """
    spark = t.spark
    last = t.order_facts.agg(F.max("order_date")).first()[0]
    if last is None:
        return spark.createDataFrame([], "user_id long, purchase_probability double")
    last = F.lit(last)
    then = F.date_sub(last, WINDOW_DAYS)
    since = t.order_facts.where(F.col("order_date") > then).select("user_id", F.lit(1).alias("ordered")).distinct()
    # Kept for the fit's passes; a lost part is read again from the tables.
    training = (features_at(t, then).join(since, "user_id", "left")
                .select(*FEATURES, F.coalesce("ordered", F.lit(0)).alias("bought_next"))).persist()
    try:
        buyers, users = training.agg(F.sum("bought_next"), F.count("*")).first()
        if not users or buyers in (0, users):
            score = F.lit(buyers / users if users else None).cast("double")
        else:
            score = probability(fit_logistic(training))
    finally:
        training.unpersist()
    return features_at(t, last).select("user_id", score.alias("purchase_probability"))
