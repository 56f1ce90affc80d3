"""Learned summaries: retention decay fit, early LTV forecast, behaviour
clusters and seasonal decomposition of engagement.

The heavy part of each (building the curve, the training moments or the
per-user points) runs as Spark aggregations. Only fixed-size summaries (a
30-point curve, a 3x3 moment matrix, four centroids) are solved in small
pandas or numpy steps.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from growthlens.operators.engagement import retention_curve, stickiness
from growthlens.plans.facts import orders_by_user_day
from growthlens.plans.tables import ShopTables
from growthlens.session import ensure_checkpoint_dir

try:
    from pyspark import cloudpickle

    # Ship the small pandas steps to Python workers by value, so executors
    # need no installed copy of this package.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
except (ImportError, AttributeError):
    pass

# -- retention decay ---------------------------------------------------------

FIT_SCHEMA = "a double, b double, rmse double, r_90 double"


def fit_power_law(days: np.ndarray, rates: np.ndarray) -> tuple[float, float, float]:
    """Least-squares fit of rates ~ a * days^(-b) with a > 0.

    For a fixed b the best a is linear, a(b) = <r, d^-b> / <d^-b, d^-b>, so
    the fit is a one-dimensional search over b: a coarse grid brackets the
    minimum and golden-section search refines it.
    """
    logd = np.log(days.astype(float))
    r = rates.astype(float)

    def profile(b: float) -> tuple[float, float]:
        x = np.exp(-b * logd)
        a = max(float(x @ r) / float(x @ x), 0.0)
        return a, float(np.sum((r - a * x) ** 2))

    grid = np.linspace(-5.0, 10.0, 3001)
    sse = np.array([profile(b)[1] for b in grid])
    i = int(np.argmin(sse))
    lo, hi = grid[max(i - 1, 0)], grid[min(i + 1, len(grid) - 1)]
    golden = (np.sqrt(5) - 1) / 2
    for _ in range(200):
        m1, m2 = hi - golden * (hi - lo), lo + golden * (hi - lo)
        if profile(m1)[1] <= profile(m2)[1]:
            hi = m2
        else:
            lo = m1
    b = (lo + hi) / 2
    a, err = profile(b)
    return a, b, float(np.sqrt(err / len(r)))


def _fit_curve(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.dropna(subset=["retention"]).sort_values("day_n")
    a, b, rmse = fit_power_law(pdf["day_n"].to_numpy(), pdf["retention"].to_numpy())
    return pd.DataFrame([{"a": a, "b": b, "rmse": rmse, "r_90": a * 90.0 ** (-b)}])


def retention_curve_fit(t: ShopTables) -> DataFrame:
    """Power-law fit r(d) = a * d^-b of day 1-30 retention, with the RMSE and
    the extrapolated day-90 retention."""
    curve = retention_curve(t).where(F.col("day_n").between(1, 30))
    # The curve has 30 rows whatever the data size; one group holds them.
    return (
        curve.select(F.lit(0).alias("g"), "day_n", "retention")
        .groupBy("g").applyInPandas(_fit_curve, FIT_SCHEMA)
    )


# -- early LTV forecast ------------------------------------------------------

FEATURES = ("revenue_30d", "active_30d")
FORECAST_SCHEMA = "term string, coefficient double, n bigint, r2 double"


def ltv_training_set(t: ShopTables, early_days: int = 30, label_days: int = 180,
                     min_age_days: int = 180) -> DataFrame:
    """Users registered at least ``min_age_days`` before the last order day,
    with early revenue and active days and the later revenue as label."""
    as_of = t.order_facts.agg(F.max("order_date")).scalar()
    profile = t.user_profile.select("user_id", "registration_date")
    offset = F.datediff("order_date", "registration_date")
    later = (
        orders_by_user_day(t.order_facts).join(profile, "user_id")
        .where((offset >= early_days) & (offset < label_days))
        .groupBy("user_id").agg(F.sum("revenue").alias("label"))
    )
    day_offset = F.datediff("activity_date", "registration_date")
    early_active = (
        t.user_days.join(profile, "user_id")
        .where((day_offset >= 0) & (day_offset < early_days))
        .groupBy("user_id").agg(F.count(F.lit(1)).alias("active_30d"))
    )
    return (
        t.user_facts.where(F.col("registration_date") <= F.date_sub(as_of, min_age_days))
        .select("user_id", F.col("revenue_30d").cast("double").alias("revenue_30d"))
        .join(early_active, "user_id", "left")
        .join(later, "user_id", "left")
        .select("user_id", "revenue_30d",
                F.coalesce("active_30d", F.lit(0)).cast("double").alias("active_30d"),
                F.coalesce("label", F.lit(0)).cast("double").alias("label"))
    )


def _moments(df: DataFrame) -> DataFrame:
    """n and all sums of products of (1, x1, x2, y) in one aggregation."""
    cols = ["one", *FEATURES, "label"]
    with_one = df.withColumn("one", F.lit(1.0))
    aggs = [F.count(F.lit(1)).alias("n")]
    for i, a in enumerate(cols):
        for b in cols[i:]:
            aggs.append(F.sum(F.col(a) * F.col(b)).alias(f"{a}__{b}"))
    return with_one.agg(*aggs)


def solve_least_squares(row: pd.Series) -> pd.DataFrame:
    """Solve the normal equations from the moments of one aggregation row."""
    cols = ["one", *FEATURES, "label"]
    k = len(cols)
    m = np.zeros((k, k))
    for i, a in enumerate(cols):
        for j in range(i, k):
            v = row[f"{a}__{cols[j]}"]
            m[i, j] = m[j, i] = 0.0 if pd.isna(v) else float(v)
    n = int(row["n"])
    xtx, xty, yty = m[:-1, :-1], m[:-1, -1], m[-1, -1]
    beta = np.linalg.lstsq(xtx, xty, rcond=None)[0]
    sse = yty - 2 * beta @ xty + beta @ xtx @ beta
    mean_y = xty[0] / n if n else 0.0
    sst = yty - n * mean_y ** 2
    r2 = float(1 - sse / sst) if sst > 0 else None
    terms = ["intercept", *FEATURES]
    return pd.DataFrame({"term": terms, "coefficient": beta, "n": n, "r2": r2})


def _solve(pdf: pd.DataFrame) -> pd.DataFrame:
    return solve_least_squares(pdf.iloc[0])


def ltv_forecast(t: ShopTables) -> DataFrame:
    """Ordinary least squares of revenue on days 30-179 on 30-day revenue and
    30-day active days, with intercept: coefficients, n and R^2."""
    moments = _moments(ltv_training_set(t))
    return moments.withColumn("g", F.lit(0)).groupBy("g").applyInPandas(_solve, FORECAST_SCHEMA)


# -- behaviour clusters ------------------------------------------------------

POINT_COLUMNS = ("p_active", "p_orders", "p_revenue")


def behaviour_points(t: ShopTables) -> DataFrame:
    """Each user's point (ln(1+active_days), ln(1+orders), ln(1+revenue))."""
    return t.user_facts.select(
        "user_id",
        F.log1p(F.col("active_days").cast("double")).alias("p_active"),
        F.log1p(F.col("orders").cast("double")).alias("p_orders"),
        F.log1p(F.col("revenue").cast("double")).alias("p_revenue"),
    )


def _nearest(centroids: list[tuple[float, float, float]]) -> F.Column:
    """Index of the nearest centroid; ties go to the lowest index."""
    dists = [
        sum((F.col(c) - F.lit(float(v))) ** 2 for c, v in zip(POINT_COLUMNS, cen))
        for cen in centroids
    ]
    best = F.lit(0)
    best_d = dists[0]
    for i, d in enumerate(dists[1:], start=1):
        best = F.when(d < best_d, F.lit(i)).otherwise(best)
        best_d = F.least(best_d, d)
    return best


def _seed_centroids(points: DataFrame, k: int, seed: int) -> list[tuple[float, float, float]]:
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    features = VectorAssembler(inputCols=list(POINT_COLUMNS), outputCol="features").transform(
        points)
    model = KMeans(k=k, seed=seed, maxIter=50, tol=1e-9, initMode="k-means||").fit(features)
    return [tuple(float(x) for x in c) for c in model.clusterCenters()]


def behavior_clusters(t: ShopTables, k: int = 4, seed: int = 7,
                      max_iterations: int = 500) -> DataFrame:
    """Users grouped into ``k`` behaviour clusters by k-means.

    Spark ML's k-means (k-means|| seeding) gives the start; exact Lloyd steps
    then repeat until no user changes cluster, so every centroid is the mean
    of its members and every user sits at a nearest centroid. Each step is one
    pass over the users; only the k centroids travel to the driver. Raises
    RuntimeError if users still move after ``max_iterations`` steps.
    """
    ensure_checkpoint_dir(t.spark)
    points = behaviour_points(t).checkpoint(eager=True)
    centroids, before = _seed_centroids(points, k, seed), None
    for _ in range(max_iterations):
        moved = F.lit(True) if before is None else _nearest(before) != _nearest(centroids)
        rows = (
            points.withColumn("cluster", _nearest(centroids)).withColumn("moved", moved)
            .groupBy("cluster")
            .agg(F.count_if("moved").alias("moved"), *[F.avg(c).alias(c) for c in POINT_COLUMNS])
            .collect()
        )
        if not any(r["moved"] for r in rows):
            break
        before, centroids = centroids, list(centroids)
        for r in rows:
            centroids[r["cluster"]] = tuple(float(r[c]) for c in POINT_COLUMNS)
    else:
        raise RuntimeError(f"users still change cluster after {max_iterations} steps")
    labels = [F.lit(float(c[i])) for c in centroids for i in range(3)]
    centroid_table = F.array(*[F.array(*labels[3 * j:3 * j + 3]) for j in range(k)])
    return (
        points.withColumn("cluster", _nearest(centroids).cast("int"))
        .withColumn("c", centroid_table[F.col("cluster")])
        .select("user_id", "cluster",
                F.col("c")[0].alias("c_active"), F.col("c")[1].alias("c_orders"),
                F.col("c")[2].alias("c_revenue"))
    )


# -- seasonal decomposition --------------------------------------------------

DECOMPOSITION_SCHEMA = "month date, value double, trend double, seasonal double, remainder double"


def decompose(value: np.ndarray, month_of_year: np.ndarray, period: int = 12,
              harmonics: int = 2) -> tuple[np.ndarray, np.ndarray]:
    """Trend and seasonal part of a gap-free monthly series.

    trend is the centred moving average over one period (NaN where it does not
    fit). The seasonal part is a sum of yearly waves, fitted to the detrended
    values by least squares: with two waves five parameters, so that two years
    of data leave a remainder. There are fewer waves while the series has less
    than two detrended values per parameter.
    """
    weights = np.r_[0.5, np.ones(period - 1), 0.5] / period
    trend = np.full(len(value), np.nan)
    if len(value) > period:
        trend[period // 2:len(value) - period // 2] = np.convolve(value, weights, "valid")
    known = ~np.isnan(trend)
    waves = min(harmonics, (int(known.sum()) // 2 - 1) // 2)
    if waves < 1:
        return trend, np.where(known, 0.0, np.nan)
    angle = 2 * np.pi * np.outer(month_of_year, np.arange(1, waves + 1)) / period
    design = np.hstack([np.ones((len(value), 1)), np.cos(angle), np.sin(angle)])
    fitted = np.linalg.lstsq(design[known], (value - trend)[known], rcond=None)[0]
    return trend, design[:, 1:] @ fitted[1:]


def seasonal_decomposition(t: ShopTables, metric: str = "avg_dau", period: int = 12) -> DataFrame:
    """Additive decomposition of a monthly engagement metric by :func:`decompose`.

    The series has one row per observed month, few enough for one task;
    remainder is value - trend - seasonal, NULL where there is no trend.
    """

    def split(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("month")
        months = pd.to_datetime(rows["month"]).dt.month.to_numpy()
        trend, seasonal = decompose(rows["value"].to_numpy(float), months, period)
        parts = rows[["month", "value"]].assign(trend=trend, seasonal=seasonal)
        return parts.assign(remainder=parts["value"] - trend - seasonal)

    series = stickiness(t).select("month", F.col(metric).alias("value"), F.lit(0).alias("g"))
    out = series.groupBy("g").applyInPandas(split, DECOMPOSITION_SCHEMA)
    return out.select("month", "value", *[F.nanvl(c, F.lit(None)).alias(c)
                                          for c in ("trend", "seasonal", "remainder")])
