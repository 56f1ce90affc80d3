"""Monetisation: gross profit, ARPU, ARPPU, LTV, baskets, products and timing.

Revenue is quantity * unit price of valid lines of paid orders. A payer is a
user with at least one paid order; a paid order without lines still counts,
with revenue 0.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from growthlens.functions.columns import dense_rank_desc, label_or, month_start, ratio
from growthlens.plans.facts import MONEY, UNKNOWN, orders_by_user_day
from growthlens.plans.tables import ShopTables
from growthlens.sources.clean import clean_ad_stats, order_outcomes

LTV_CURVE_DAYS = (7, 30, 60, 90, 180, 365)


def _money_sum(c: str, alias: str | None = None) -> F.Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast(MONEY).alias(alias or c)


def gross_profit(t: ShopTables) -> DataFrame:
    """Revenue, cost of goods and gross profit over all paid orders."""
    return t.order_facts.agg(_money_sum("revenue"), _money_sum("cogs"),
                             _money_sum("gross_profit"))


def arpu(t: ShopTables) -> DataFrame:
    """Revenue of all known users / number of all users."""
    return (
        t.user_facts.agg(_money_sum("revenue"), F.count(F.lit(1)).alias("users"))
        .withColumn("arpu", ratio("revenue", "users"))
    )


def arppu(t: ShopTables) -> DataFrame:
    """Revenue of all known users / number of paying users."""
    return (
        t.user_facts.agg(_money_sum("revenue"), F.count_if(F.col("orders") >= 1).alias("payers"))
        .withColumn("arppu", ratio("revenue", "payers"))
    )


def payer_share(t: ShopTables) -> DataFrame:
    """Share of all users with at least one paid order."""
    return (
        t.user_facts.agg(F.count(F.lit(1)).alias("users"),
                         F.count_if(F.col("orders") >= 1).alias("payers"))
        .withColumn("payer_share", ratio("payers", "users"))
    )


def ltv(t: ShopTables, horizon_days: int = 30, by: Sequence[str] = ("cohort_month",),
        as_of=None) -> DataFrame:
    """LTV per group: revenue of orders on days 0 to ``horizon_days - 1``
    after registration / users of the group (payers or not).

    With ``as_of`` (a date), users whose window ends after it are left out of
    both sums, so recent cohorts are not understated.
    """
    by = list(by)
    if horizon_days == 30 and as_of is None:
        facts = t.user_facts.select(*by, "user_id", F.col("revenue_30d").alias("value"))
    else:
        offset = F.datediff("order_date", "registration_date")
        value = (
            _orders_with_registration(t)
            .where((offset >= 0) & (offset < horizon_days))
            .groupBy("user_id").agg(F.sum("revenue").alias("value"))
        )
        facts = t.user_facts.select(*by, "user_id", "registration_date").join(
            value, "user_id", "left")
        if as_of is not None:
            facts = facts.where(
                F.date_add("registration_date", horizon_days - 1) <= F.lit(as_of))
    return (
        facts.groupBy(*by)
        .agg(F.count(F.lit(1)).alias("users"), _money_sum("value", "revenue"))
        .withColumn("ltv", ratio("revenue", "users"))
    )


def average_order_value(t: ShopTables) -> DataFrame:
    """Revenue of paid orders / number of paid orders."""
    return (
        t.order_facts.agg(F.count(F.lit(1)).alias("orders"), _money_sum("revenue"))
        .withColumn("aov", ratio("revenue", "orders"))
    )


def _orders_by(t: ShopTables, bucket: F.Column, name: str) -> DataFrame:
    return (
        t.order_facts.groupBy(bucket.cast("int").alias(name))
        .agg(F.count(F.lit(1)).alias("orders"))
        .withColumn("share", ratio("orders", F.sum("orders").over(Window.partitionBy())))
        .withColumn("rank", dense_rank_desc("orders"))
    )


def orders_by_weekday(t: ShopTables) -> DataFrame:
    """Paid orders per weekday (Monday = 1) with share and rank."""
    return _orders_by(t, F.weekday("ordered_at") + 1, "weekday")


def orders_by_hour(t: ShopTables) -> DataFrame:
    """Paid orders per hour of day (0-23) with share and rank."""
    return _orders_by(t, F.hour("ordered_at"), "hour")


def paid_lines(t: ShopTables) -> DataFrame:
    """Valid lines of paid orders with the buyer, category ('unknown' for an
    unknown product or a NULL category) and unit cost."""
    paid = t.orders.where("is_paid").select("order_id", "user_id")
    products = t.products.select("product_id", "category", "title", "unit_cost")
    return (
        t.lines.join(paid, "order_id")
        .join(products, "product_id", "left")
        .withColumn("category", label_or("category", UNKNOWN))
    )


def _top(df: DataFrame, top: int | None) -> DataFrame:
    return df if top is None else df.where(F.col("rank") <= top)


def category_popularity(t: ShopTables, top: int | None = None) -> DataFrame:
    """Categories ranked by units sold in paid orders (ranks up to ``top``)."""
    return _top(
        paid_lines(t).groupBy("category")
        .agg(F.sum("quantity").cast("bigint").alias("units"),
             F.count_distinct("order_id").alias("orders"))
        .withColumn("rank", dense_rank_desc("units")), top)


def category_profitability(t: ShopTables, top: int | None = None) -> DataFrame:
    """Categories ranked by gross profit; margin = profit / revenue."""
    cost = F.col("quantity") * F.coalesce(F.col("unit_cost"), F.lit(0))
    return _top(
        paid_lines(t).groupBy("category")
        .agg(_money_sum("revenue"), F.sum(cost).alias("cogs"))
        .select("category", "revenue",
                (F.col("revenue") - F.col("cogs")).cast(MONEY).alias("gross_profit"))
        .withColumn("margin", ratio("gross_profit", "revenue"))
        .withColumn("rank", dense_rank_desc("gross_profit")), top)


def top_products_by_revenue(t: ShopTables, top: int = 20) -> DataFrame:
    """The ``top`` products by revenue in paid orders (ties by product id)."""
    paid = t.orders.where("is_paid").select("order_id")
    best = (
        t.lines.join(paid, "order_id")
        .groupBy("product_id")
        .agg(F.sum("quantity").cast("bigint").alias("units"), _money_sum("revenue"))
        .orderBy(F.desc("revenue"), F.asc("product_id"))
        .limit(top)
    )
    products = t.products.select("product_id", "category", "title")
    return (
        best.join(products, "product_id", "left")
        .withColumn("rank", F.row_number().over(
            Window.orderBy(F.desc("revenue"), F.asc("product_id"))).cast("int"))
        .select("rank", "product_id", "category", "title", "units", "revenue")
    )


def basket_size_distribution(t: ShopTables) -> DataFrame:
    """Paid orders by number of valid lines: count, share and mean revenue."""
    line_counts = t.lines.groupBy("order_id").agg(F.count(F.lit(1)).alias("basket_lines"))
    return (
        t.order_facts.join(line_counts, "order_id", "left")
        .groupBy(F.coalesce("basket_lines", F.lit(0)).cast("bigint").alias("basket_lines"))
        .agg(F.count(F.lit(1)).alias("orders"),
             F.avg(F.col("revenue").cast("double")).alias("avg_revenue"))
        .withColumn("share", ratio("orders", F.sum("orders").over(Window.partitionBy())))
        .select("basket_lines", "orders", "share", "avg_revenue")
    )


def first_purchases(t: ShopTables, within_days: int = 30) -> DataFrame:
    """Each buyer's first order date and whether a second order falls 0 to
    ``within_days - 1`` days after it."""
    w = Window.partitionBy("user_id").orderBy("order_date")
    repeats = (F.col("orders") >= 2) | (F.datediff("next_date", "order_date") < within_days)
    return (
        orders_by_user_day(t.order_facts)
        .select("user_id", "order_date", "orders", F.row_number().over(w).alias("nth_day"),
                F.lead("order_date").over(w).alias("next_date"))
        .where(F.col("nth_day") == 1)
        .select("user_id", "order_date", F.coalesce(repeats, F.lit(False)).alias("repeats"))
    )


def repeat_purchase_rate(t: ShopTables, within_days: int = 30, as_of=None) -> DataFrame:
    """Share of buyers whose second paid order falls 0 to ``within_days - 1``
    days after their first (two orders on one day count).

    With ``as_of`` (a date), buyers whose window ends after it are left out.
    """
    buyers = first_purchases(t, within_days)
    if as_of is not None:
        buyers = buyers.where(F.date_add("order_date", within_days - 1) <= F.lit(as_of))
    return (
        buyers.agg(F.count(F.lit(1)).alias("buyers"), F.count_if("repeats").alias("repeaters"))
        .withColumn("repeat_rate", ratio("repeaters", "buyers"))
    )


def _orders_with_registration(t: ShopTables) -> DataFrame:
    """Paid orders of known users, reduced to user-days, with registration."""
    return orders_by_user_day(t.order_facts).join(
        t.user_profile.select("user_id", "registration_date", "cohort_month"), "user_id")


def ltv_curve_by_cohort(t: ShopTables, days: Sequence[int] = LTV_CURVE_DAYS) -> DataFrame:
    """Cumulative revenue per user of each cohort ``day_n`` days after sign-up."""
    days = [int(d) for d in days]
    offset = F.datediff("order_date", "registration_date")
    revenue = (
        _orders_with_registration(t)
        .groupBy("cohort_month")
        .agg(*[F.sum(F.when((offset >= 0) & (offset < d), F.col("revenue"))).alias(f"r{d}")
               for d in days])
    )
    cohorts = t.user_profile.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("users"))
    stacked = cohorts.join(revenue, "cohort_month", "left").select(
        "cohort_month", "users",
        F.explode(F.array(*[F.struct(F.lit(d).alias("day_n"), F.col(f"r{d}").alias("revenue"))
                            for d in days])).alias("r"))
    return stacked.select(
        "cohort_month",
        F.col("r.day_n").cast("int").alias("day_n"),
        "users",
        F.coalesce(F.col("r.revenue"), F.lit(0)).cast(MONEY).alias("revenue"),
    ).withColumn("ltv", ratio("revenue", "users"))


def new_vs_returning_revenue(t: ShopTables) -> DataFrame:
    """Monthly revenue and buyers split between users who registered that
    month (or later) and earlier users."""
    per_user_month = (
        orders_by_user_day(t.order_facts)
        .groupBy("user_id", month_start("order_date").alias("month"))
        .agg(F.sum("revenue").alias("revenue"))
        .join(t.user_profile.select("user_id", "cohort_month"), "user_id")
        .withColumn("is_new", F.col("cohort_month") >= F.col("month"))
    )
    return per_user_month.groupBy("month").agg(
        _money_sum(F.when(F.col("is_new"), F.col("revenue")), "new_revenue"),
        _money_sum(F.when(~F.col("is_new"), F.col("revenue")), "returning_revenue"),
        F.count_if("is_new").alias("new_buyers"),
        F.count_if(~F.col("is_new")).alias("returning_buyers"),
    )


def monetization_trend(t: ShopTables, denominator: str = "registered") -> DataFrame:
    """Monthly ARPU, ARPPU and payer share.

    The user base is everyone registered by the end of the month, or with
    ``denominator='active'`` the month's active users (MAU).
    """
    if denominator not in ("registered", "active"):
        raise ValueError("denominator must be 'registered' or 'active'")
    known_orders = (
        orders_by_user_day(t.order_facts)
        .join(t.users.select("user_id"), "user_id")
        .groupBy("user_id", month_start("order_date").alias("month"))
        .agg(F.sum("revenue").alias("revenue"))
    )
    monthly_orders = known_orders.groupBy("month").agg(
        F.sum("revenue").alias("revenue"), F.count(F.lit(1)).alias("payers"))
    signups = t.user_profile.groupBy(F.col("cohort_month").alias("month")).agg(
        F.count(F.lit(1)).alias("signups"))
    last_order = monthly_orders.agg(F.max("month")).scalar()
    months = signups.agg(F.min("month").alias("lo"), F.max("month").alias("hi")).select(
        F.explode(F.sequence("lo", F.greatest("hi", F.coalesce(last_order, "hi")),
                             F.expr("interval 1 month"))).alias("month"))
    running = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    base = months.join(signups, "month", "left").join(monthly_orders, "month", "left")
    if denominator == "active":
        active = t.user_days.groupBy(month_start("activity_date").alias("month")).agg(
            F.count_distinct("user_id").alias("active"))
        users = F.coalesce(F.col("active"), F.lit(0))
        base = base.join(active, "month", "left")
    else:
        users = F.sum(F.coalesce("signups", F.lit(0))).over(running)
    return (
        base.select(
            "month",
            F.coalesce(F.col("revenue").cast(MONEY), F.lit(0).cast(MONEY)).alias("revenue"),
            users.cast("bigint").alias("users"),
            F.coalesce("payers", F.lit(0)).cast("bigint").alias("payers"),
        )
        .withColumn("arpu", ratio("revenue", "users"))
        .withColumn("arppu", ratio("revenue", "payers"))
        .withColumn("payer_share", ratio("payers", "users"))
    )


def monetization_trend_by(t: ShopTables, by: Sequence[str],
                          denominator: str = "registered") -> DataFrame:
    """Monthly ARPU, ARPPU and payer share per group of user-profile columns.

    Every group gets every month from the first registration to the last
    registration or order of the whole shop. The user base of a group is its
    users registered by the end of the month, or with
    ``denominator='active'`` its active users that month; payers ordered in
    the month.
    """
    if denominator not in ("registered", "active"):
        raise ValueError("denominator must be 'registered' or 'active'")
    by = list(by)
    if not by:
        raise ValueError("by must name at least one column; use monetization_trend")
    profile = t.user_profile.select("user_id", *by)
    monthly_orders = (
        orders_by_user_day(t.order_facts)
        .join(profile, "user_id")
        .groupBy(*by, "user_id", month_start("order_date").alias("month"))
        .agg(F.sum("revenue").alias("revenue"))
        .groupBy(*by, "month")
        .agg(F.sum("revenue").alias("revenue"), F.count(F.lit(1)).alias("payers"))
    )
    signups = t.user_profile.groupBy(*by, F.col("cohort_month").alias("month")).agg(
        F.count(F.lit(1)).alias("signups"))
    spans = (
        signups.groupBy(*by).agg(F.min("month").alias("lo"), F.max("month").alias("hi"))
        .join(monthly_orders.groupBy(*by).agg(F.max("month").alias("last_order")), by, "left")
    )
    # One row per group: the shop-wide bounds come from a window over them.
    everything = Window.partitionBy()
    hi = F.max("hi").over(everything)
    months = (
        spans.select(*by, F.min("lo").over(everything).alias("lo"),
                     F.greatest(hi, F.coalesce(F.max("last_order").over(everything), hi))
                     .alias("hi"))
        .select(*by, F.explode(F.sequence("lo", "hi", F.expr("interval 1 month")))
                .alias("month"))
    )
    base = (months.join(signups, [*by, "month"], "left")
            .join(monthly_orders, [*by, "month"], "left"))
    if denominator == "active":
        active = (
            t.user_days.join(profile, "user_id")
            .groupBy(*by, month_start("activity_date").alias("month"))
            .agg(F.count_distinct("user_id").alias("active"))
        )
        base = base.join(active, [*by, "month"], "left")
        users = F.coalesce(F.col("active"), F.lit(0))
    else:
        running = (Window.partitionBy(*by).orderBy("month")
                   .rowsBetween(Window.unboundedPreceding, Window.currentRow))
        users = F.sum(F.coalesce("signups", F.lit(0))).over(running)
    return (
        base.select(
            *by,
            "month",
            F.coalesce(F.col("revenue").cast(MONEY), F.lit(0).cast(MONEY)).alias("revenue"),
            users.cast("bigint").alias("users"),
            F.coalesce("payers", F.lit(0)).cast("bigint").alias("payers"),
        )
        .withColumn("arpu", ratio("revenue", "users"))
        .withColumn("arppu", ratio("revenue", "payers"))
        .withColumn("payer_share", ratio("payers", "users"))
    )


def arpu_by_channel_month(t: ShopTables, denominator: str = "registered") -> DataFrame:
    """Monthly ARPU and ARPPU per acquisition channel (organic and unknown
    included), to see which channels keep monetising after sign-up."""
    return monetization_trend_by(t, ["channel"], denominator)


def coupon_effect(t: ShopTables, within_days: int = 30) -> DataFrame:
    """Paid orders with and without a coupon code.

    Per ``uses_coupon``: orders, distinct buyers, revenue, AOV and units per
    order. ``first_buyers`` are buyers whose first paid order (earliest
    time, then order id) was of that kind; ``repeaters`` are those whose
    second paid order fell 0 to ``within_days - 1`` days after the first,
    and ``repeat_rate`` is their share.
    """
    coupons = t.orders.where("is_paid").select(
        "order_id", F.col("coupon_code").isNotNull().alias("uses_coupon"))
    orders = t.order_facts.join(coupons, "order_id")
    totals = orders.groupBy("uses_coupon").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct("user_id").alias("buyers"),
        F.sum("revenue").alias("revenue"),
        F.sum("units").alias("units"),
    )
    by_day = orders.groupBy("user_id", "order_date").agg(
        F.count(F.lit(1)).alias("orders"),
        F.min_by("uses_coupon", F.struct("ordered_at", "order_id")).alias("first_coupon"),
    )
    w = Window.partitionBy("user_id").orderBy("order_date")
    repeats = (F.col("orders") >= 2) | (F.datediff("next_date", "order_date") < within_days)
    first = (
        by_day.select("user_id", "order_date", "orders", "first_coupon",
                      F.row_number().over(w).alias("nth_day"),
                      F.lead("order_date").over(w).alias("next_date"))
        .where(F.col("nth_day") == 1)
        .groupBy(F.col("first_coupon").alias("uses_coupon"))
        .agg(F.count(F.lit(1)).alias("first_buyers"),
             F.count_if(F.coalesce(repeats, F.lit(False))).alias("repeaters"))
    )
    return (
        totals.join(first, "uses_coupon", "full")
        .select(
            "uses_coupon",
            F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
            F.coalesce("buyers", F.lit(0)).cast("bigint").alias("buyers"),
            F.coalesce(F.col("revenue").cast(MONEY), F.lit(0).cast(MONEY)).alias("revenue"),
            ratio("revenue", "orders").alias("aov"),
            ratio("units", "orders").alias("units_per_order"),
            F.coalesce("first_buyers", F.lit(0)).cast("bigint").alias("first_buyers"),
            F.coalesce("repeaters", F.lit(0)).cast("bigint").alias("repeaters"),
            ratio("repeaters", "first_buyers").alias("repeat_rate"),
        )
    )


def revenue_leakage(t: ShopTables) -> DataFrame:
    """Monthly order value lost to orders never paid, or cancelled or refunded
    after payment, as a share of the value of all orders."""
    value = t.lines.groupBy("order_id").agg(F.sum("revenue").alias("value"))
    orders = order_outcomes(t.raw("purchases")).join(value, "order_id", "left").select(
        month_start("ordered_at").alias("month"), F.coalesce("value", F.lit(0)).alias("value"),
        F.when(~F.col("was_paid"), "unpaid")
        .when(F.col("status").isin("cancelled", "refunded"), F.col("status")).alias("lost"))

    def totals(name: str, chosen: F.Column) -> list[F.Column]:
        amount = F.coalesce(F.sum(F.when(chosen, F.col("value"))), F.lit(0)).cast(MONEY)
        prefix = f"{name}_" if name != "order" else ""
        return [F.count_if(chosen).alias(f"{prefix}orders"), amount.alias(f"{name}_value")]

    groups = ("unpaid", "cancelled", "refunded")
    return (
        orders.groupBy("month")
        .agg(*totals("order", F.lit(True)), *[c for g in groups for c in totals(g, F.col("lost") == g)])
        .withColumn("lost_share", ratio(sum((F.col(f"{g}_value") for g in groups[1:]), F.col("unpaid_value")),
                                        "order_value"))
    )


def month_close_restatement(t: ShopTables, close_day: int = 6) -> DataFrame:
    """How far each month's ad spend and revenue moved after its books closed,
    at the start of day ``close_day`` of the next month.

    Reports and order changes that arrived by then are cleaned on their own for
    the figures at close. Months with reports or orders but no valid amount
    count as zero.
    """
    amounts = ["spend_at_close", "spend_now", "revenue_at_close", "revenue_now"]

    def before_close(arrived: str, date: str) -> F.Column:
        close = F.date_add(F.add_months(month_start(date), 1), close_day - 1)
        return F.col(arrived) < close.cast("timestamp_ntz")

    def monthly(rows: DataFrame, date: str, **found: str) -> DataFrame:
        return rows.groupBy(month_start(date).alias("month")).agg(*[
            (F.sum(found[a]) if a in found else F.lit(0)).cast(MONEY).alias(a) for a in amounts])

    reports, changes = t.raw("ad_stats"), t.raw("purchases")
    value = t.lines.groupBy("order_id").agg(F.sum("revenue").alias("value"))
    placed = t.orders.select("order_id", F.col("ordered_at").alias("placed_at"))
    paid_at_close = (
        changes.select("order_id", "status", "updated_at").join(placed, "order_id")
        .where(before_close("updated_at", "placed_at")).groupBy("order_id", "placed_at")
        .agg(F.max_by("status", "updated_at").alias("status")).where("status = 'paid'")
    )
    parts = [
        monthly(reports, "stat_date"),
        monthly(t.orders, "ordered_at"),
        monthly(t.ad_stats, "stat_date", spend_now="spend"),
        monthly(clean_ad_stats(reports.where(before_close("reported_at", "stat_date"))), "stat_date",
                spend_at_close="spend"),
        monthly(t.order_facts, "ordered_at", revenue_now="revenue"),
        monthly(paid_at_close.join(value, "order_id"), "placed_at", revenue_at_close="value"),
    ]
    total = reduce(DataFrame.unionByName, parts).groupBy("month").agg(
        *[F.coalesce(F.sum(a), F.lit(0)).cast(MONEY).alias(a) for a in amounts])

    def change(kind: str) -> F.Column:
        return (F.col(f"{kind}_now") - F.col(f"{kind}_at_close")).cast(MONEY).alias(f"{kind}_change")

    return total.select("month", *amounts[:2], change("spend"), *amounts[2:], change("revenue"))


def basket_items(t: ShopTables) -> DataFrame:
    """Which catalogue products each paid order holds, each product once."""
    known = t.products.select("product_id")
    paid = t.orders.where("is_paid").select("order_id")
    return (t.lines.select("order_id", "product_id").distinct()
            .join(known, "product_id", "left_semi").join(paid, "order_id", "left_semi"))


def product_companions(t: ShopTables, most: int = 5) -> DataFrame:
    """The products most often bought with each product, with confidence and lift.

    Each pair of a basket is counted once, smaller id first, and mirrored only
    after counting. A basket holds a product once, however many lines it has.
    """
    items = basket_items(t)
    holding = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("baskets"))
    baskets = items.agg(F.count_distinct("order_id").alias("n"))
    other = items.select("order_id", F.col("product_id").alias("companion_id"))
    pairs = (items.join(other, "order_id").where("product_id < companion_id")
             .groupBy("product_id", "companion_id").agg(F.count(F.lit(1)).alias("orders_together")))
    both = pairs.unionByName(pairs.select(F.col("companion_id").alias("product_id"),
                                          F.col("product_id").alias("companion_id"), "orders_together"))
    order = Window.partitionBy("product_id").orderBy(F.desc("orders_together"), "companion_id")
    companion = holding.select(F.col("product_id").alias("companion_id"), F.col("baskets").alias("companion_baskets"))
    return (
        both.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
        .join(holding, "product_id").join(companion, "companion_id")
        .withColumn("confidence", ratio("orders_together", "baskets"))
        .select("product_id", "rank", "companion_id", "orders_together", "confidence",
                (F.col("confidence") / (F.col("companion_baskets") / baskets.scalar())).alias("lift"))
    )
