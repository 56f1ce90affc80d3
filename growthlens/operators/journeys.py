"""What users do on their way to an order: the last step before it, product
pages that are looked at but not bought from, and searches.

One account may send a large share of all events, so events are compared within
time slices per user; only one row per slice is carried on to other slices.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from growthlens.functions.columns import ratio
from growthlens.operators.sessions import epoch_micros
from growthlens.plans.tables import ShopTables
from growthlens.sources.clean import known_events

SECOND = 1_000_000
SLICE_SECONDS = 60 * 60
FOUND_WITHIN_SECONDS = 30 * 60
PRODUCT_PAGE = "/product/"
SEARCH_PAGE = "/search?q="
EVENT = ("event_ts", "event_id", "event_type", "platform", "page")


def _slice(at: str, seconds: int) -> Column:
    return F.floor(epoch_micros(at) / F.lit(seconds * SECOND))


def last_event_before(orders: DataFrame, events: DataFrame, slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """``orders`` (order_id, user_id, ordered_at) with ``event``: the user's latest
    event at or before the order, the greatest event_id among equal times, NULL if
    there is none. ``events`` has user_id and the columns of EVENT; repeats are harmless.

    An order finds its event in its own slice, or else takes the last one of the
    nearest earlier slice that has any.
    """
    both = events.select("user_id", F.col("event_ts").alias("at"), F.struct(*EVENT).alias("event"),
                         F.lit(None).cast("bigint").alias("order_id")).unionByName(
        orders.select("user_id", F.col("ordered_at").alias("at"), "order_id"), allowMissingColumns=True)
    rows = both.withColumn("slice", _slice("at", slice_seconds))
    in_time = Window.partitionBy("user_id", "slice").orderBy(
        "at", F.col("order_id").isNotNull(), "event.event_id").rowsBetween(Window.unboundedPreceding, 0)
    own = rows.withColumn("own", F.last("event", ignorenulls=True).over(in_time)).where("order_id IS NOT NULL")
    by_slice = Window.partitionBy("user_id").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    earlier = rows.groupBy("user_id", "slice").agg(F.max("event").alias("last")).select(
        "user_id", "slice", F.last("last", ignorenulls=True).over(by_slice).alias("earlier"))
    return own.join(earlier, ["user_id", "slice"]).select(
        "order_id", "user_id", F.col("at").alias("ordered_at"), F.coalesce("own", "earlier").alias("event"))


def last_event_before_order(t: ShopTables) -> DataFrame:
    """What each buyer last did before every paid order, and how long before.

    Events that report a purchase are passed over. Orders without an earlier
    event have NULL there.
    """
    events = known_events(t.raw("activity")).where("event_type != 'purchase'")
    orders = t.orders.where("is_paid").select("order_id", "user_id", "ordered_at")
    return last_event_before(orders, events).withColumn("event_ts", F.col("event.event_ts")).select(
        "order_id", "user_id", "event.event_id", "event.event_type", "event.platform", "event.page",
        F.floor((epoch_micros("ordered_at") - epoch_micros("event_ts")) / F.lit(SECOND)).alias("seconds_before"))


def product_view_conversion(t: ShopTables) -> DataFrame:
    """Per product, how many users looked at its page and how many of those
    ordered it then or later.

    Views and orders are each reduced to one row per user and product first.
    """
    pages = t.products.select("product_id", F.concat(F.lit(PRODUCT_PAGE), "product_id").alias("path"))
    views = (known_events(t.raw("activity")).where(F.col("page").startswith(PRODUCT_PAGE))
             .groupBy("user_id", F.substring_index("page", "?", 1).alias("path"))
             .agg(F.min("event_ts").alias("first_view"))
             .join(pages, "path").select("user_id", "product_id", "first_view"))
    paid = t.orders.where("is_paid").select("order_id", "user_id", "ordered_at")
    bought = (t.lines.select("order_id", "product_id").join(paid, "order_id")
              .groupBy("user_id", "product_id").agg(F.max("ordered_at").alias("last_order")))
    counts = (
        views.unionByName(bought, allowMissingColumns=True).groupBy("user_id", "product_id")
        .agg(F.min("first_view").alias("first_view"), F.max("last_order").alias("last_order"))
        .groupBy("product_id")
        .agg(F.count("first_view").alias("viewers"), F.count_if(F.col("last_order") >= F.col("first_view")).alias("buyers"))
    )
    return t.products.select("product_id").join(counts, "product_id", "left").select(
        "product_id", F.coalesce("viewers", F.lit(0)).alias("viewers"), F.coalesce("buyers", F.lit(0)).alias("buyers"),
        ratio("buyers", "viewers").alias("conversion"))


def search_term(page: str) -> Column:
    """The searched text of a search page, lower-cased, with single spaces."""
    text = F.substring_index(F.substr(F.col(page), F.lit(len(SEARCH_PAGE) + 1)), "&", 1)
    return F.trim(F.regexp_replace(F.lower(F.translate(text, "+", " ")), r"\s+", " "))


def search_terms(t: ShopTables, within_seconds: int = FOUND_WITHIN_SECONDS) -> DataFrame:
    """Per search term: searches, users, and the searches after which the same user
    opened a product within 30 minutes.

    A slice is as long as that time, so the first view of the next slice is the
    only one a search needs from outside its own.
    """
    events = known_events(t.raw("activity")).withColumn("us", epoch_micros("event_ts")).withColumn(
        "slice", _slice("event_ts", within_seconds))
    searches = (events.where((F.col("event_type") == "search") & F.col("page").startswith(SEARCH_PAGE))
                .dropDuplicates(["event_id"]).select("user_id", "slice", "us", search_term("page").alias("term"))
                .where("term != ''"))
    views = events.where("event_type = 'product_view'").select("user_id", "slice", "us", F.col("us").alias("view_us"))
    following = views.groupBy("user_id", (F.col("slice") - 1).alias("slice")).agg(F.min("us").alias("us")).withColumn(
        "view_us", F.col("us"))
    later = Window.partitionBy("user_id", "slice").orderBy(-F.col("us")).rangeBetween(Window.unboundedPreceding, -1)
    wait = F.min("view_us").over(later) - F.col("us")
    return (
        searches.unionByName(views.unionByName(following), allowMissingColumns=True)
        .withColumn("found", F.coalesce(wait <= within_seconds * SECOND, F.lit(False)))
        .where("term IS NOT NULL").groupBy("term")
        .agg(F.count(F.lit(1)).alias("searches"), F.count_distinct("user_id").alias("users"),
             F.count_if("found").alias("found"))
        .withColumn("found_share", ratio("found", "searches"))
    )
