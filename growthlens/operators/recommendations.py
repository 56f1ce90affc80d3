"""Products to recommend to each user."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from growthlens.operators.monetization import basket_items, product_companions
from growthlens.plans.tables import ShopTables


def recommend_products(t: ShopTables, most: int = 5) -> DataFrame:
    """The ``most`` best products for every user among those they haven't bought.

    A product scores the summed confidence with which it accompanies what the user
    bought; best sellers fill up the rest. Only products with a score and the few best
    sellers that a user can still need are looked at, never users times catalogue.
    """
    items = basket_items(t)
    popularity = Window.orderBy(F.desc_nulls_last("baskets"), "product_id")  # one row per catalogue product
    sellers = (
        t.products.select("product_id")
        .join(items.groupBy("product_id").agg(F.count(F.lit(1)).alias("baskets")), "product_id", "left")
        .select("product_id", F.row_number().over(popularity).alias("place"))
    )
    users = t.users.select("user_id")
    owners = t.orders.select("order_id", "user_id").join(users, "user_id", "left_semi")
    bought = items.join(owners, "order_id").select("user_id", "product_id").distinct()
    companions = product_companions(t).select("product_id", "companion_id", "confidence")
    scored = (
        bought.join(companions, "product_id").groupBy("user_id", F.col("companion_id").alias("product_id"))
        .agg(F.round(F.sum("confidence"), 12).alias("score"))
        .join(bought, ["user_id", "product_id"], "left_anti").join(sellers, "product_id")
        .select("user_id", "place", "score")
    )
    # The first places that are neither bought nor scored: among the first n + most
    # places, at least ``most`` are left when n are taken.
    taken = bought.join(sellers, "product_id").select("user_id", "place").unionByName(scored.select("user_id", "place"))
    fill = (
        users.join(taken.groupBy("user_id").agg(F.collect_list("place").alias("taken")), "user_id", "left")
        .withColumn("taken", F.coalesce("taken", F.array().cast("array<int>")))
        .select("user_id", F.explode(F.slice(F.array_except(
            F.sequence(F.lit(1), F.size("taken") + most), "taken"), 1, most)).alias("place"), F.lit(0.0).alias("score"))
    )
    best = Window.partitionBy("user_id").orderBy(F.desc("score"), "place")
    return (
        scored.unionByName(fill).join(sellers, "place").withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= most).select("user_id", "rank", "product_id", "score")
    )
