"""A six-user shop whose metric values can be checked by hand, with the
kinds of dirty rows the raw sources deliver (repeats, restatements, invalid
rows, dirty labels, anonymous events). All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from growthlens.plans.tables import ShopTables
from growthlens.sources.raw import RAW_SCHEMAS


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def money(text: str) -> Decimal:
    return Decimal(text)


CAMPAIGNS = [
    (1, "Search brand", " Search", "performance", day("2024-01-01"), None, money("10.00")),
    (2, "Social A", "SOCIAL\t", "Performance ", day("2024-01-01"), None, None),
    (3, "Social B", "social", "brand", day("2024-01-01"), None, None),
    (4, "Mail", "email", "retargeting", day("2024-01-01"), None, None),
]

AD_STATS = [
    # An earlier restatement of campaign 1 on 1 January, replaced below.
    (1, day("2024-01-01"), 900, 40, money("90.00"), ts("2024-01-02 08:00"), "api"),
    (1, day("2024-01-01"), 1000, 50, money("100.00"), ts("2024-01-03 08:00"), "csv_upload"),
    (1, day("2024-01-01"), 1000, 50, money("100.00"), ts("2024-01-03 08:00"), "csv_upload"),
    (1, day("2024-01-02"), 3000, 30, money("60.00"), ts("2024-01-03 09:00"), "api"),
    (2, day("2024-01-01"), 2000, 20, money("90.00"), ts("2024-01-02 09:00"), "api"),
    # Campaign 2 on 5 January: a valid report, then an invalid restatement.
    (2, day("2024-01-05"), 100, 5, money("5.00"), ts("2024-01-06 09:00"), "api"),
    (2, day("2024-01-05"), 100, 500, money("5.00"), ts("2024-01-07 09:00"), "api"),
    (3, day("2024-01-01"), 500, 0, money("30.00"), ts("2024-01-02 09:00"), "api"),
]

USERS = [
    (1, ts("2024-01-01 10:00"), 1, "mobile", "DE"),
    (1, ts("2024-01-01 10:00"), 1, "mobile", "DE"),
    (2, ts("2024-01-01 23:30"), 1, " Desktop", "DE"),
    (3, ts("2024-01-15 09:00"), 2, "MOBILE", None),
    (4, ts("2024-01-31 12:00"), None, "desktop", "FR"),
    (5, ts("2024-02-10 08:00"), 4, "mobile\t", "FR"),
    (6, ts("2024-02-28 18:00"), 99, None, None),
]

_EVENTS = [
    (1, "2024-01-01 10:00"), (1, "2024-01-01 15:00"), (1, "2024-01-02 09:00"),
    (1, "2024-01-08 09:00"), (1, "2024-01-30 20:00"), (1, "2024-01-31 09:00"),
    (2, "2024-01-01 23:30"), (2, "2024-01-02 00:10"),
    (3, "2024-01-15 09:00"), (3, "2024-01-22 09:00"), (3, "2024-02-20 13:00"),
    (4, "2024-01-31 12:00"), (4, "2024-02-01 13:00"),
    (5, "2024-02-29 08:00"),
]
ACTIVITY = [
    (100 + i, user, ts(when), ts(when) + dt.timedelta(seconds=5), "screen_view", " IOS", "/home")
    for i, (user, when) in enumerate(_EVENTS)
]
# A redelivered copy and an anonymous event.
ACTIVITY.append(ACTIVITY[0])
ACTIVITY.append((999, None, ts("2024-01-05 10:00"), ts("2024-01-05 10:00"), "screen_view",
                 "web", None))

_ORDERS = [
    (1, 1, "2024-01-30 20:00"), (2, 1, "2024-01-31 09:00"), (3, 3, "2024-01-15 09:30"),
    (4, 3, "2024-02-20 13:00"), (5, 4, "2024-02-01 13:00"),
]
PURCHASES = []
for order_id, user, when in _ORDERS:
    PURCHASES.append((order_id, user, ts(when), "created", ts(when), None))
    PURCHASES.append((order_id, user, ts(when), "paid", ts(when) + dt.timedelta(minutes=5),
                      " save10 "))
# Order 6 was paid and then cancelled; it must not count.
PURCHASES += [
    (6, 2, ts("2024-01-03 10:00"), "created", ts("2024-01-03 10:00"), None),
    (6, 2, ts("2024-01-03 10:00"), "paid", ts("2024-01-03 10:05"), None),
    (6, 2, ts("2024-01-03 10:00"), "cancelled", ts("2024-01-04 10:00"), None),
]
PURCHASES.append(PURCHASES[1])

LINES = [
    (1, 1, 1, 2, money("10.00")), (1, 2, 2, 1, money("100.00")),
    (2, 1, 2, 2, money("100.00")),
    (3, 1, 1, 3, money("10.00")),
    (4, 1, 2, 3, money("100.00")),
    (5, 1, 1, 5, money("10.00")),
    (6, 1, 2, 1, money("100.00")),
    # A repeated line and an invalid one.
    (5, 1, 1, 5, money("10.00")),
    (1, 3, 1, 0, money("10.00")),
]

PRODUCTS = [
    (1, "\tBooks", "A book", money("12.00"), money("4.00")),
    (2, "electronics", "A lamp", money("120.00"), money("60.00")),
]

RAW = {
    "campaigns": CAMPAIGNS,
    "ad_stats": AD_STATS,
    "app_users": USERS,
    "activity": ACTIVITY,
    "purchases": PURCHASES,
    "purchase_lines": LINES,
    "products": PRODUCTS,
}


def shop_tables(spark: SparkSession) -> ShopTables:
    t = ShopTables(spark)
    for name, rows in RAW.items():
        t.use(f"raw:{name}", spark.createDataFrame(rows, RAW_SCHEMAS[name]))
    return t


def write_shop(spark: SparkSession, folder: str) -> None:
    for name, rows in RAW.items():
        spark.createDataFrame(rows, RAW_SCHEMAS[name]).coalesce(1).write.parquet(
            f"{folder}/{name}.parquet")
