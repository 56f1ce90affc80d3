"""Abandoned carts against a search over all events, with restarts in between."""

from __future__ import annotations

import datetime as dt
import random

from growthlens.sources.raw import RAW_SCHEMAS
from growthlens.streaming import carts

START, HOUR = dt.datetime(2024, 3, 1), dt.timedelta(hours=1)
KINDS = ["add_to_cart"] * 3 + ["purchase", "checkout_start", "search"]


def searched(events):
    used = {(user, at, kind) for _, user, at, received, kind, *_ in events
            if user is not None and received - at <= HOUR}
    latest = max(at for _, at, _ in used)
    found = set()
    for user, cart_at, kind in used:
        after = [(k, at) for u, at, k in used if u == user and cart_at <= at <= cart_at + 24 * HOUR]
        if (kind == "add_to_cart" and cart_at + 25 * HOUR <= latest and not any(k == "purchase" for k, _ in after)
                and not any(k == "add_to_cart" and at > cart_at for k, at in after)):
            found.add((user, cart_at, any(k == "checkout_start" for k, _ in after)))
    return found


def test_each_abandoned_cart_is_emitted_once(spark, tmp_path):
    """The events are made up; some fall exactly a day or an hour apart."""
    draw = random.Random(9)
    events = []
    for i in range(900):
        at = START + draw.randrange(0, 400) * HOUR + draw.choice([0, 0, 1, 59]) * dt.timedelta(minutes=1)
        delay = draw.choice([dt.timedelta(seconds=3), dt.timedelta(minutes=40), HOUR, 3 * HOUR])
        events.append((i, draw.choice([None, *range(25)]), at, at + delay, draw.choice(KINDS), None, None))
    events += draw.sample(events, 30)
    events.sort(key=lambda e: e[3])
    landing, target, checkpoint = (str(tmp_path / name) for name in ("landing", "out", "checkpoint"))
    sizes = []
    for part in range(0, len(events), 310):
        spark.createDataFrame(events[part:part + 310], RAW_SCHEMAS["activity"]).coalesce(1).write.mode("append").parquet(landing)
        carts.start_abandoned_carts(spark, landing, target, checkpoint, available_now=True).awaitTermination()
        sizes.append(carts.abandoned_carts_table(spark, target).count())
    found = [tuple(r) for r in carts.abandoned_carts_table(spark, target).collect()]
    assert len(found) == len(set(found)) and set(found) == searched(events)
    assert 0 < sizes[0] < sizes[1] < len(found) and {r[2] for r in found} == {True, False}
    # A batch that runs again replaces what it wrote.
    last = spark.createDataFrame(events[-(len(events) % 310):], RAW_SCHEMAS["activity"])
    carts._decide(last, len(sizes) - 1, target)
    assert sorted(tuple(r) for r in carts.abandoned_carts_table(spark, target).collect()) == sorted(found)
    # Only the last day's events are kept for the next batch.
    kept = spark.read.parquet(f"{target}/open/batch_id={len(sizes) - 1}").where("event_type != 'latest'")
    assert kept.count() < 150
