"""Streaming jobs over hand-built input arriving in several batches, with
restarts from the checkpoint between batches."""

from __future__ import annotations

import datetime as dt

import pytest

from growthlens.operators import sessions
from growthlens.sources.raw import RAW_SCHEMAS
from growthlens.streaming import activity, common, upserts
from tests.shop import AD_STATS, PURCHASES, shop_tables

T0 = dt.datetime(2024, 5, 1, 10, 0)


def ev(event_id, user, minutes, delay_minutes=0.1):
    when = T0 + dt.timedelta(minutes=minutes)
    return (event_id, user, when, when + dt.timedelta(minutes=delay_minutes), "screen_view",
            "web", None)


def feed(spark, tmp_path, table, batches, start, name):
    landing, target, ckpt = (str(tmp_path / f"{name}-{p}") for p in ("in", "out", "ck"))
    for rows in batches:
        spark.createDataFrame(rows, RAW_SCHEMAS[table]).write.mode("append").parquet(landing)
        start(spark, landing, target, ckpt, available_now=True).awaitTermination()
    return target, ckpt


EVENTS = [
    [ev(1, 1, 0), ev(2, 1, 10), ev(3, 2, 0), ev(3, 2, 0)],       # a redelivered event
    [ev(4, 1, 40), ev(5, 1, 70), ev(6, None, 71)],               # 30-minute gap, anonymous
    [ev(7, 2, 5, delay_minutes=90), ev(8, 1, 100), ev(9, 3, 24 * 60 * 4, 0)],
    # Event 10 happened on 1 May but arrived 4 days later.
    [ev(10, 4, 0, delay_minutes=4 * 24 * 60)],
]


def test_user_days_keep_late_events(spark, tmp_path):
    target, _ = feed(spark, tmp_path, "activity", EVENTS, activity.start_user_days, "ud")
    rows = {(r.user_id, str(r.activity_date)): r.events
            for r in activity.user_days_table(spark, target).collect()}
    assert rows == {(1, "2024-05-01"): 5, (2, "2024-05-01"): 2, (3, "2024-05-05"): 1,
                    (4, "2024-05-01"): 1}


@pytest.mark.parametrize("order", [(0, 1, 2, 3), (2, 3, 0, 1), (3, 2, 1, 0)])
def test_user_days_do_not_depend_on_the_order_of_files(spark, tmp_path, order):
    batches = [EVENTS[i] for i in order] + [EVENTS[0]]
    target, _ = feed(spark, tmp_path, "activity", batches, activity.start_user_days, "ud")
    assert sum(r.events for r in activity.user_days_table(spark, target).collect()) == 9
    target, _ = feed(spark, tmp_path, "activity", batches, activity.start_activity_dau, "dau")
    assert {r.dau for r in activity.activity_dau_table(spark, target).collect()} == {1, 2}


def test_a_missing_log_is_empty(spark, tmp_path):
    for target in (str(tmp_path / "none"), f"file://{tmp_path}/none"):
        assert activity.user_days_table(spark, target).collect() == []


def test_dau_drops_events_past_the_limit(spark, tmp_path):
    target, _ = feed(spark, tmp_path, "activity", EVENTS, activity.start_activity_dau, "dau")
    rows = {str(r.activity_date): r.dau for r in activity.activity_dau_table(spark, target).collect()}
    assert rows == {"2024-05-01": 2, "2024-05-05": 1}


def test_sessions_match_batch_sessions_of_used_events(spark, tmp_path):
    target, ckpt = feed(spark, tmp_path, "activity", EVENTS, activity.start_sessions, "s")
    got = sorted(tuple(r) for r in activity.sessions_table(spark, target, ckpt).collect())
    used = [e for batch in EVENTS for e in batch
            if e[1] is not None and e[3] - e[2] <= dt.timedelta(hours=1)]
    df = spark.createDataFrame(used, RAW_SCHEMAS["activity"]).dropDuplicates(["event_id"])
    want = sorted(tuple(r) for r in sessions.sessionize(df).collect())
    assert got == want
    # User 1's gaps are 10, 30, 30 and 30 minutes: exactly 30 continues a session.
    assert (1, T0, T0 + dt.timedelta(minutes=100), 5, 6000) in got


@pytest.fixture(scope="module")
def shop(spark):
    return shop_tables(spark)


def test_ad_report_upserts_equal_batch_cleaning(spark, tmp_path, shop):
    # Batches out of report order, with a repeat in a later batch.
    batches = [AD_STATS[4:], AD_STATS[:2], AD_STATS[2:4] + AD_STATS[:1]]
    target, _ = feed(spark, tmp_path, "ad_stats", batches, upserts.start_ad_stats_upsert, "ad")
    got = sorted(tuple(r) for r in upserts.ad_stats_table(spark, target).collect())
    assert got == sorted(tuple(r) for r in shop.ad_stats.collect())
    bad = upserts.ad_stats_quarantine(spark, target).collect()
    assert [(r.campaign_id, r.reason) for r in bad] == [(2, "clicks_exceed_impressions")]


def test_order_state_equals_merged_change_log(spark, tmp_path, shop):
    ordered = sorted(PURCHASES, key=lambda r: r[4], reverse=True)
    batches = [ordered[:5], ordered[5:9], ordered[9:] + ordered[:2]]
    target, _ = feed(spark, tmp_path, "purchases", batches, upserts.start_order_state, "o")
    got = sorted(tuple(r) for r in upserts.order_state_table(spark, target).collect())
    assert got == sorted(tuple(r) for r in shop.orders.collect())


def test_hourly_orders_follow_latest_status(spark, tmp_path):
    ordered = sorted(PURCHASES, key=lambda r: r[4])
    batches = [ordered[:5], ordered[5:12], ordered[12:]]
    target, _ = feed(spark, tmp_path, "purchases", batches, upserts.start_order_state, "h")
    rows = {r.window_start: (r.orders, r.paid_orders)
            for r in upserts.hourly_orders_table(spark, target).collect()}
    # Order 6 was paid and later cancelled: counted as an order, not as paid.
    assert rows[dt.datetime(2024, 1, 3, 10, 0)] == (1, 0)
    assert rows[dt.datetime(2024, 1, 30, 20, 0)] == (1, 1)
    assert sum(v[0] for v in rows.values()) == 6


def test_finished_batches_are_folded_into_runs(spark, tmp_path):
    """Folding by threes: a reader opens the longest runs and the batches after them."""
    target = str(tmp_path / "log")
    write = common.change_log_writer(target, type(spark.range(1)).distinct, type(spark.range(1)).distinct, fold=3)

    def opened():
        return [path.rsplit("/", 1)[1] for path in common.log_parts(spark, target)]

    def ids():
        schema = spark.range(1).schema
        return sorted(r.id for r in common.read_change_log(spark, target, schema).distinct().collect())

    for n in range(10):
        write(spark.range(n, n + 2), n)
        if n == 4:
            assert opened() == ["batches=0-3", "batch_id=3", "batch_id=4"]
        assert ids() == list(range(n + 2))
    assert opened() == ["batches=0-9", "batch_id=9"]
    # A batch that is run again after a stop changes nothing, nor does a run that was cut off.
    write(spark.range(9, 11), 9)
    assert opened() == ["batches=0-9", "batch_id=9"] and ids() == list(range(11))
    (tmp_path / "log/_runs/batches=0-9/_SUCCESS").unlink()
    assert opened() == ["batches=0-3", "batches=3-6", "batch_id=6", "batch_id=7", "batch_id=8", "batch_id=9"]
    assert ids() == list(range(11))
    write(spark.range(9, 11), 9)
    assert opened() == ["batches=0-9", "batch_id=9"] and ids() == list(range(11))


def test_merged_order_changes_keep_the_latest_and_all_times(spark):
    changes = spark.createDataFrame(PURCHASES, RAW_SCHEMAS["purchases"])
    once = upserts._order_partials(changes)
    parts = [upserts._order_partials(changes.where(f"order_id % 2 = {i} or status = 'paid'")) for i in (0, 1)]
    merged = upserts._merge_order_partials(parts[0].unionByName(parts[1]))

    def rows(partials):
        return sorted((r.order_id, r.latest, sorted(r.times)) for r in partials.collect())

    assert rows(merged) == rows(once)
