"""The sliced sessionizer equals a plain ordered scan per user."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from growthlens.operators.sessions import sessionize

GAP = dt.timedelta(minutes=30)
START = dt.datetime(2024, 3, 30, 22, 0)


def brute_force(events):
    out = []
    by_user = {}
    for user, event_id, ts in events:
        by_user.setdefault(user, []).append((ts, event_id))
    for user, evs in by_user.items():
        evs.sort()
        start = prev = evs[0][0]
        count = 1
        for ts, _ in evs[1:]:
            if ts - prev > GAP:
                out.append((user, start, prev, count))
                start, count = ts, 0
            prev = ts
            count += 1
        out.append((user, start, prev, count))
    return sorted(out)


# Gaps cluster around the 30-minute limit and around slice (hour) boundaries;
# the tiny and huge gaps make long chains and long pauses.
gaps = st.sampled_from([0, 1, 59, 60, 1799, 1800, 1801, 3599, 3600, 3601, 7200, 86400])
users = st.lists(st.lists(gaps, min_size=1, max_size=25), min_size=1, max_size=3)


def build(spec):
    events, event_id = [], 0
    for user, user_gaps in enumerate(spec):
        ts = START + dt.timedelta(seconds=user * 7)
        for g in user_gaps:
            ts = ts + dt.timedelta(seconds=g)
            events.append((user, event_id, ts))
            event_id += 1
    return events


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(spec=users)
def test_matches_brute_force(spark, spec):
    events = build(spec)
    df = spark.createDataFrame(events, "user_id long, event_id long, event_ts timestamp_ntz")
    got = sorted((r.user_id, r.session_start, r.session_end, r.events)
                 for r in sessionize(df).collect())
    assert got == brute_force(events)


def test_one_session_across_many_slices(spark):
    # One event a minute for two days: one session over every hour slice.
    events = [(7, i, START + dt.timedelta(minutes=i)) for i in range(48 * 60)]
    df = spark.createDataFrame(events, "user_id long, event_id long, event_ts timestamp_ntz")
    rows = sessionize(df).collect()
    assert len(rows) == 1
    assert rows[0].events == 48 * 60
    assert rows[0].duration_seconds == (48 * 60 - 1) * 60
