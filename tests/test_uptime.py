"""Daily online time from sessions, against brute force."""

import datetime as dt
import os

from fleetring.operators.sessions import uptime_daily
from fleetring.plans import feed
from tests.builders import at

SESSIONS = "devid bigint, session_start timestamp, session_end timestamp, n_lines bigint, duration_s double"


def brute(rows):
    out = {}
    for devid, start, end in rows:
        day = start.date()
        while day <= end.date():
            lo = max(start, dt.datetime.combine(day, dt.time(), tzinfo=dt.timezone.utc))
            hi = min(end, dt.datetime.combine(day + dt.timedelta(days=1), dt.time(), tzinfo=dt.timezone.utc))
            secs, n = out.get((devid, day), (0.0, 0))
            out[(devid, day)] = (secs + max((hi - lo).total_seconds(), 0.0), n + 1)
            day += dt.timedelta(days=1)
    return sorted((k[0], k[1].isoformat(), v[0], v[1]) for k, v in out.items())


def test_sessions_split_at_midnight(spark):
    rows = [(1, at(100), at(100)), (1, at(86000), at(86400 * 2 + 30)), (2, at(5), at(65))]
    df = spark.createDataFrame([(d, s, e, 1, 0.0) for d, s, e in rows], SESSIONS)
    got = sorted((r.devid, r.day.isoformat(), r.online_seconds, r.n_sessions) for r in uptime_daily(df).collect())
    assert got == brute(rows)


def test_uptime_of_the_feed(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    sessions = feed.connectivity_sessions(spark, folder).collect()
    want = brute([(r.devid, r.session_start.replace(tzinfo=dt.timezone.utc), r.session_end.replace(tzinfo=dt.timezone.utc)) for r in sessions])
    got = sorted((r.devid, r.day.isoformat(), r.online_seconds, r.n_sessions) for r in feed.device_uptime_daily(spark, folder).collect())
    assert [g[:2] + (g[3],) for g in got] == [w[:2] + (w[3],) for w in want]
    assert all(abs(g[2] - w[2]) < 1e-6 for g, w in zip(got, want))
