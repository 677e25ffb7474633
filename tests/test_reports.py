"""Interval reports against brute force, and the ring export round trip."""

import datetime as dt
import os

import pytest

from fleetring.operators import state_reports as SR
from fleetring.operators import timeline as T
from fleetring.operators.devices import device_settings
from fleetring.operators.store import migrate_legacy_ring
from fleetring.plans import current
from fleetring.plans.store import ingest_folder
from tests.builders import at
from tests.frames import assert_same_rows, spark_rows

EVENTS = "state string, start_time timestamp, end_time timestamp, status string, devname string"

# Intervals made up for the test: overlaps, shared ends, open events, midnights.
ROWS = [
    ("s", at(0), at(100), "0x1", "a"),
    ("s", at(50), at(150), "0x1", "a"),
    ("s", at(60), at(100), "0x1", "b"),
    ("s", at(100), None, "0x1", "c"),
    ("s", at(150), at(90000), "0x1", "b"),
    ("t", at(86000), at(86400 * 2 + 10), "0x2", "a"),
    ("t", at(10), at(10), "0x2", "b"),
]


def brute_peaks(rows):
    out = {}
    for state in {r[0] for r in rows}:
        mine = [r for r in rows if r[0] == state]
        instants = sorted({r[1] for r in mine} | {r[2] for r in mine if r[2] is not None})
        best, when = 0, None
        for t in instants:
            covering = {r[4] for r in mine if r[1] <= t and (r[2] is None or t < r[2])}
            if len(covering) > best:
                best, when = len(covering), t
        out[state] = (best, when, len(mine))
    return out


def test_concurrent_state_peaks(spark):
    df = spark.createDataFrame(ROWS, EVENTS)
    got = {r.state: (r.peak_devices, r.peak_at, r.n_events) for r in SR.concurrent_state_peaks(df, 3600).collect()}
    want = brute_peaks(ROWS)
    assert {k: (v[0], v[1].timestamp(), v[2]) for k, v in got.items()} == {
        k: (v[0], v[1].timestamp(), v[2]) for k, v in want.items()
    }


def test_state_time_daily(spark):
    df = spark.createDataFrame(ROWS, EVENTS)
    got = sorted((r.devname, r.state, r.day.isoformat(), r.seconds, r.n_events) for r in SR.state_time_daily(df).collect())
    want = {}
    for state, start, end, _, dev in ROWS:
        if end is None or end <= start:
            continue
        day = start.date()
        while dt.datetime.combine(day, dt.time(), tzinfo=dt.timezone.utc) < end:
            lo = max(start, dt.datetime.combine(day, dt.time(), tzinfo=dt.timezone.utc))
            hi = min(end, dt.datetime.combine(day + dt.timedelta(days=1), dt.time(), tzinfo=dt.timezone.utc))
            if hi > lo:
                key = (dev, state, day.isoformat())
                secs, n = want.get(key, (0.0, 0))
                want[key] = (secs + (hi - lo).total_seconds(), n + 1)
            day += dt.timedelta(days=1)
    assert got == sorted((*k, v[0], v[1]) for k, v in want.items())


def test_state_durations(spark):
    df = spark.createDataFrame(ROWS, EVENTS)
    got = {(r.devname, r.state): (r.n_events, r.n_closed, r.closed_seconds, r.longest_seconds) for r in SR.state_durations(df).collect()}
    assert got[("a", "s")] == (2, 2, 200.0, 100.0)
    assert got[("c", "s")] == (1, 0, 0.0, None)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_export_round_trip(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    snap = ingest_folder(spark, folder)
    exported = current.export_ring(spark, folder)
    cursors = snap.cursors.select("rrcid", "rrid", "devid", "updatetime")
    settings = device_settings(snap.dev_config, cursors)
    again = T.unroll_timeline(migrate_legacy_ring(exported, settings), snap.devices)
    assert_same_rows(spark_rows(again), spark_rows(T.current_timeline(snap.readings, snap.heads, snap.devices)))
