"""Small hand-made fleets for operator tests."""

from __future__ import annotations

import datetime as dt

from fleetring import schemas

# Times in the tests are seconds after this instant.
EPOCH = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def at(seconds: float) -> dt.datetime:
    return EPOCH + dt.timedelta(seconds=seconds)


def seconds(ts: dt.datetime) -> float:
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    return (ts - EPOCH).total_seconds()


def tables(spark, devices, config, cursors, ring=()):
    return (
        spark.createDataFrame(list(devices), schemas.DEVICES),
        spark.createDataFrame(list(config), schemas.DEV_CONFIG),
        spark.createDataFrame(list(cursors), schemas.CURSORS),
        spark.createDataFrame(list(ring), schemas.RING_SLOTS),
    )


UPLOADS = "seq bigint, arrived_at timestamp, payload string, devname string"
TIMELINE = "updatetime timestamp, datastring string, devname string"
