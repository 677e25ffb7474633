"""Device clocks, the common grid and the catalog of fields, against plain Python."""

import datetime as dt
import json
import os
from collections import defaultdict

import pytest

from fleetring.operators import alignment
from fleetring.operators.payload_fields import payload_schema_catalog
from fleetring.plans import feed
from fleetring.plans import history as H
from tests.builders import UPLOADS, at
from tests.frames import _norm, assert_same_rows, spark_rows
from tests.test_history import DAY, grouped, rows_of, series_of

MINUTE = dt.timedelta(minutes=1)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def clock_by_hand(rows):
    found = []
    usable = [r for r in rows if r.timemillis is not None and 0 <= r.timemillis <= 10**11]
    start = lambda r: r.arrived_at - dt.timedelta(milliseconds=r.timemillis)
    for own in grouped(usable, "devid").values():
        boots = []
        for row in sorted(own, key=start):
            if not boots or start(row) - start(boots[-1][-1]) > 30 * MINUTE:
                boots.append([])
            boots[-1].append(row)
        for boot in boots:
            since = start(boot[(len(boot) - 1) // 2])
            found += [(r.devid, r.seq, r.arrived_at, r.sensorname, r.metric, r.value, r.unit, since, since + dt.timedelta(milliseconds=r.timemillis)) for r in boot]
    return [tuple(map(_norm, r)) for r in found]


def grid_by_hand(rows):
    found = []
    for key, own in series_of(rows).items():
        values = defaultdict(list)
        for row in own:
            values[_norm(row.arrived_at)].append(float(row.value))
        points = sorted((t, sum(v) / len(v)) for t, v in values.items())
        step = 300_000_000
        found += [(*key, t, v) for t, v in points if t % step == 0]
        for (t, v), (u, w) in zip(points, points[1:]):
            if u - t <= 3 * step:
                found += [(*key, g, v + (w - v) * (g - t) / (u - t)) for g in range(t // step * step + step, u, step)]
    return found


def test_clocks_and_grid_of_the_fleet(spark, folder):
    rows = H.measurement_history(spark, folder).collect()
    want = clock_by_hand(rows)
    assert want
    assert_same_rows(spark_rows(H.device_clock_times(spark, folder)), want)
    assert_same_rows(spark_rows(H.aligned_series(spark, folder)), grid_by_hand(rows))


def test_grid_at_gaps_and_midnight(spark):
    values = [(0, 1), (900, 4), (1801, 9), (2100, 5), (2100, 7), (DAY - 200, 1), (DAY + 250, 10), (2 * DAY - 1, 3), (2 * DAY, 4), (3 * DAY + 1, 0)]
    rows = rows_of(spark, values)
    got = spark_rows(alignment.aligned_series(rows))
    assert_same_rows(got, grid_by_hand(rows.collect()))
    assert len(got) == 7


def test_starts_of_a_clock(spark):
    frames = [rows_of(spark, [(second, 1)], timemillis=clock) for second, clock in
              [(0, 0), (1800, 0), (3601, 1), (3602, 0), (9000, 5_398_000), (9000, -1), (9000, 10**11 + 1), (9000, None), (5, 10**11), (3602, 0)]]
    rows = frames[0]
    for frame in frames[1:]:
        rows = rows.union(frame)
    got = spark_rows(alignment.device_clock_times(rows))
    assert_same_rows(got, clock_by_hand(rows.collect()))
    assert len(got) == 7 and len({r[7] for r in got}) == 3


def catalog_by_hand(lines):
    found = defaultdict(list)
    names = {dict: "object", list: "array", str: "string", int: "number", float: "number", bool: "boolean", type(None): "null"}

    def walk(value, path, line):
        found[path, names[type(value)]].append(line)
        for key, member in value.items() if isinstance(value, dict) else ():
            walk(member, path + "." + key, line)
        for element in value if isinstance(value, list) else ():
            walk(element, path + "[*]", line)

    for line in {r.seq: r for r in lines}.values():
        walk(json.loads(line.payload), "$", line)
    rows = []
    for key, own in found.items():
        times = [_norm(r.arrived_at) for r in own]
        rows.append((*key, len(own), len({r.seq for r in own}), len({r.devname for r in own} - {None}), min(times), max(times)))
    return rows


def test_fields_of_the_feed(spark, folder):
    lines = feed.validate_payloads(spark, folder).where("reject_reason is null").collect()
    assert_same_rows(spark_rows(feed.payload_schema_catalog(spark, folder)), catalog_by_hand(lines))


def test_fields_of_odd_payloads(spark):
    # Payloads made up for the test.
    payloads = ['{"a": {"b": 1}, "a.b": 2}', '{"a": 1, "a": [true, null, "7", [1.5e400]]}', '{"\\u0041": {}, "A ": []}', "7", '"x"', "1" * 5000, '{"\\ud800": 1}']
    lines = [(i, at(i), p, None if i == 3 else f"d{i % 2}") for i, p in enumerate(payloads)]
    frame = spark.createDataFrame([*lines, lines[0]], UPLOADS)
    found = {(r.path, r.json_type): tuple(r)[2:5] for r in payload_schema_catalog(frame).collect()}
    assert found["$.a.b", "number"] == (2, 1, 1)
    assert found["$.a[*]", "string"] == found["$.a[*][*]", "number"] == found["$.A", "object"] == found["$.A ", "array"] == (1, 1, 1)
    assert found["$", "number"] == (2, 2, 1) and ("$.a", "number") not in found and found["$.?", "number"] == (1, 1, 1)
    assert payload_schema_catalog(frame.limit(0)).count() == 0
