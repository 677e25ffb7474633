"""Archive levels, weekly sketches and the nearest humidity, against plain Python."""

import datetime as dt
import math
import os
import tempfile
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from fleetring import schemas
from fleetring.operators import archive, humidity, profiles
from fleetring.plans import history as H
from fleetring.plans.store import ingest_folder
from tests.frames import assert_same_rows, spark_rows
from tests.test_history import grouped, rows_of, series_of


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def history(request, spark, data_dir):
    folder = os.path.join(data_dir, request.param)
    return folder, H.measurement_history(spark, folder).collect()


def archive_by_hand(rows, newest):
    cut = {
        "hour": lambda t: t.replace(minute=0, second=0, microsecond=0),
        "day": lambda t: t.replace(hour=0, minute=0, second=0, microsecond=0),
        "month": lambda t: t.replace(day=1, hour=0, minute=0, second=0, microsecond=0),
    }
    found = []
    for key, own in series_of(rows).items():
        for level, days in (("hour", 3), ("day", 7), ("month", 10_000)):
            periods = defaultdict(list)
            for row in own:
                periods[cut[level](row.arrived_at)].append(row)
            for start, inside in periods.items():
                if start >= newest[key[0]] - dt.timedelta(days=days):
                    values = [r.value for r in inside]
                    last = max(inside, key=lambda r: (r.arrived_at, r.seq, r.value)).value
                    found.append((level, *key, start, len(values), min(values), max(values), float(sum(values) / len(values)), last))
    return found


def test_every_level_equals_a_direct_summary(spark, history):
    """Also when the feed is added in parts, and a part is added twice."""
    folder, rows = history
    accepted = ingest_folder(spark, folder).accepted()
    newest = {r.devid: r.t for r in accepted.groupBy("devid").agg(F.max("arrived_at").alias("t")).collect()}
    got = H.measurement_archive(spark, folder)
    want = spark_rows(spark.createDataFrame(archive_by_hand(rows, newest), got.schema))
    assert_same_rows(spark_rows(got), want)
    all_rows, before = H.measurement_history(spark, folder), None
    for low, high in (("2025-06-01", "2025-06-06"), ("2025-06-06", "2025-06-10 07:13:11"), ("2025-06-01", "2025-06-10 07:13:11"), ("2025-06-10 07:13:11", "2026-01-01")):
        part = f"arrived_at >= '{low}' and arrived_at < '{high}'"
        now = tempfile.mkdtemp(prefix="archive-")
        archive.add_to_archive(spark, accepted.where(part), all_rows.where(part), now, before)
        before = now
    assert_same_rows(spark_rows(archive.read_archive(spark, before)), want)


def test_weekly_profiles_stay_within_their_error(spark, history):
    folder, rows = history
    rows = [r for r in rows if None not in (r.metric, r.unit, r.value)]
    last, weeks = max(r.day for r in rows), defaultdict(list)
    for row in rows:
        for k in range(7):
            if row.day + dt.timedelta(days=k) <= last:
                weeks[row.metric, row.unit, row.day + dt.timedelta(days=k)].append(row)
    got = {(r.metric, r.unit, r.day): r for r in H.weekly_metric_profile(spark, folder).collect()}
    assert got.keys() == weeks.keys()
    for key, own in weeks.items():
        row, n, devices = got[key], len(own), len({r.devid for r in own})
        assert row.n == n and math.floor(devices * 0.95) <= row.n_devices <= math.ceil(devices * 1.05)
        values = sorted(float(r.value) for r in own)
        for q, found in ((0.5, row.q50), (0.95, row.q95)):
            below, upto = sum(v < found for v in values), sum(v <= found for v in values)
            assert below < upto and below + 1 <= math.ceil(n * (q + 0.02)) and upto >= math.floor(n * (q - 0.02))


def test_a_new_day_leaves_stored_summaries_alone(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="profiles-"), "days")
    rows = rows_of(spark, [(0, 1), (1, 2), (86_400, 5)], unit="u")
    first = profiles.add_daily_summaries(rows.where("day = '2024-01-01'"), path).collect()
    both = profiles.add_daily_summaries(rows, path)
    assert both.where("day = '2024-01-01'").collect() == first and both.count() == 2
    assert profiles.add_daily_summaries(rows, path).count() == 2


def corrected_by_hand(rows):
    damp = [r for r in rows if r.metric == "humidity" and r.unit == "%" and r.value is not None and 0 <= r.value <= 100]
    found = []
    for r in rows:
        if r.metric == "pm2.5" and r.unit == "µg/m³" and r.value is not None:
            near = [(abs(h.arrived_at - r.arrived_at), h.devid != r.devid, h.arrived_at, h.devid, h.seq, h.value) for h in damp]
            best = min((n for n in near if n[0] <= dt.timedelta(minutes=30)), default=None)
            row = (r.devid, r.sensorname, r.arrived_at, r.seq, r.value)
            corrected = best and 0.524 * float(r.value) - 0.0862 * float(best[5]) + 5.75
            found.append((*row, *((best[5], best[2], best[3]) if best else (None,) * 3), corrected))
    return found


def test_nearest_humidity_on_real_rows(spark, history):
    folder, rows = history
    got = H.corrected_fine_dust(spark, folder)
    dust = grouped(rows, "metric", "unit")["pm2.5", "µg/m³"]
    some = set(sorted({r.seq for r in dust})[::20])
    kept = [r for r in rows if r.seq in some or r.metric == "humidity"]
    want = spark_rows(spark.createDataFrame(corrected_by_hand(kept), got.schema))
    assert got.count() == len([r for r in dust if r.value is not None])
    assert_same_rows(spark_rows(got.where(F.col("seq").isin(some))), want)


def test_ties_and_reach_of_humidity(spark):
    dust = rows_of(spark, [(0, 9), (600, 9), (1200, 9), (9000, 9), (20_000, 9)], metric="pm2.5", unit="µg/m³", devid=2)
    own = rows_of(spark, [(700, 50), (10_800, 51), (1100, 101)], metric="humidity", unit="%", devid=2)
    other = rows_of(spark, [(500, 60), (500, 59), (1150, 61), (1250, 62), (7199, 63)], metric="humidity", unit="%", devid=1)
    rows = dust.union(own).union(other).union(other)
    got = humidity.corrected_fine_dust(rows)
    want = spark.createDataFrame(corrected_by_hand(rows.collect()), got.schema)
    assert_same_rows(spark_rows(got), spark_rows(want))
    assert [None if r.humidity is None else int(r.humidity) for r in got.orderBy("arrived_at").collect()] == [60, 50, 61, 51, None]
    assert humidity.corrected_fine_dust(spark.createDataFrame([], schemas.HISTORY)).collect() == []
