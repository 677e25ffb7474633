"""The history of measurements and the reports on it, against plain Python."""

import datetime as dt
import math
import os
import tempfile
from collections import defaultdict
from decimal import ROUND_FLOOR, Decimal

import pytest
from pyspark.sql import functions as F

from fleetring import schemas
from fleetring.operators import air_index, humidity, series
from fleetring.operators import history as operators_history
from fleetring.operators.history import add_to_history, measured
from fleetring.plans import history as H
from fleetring.plans.store import ingest_folder
from tests import brute
from tests.builders import at
from tests.frames import assert_same_rows, spark_rows


def in_order(rows):
    return sorted(rows, key=lambda r: (r.arrived_at, r.seq, r.value))


def grouped(rows, *names):
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[n] for n in names)].append(row)
    return groups


def series_of(rows):
    return grouped([r for r in rows if r.metric is not None and r.value is not None], "devid", "sensorname", "metric", "unit")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def history(request, spark, data_dir):
    folder = os.path.join(data_dir, request.param)
    return folder, H.measurement_history(spark, folder).collect()


def test_history_holds_every_accepted_measurement_once(spark, history):
    folder, rows = history
    lines = {r.seq: r for r in ingest_folder(spark, folder).accepted().collect()}
    want = []
    for line in lines.values():
        for sensor, m in brute.measurements(line.payload):
            field = m.get if isinstance(m, dict) else lambda name: None
            known = brute.whole(field("timemillis")), brute.decimal(field("value"))
            day = line.arrived_at.date()
            want.append((line.devid, day, line.arrived_at, line.seq, sensor, brute.text(m, "name"), *known, brute.text(m, "unit")))
    frame = spark.createDataFrame(want, schemas.HISTORY)
    assert_same_rows(spark_rows(spark.createDataFrame(rows, schemas.HISTORY)), spark_rows(frame))


def test_loading_again_adds_nothing(spark, history):
    folder, rows = history
    assert H.measurement_history(spark, folder).count() == len(rows)
    accepted, path = ingest_folder(spark, folder).accepted(), os.path.join(tempfile.mkdtemp(prefix="history-"), "table")
    add_to_history(accepted.where("seq % 3 = 0"), path)
    assert add_to_history(accepted, path).count() == len(rows)
    files = {os.path.dirname(f).rpartition("=")[2] for f in add_to_history(accepted, path).inputFiles()}
    assert files == {str(r.day) for r in rows}


def longest_run(rows):
    runs = []
    for row in in_order(rows):
        if runs and runs[-1][0] == row.value:
            runs[-1] = (row.value, runs[-1][1] + 1, runs[-1][2], row.arrived_at)
        else:
            runs.append((row.value, 1, row.arrived_at, row.arrived_at))
    return max(runs, key=lambda r: r[1])


def test_stuck_sensors(spark, history):
    folder, rows = history
    want = [(*key, *longest_run(own), len(own)) for key, own in series_of(rows).items()]
    got = H.stuck_sensors(spark, folder)
    assert_same_rows(spark_rows(got), spark_rows(spark.createDataFrame(want, got.schema)))


def rows_of(spark, values, **same):
    """History rows made up for the test from (seconds, value) pairs."""
    row = {"devid": 1, "sensorname": None, "metric": "m", "timemillis": None, "unit": None} | same
    made = []
    for i, (second, value) in enumerate(values):
        made.append(row | {"day": at(second).date(), "arrived_at": at(second), "seq": i, "value": Decimal(str(value))})
    return spark.createDataFrame([tuple(r[n] for n in schemas.HISTORY.names) for r in made], schemas.HISTORY)


DAY = 86_400


@pytest.mark.parametrize(
    "values",
    [
        [(0, 1), (10, 2), (DAY - 1, 2), (DAY, 2), (DAY + 5, 2), (3 * DAY, 2), (4 * DAY, 1)],
        [(0, 7), (1, 8), (2, 7), (DAY, 7), (DAY + 1, 8), (DAY + 2, 8)],
        [(0, 1), (1, 3), (2, 3), (3, 3), (4, 2), (DAY, 3), (DAY + 1, 3), (DAY + 2, 3)],
        [(0, 5), (0, 5), (0, 4)],
    ],
)
def test_runs_across_midnight(spark, values):
    rows = rows_of(spark, values)
    (got,) = series.stuck_sensors(rows).collect()
    assert tuple(got)[4:8] == longest_run(rows.collect()) and got.n_rows == len(values)


def spikes_by_hand(rows):
    found = []
    for key, own in series_of(rows).items():
        for row in own:
            start = row.arrived_at - dt.timedelta(hours=24)
            base = [r.value for r in own if start <= r.arrived_at < row.arrived_at]
            if len(base) >= 30 and len(set(base)) > 1:
                mean = sum(base) / len(base)
                sd = math.sqrt(sum((v - mean) ** 2 for v in base) / (len(base) - 1))
                z = float(row.value - mean) / sd
                if abs(z) > 3:
                    found.append((*key, row.arrived_at, row.seq, row.value, len(base), float(mean), sd, z))
    return found


def test_spikes(spark, history):
    folder, rows = history
    got = H.measurement_spikes(spark, folder)
    assert_same_rows(spark_rows(got), spark_rows(spark.createDataFrame(spikes_by_hand(rows), got.schema)))


def test_spikes_of_extreme_values_and_borders(spark):
    values = [(60 * i, 20 + i % 2) for i in range(40)] + [(3000, "1e20"), (3060, 25), (DAY + 60 * 39, 25), (DAY + 3001, 30)]
    values += [(DAY + 3100 + i, 20 + i % 3) for i in range(40)] + [(DAY + 4000, 26), (2 * DAY + 3100, 26)]
    rows = rows_of(spark, values)
    want = spikes_by_hand(rows.collect())
    got = sorted(series.measurement_spikes(rows).collect(), key=lambda r: r.seq)
    assert [(r.seq, r.n_baseline) for r in got] == [(r[5], r[7]) for r in want] and len(got) == 2
    assert all(math.isclose(g.z, w[10], rel_tol=1e-9) for g, w in zip(got, want))


def index_by_hand(level, bands):
    for (low, high), (first, last) in zip(bands, air_index.INDEX):
        if level <= high:
            return math.floor(Decimal((last - first) * (level - low)) / (high - low) + first + Decimal("0.5"))
    return 500


def test_every_band_edge(spark):
    for bands in (air_index.FINE, air_index.COARSE):
        levels = sorted({max(edge + k, 0) for band in bands for edge in band for k in (-1, 0, 1, 2)})
        found = spark.createDataFrame([(n,) for n in levels], "level long").select(air_index.band_index(F.col("level"), bands)).collect()
        assert [r[0] for r in found] == [index_by_hand(n, bands) for n in levels]
        assert [index_by_hand(n, bands) for band in bands for n in band] == [n for band in air_index.INDEX for n in band]


def test_particle_index(spark, history):
    folder, rows = history
    want = []
    dust = [r for r in rows if r.unit == "µg/m³" and r.value is not None and r.metric in ("pm2.5", "pm10")]
    for (devid, day), own in grouped(dust, "devid", "day").items():
        levels = []
        for metric, steps, bands in (("pm2.5", 10, air_index.FINE), ("pm10", 1, air_index.COARSE)):
            values = [r.value for r in own if r.metric == metric]
            cut = int(max((sum(values) * steps / len(values)).to_integral_value(ROUND_FLOOR), 0)) if values else None
            levels.append((None, -1) if cut is None else (cut / steps, index_by_hand(cut, bands)))
        (fine, one), (coarse, other) = levels
        hours = len({r.arrived_at.hour for r in own})
        want.append((devid, day, fine, coarse, max(one, other), "pm2.5" if one >= other else "pm10", hours))
    got = H.particle_index_daily(spark, folder)
    assert want and sorted(map(tuple, got.collect())) == sorted(want)


def test_means_are_cut_exactly(spark):
    third = rows_of(spark, [(i, v) for i, v in enumerate(["9.1", "9.1", "9.099999999999"])], metric="pm2.5", unit="µg/m³")
    below = rows_of(spark, [(0, -5)], metric="pm10", unit="µg/m³")
    (fine,), (coarse,) = air_index.particle_index_daily(third).collect(), air_index.particle_index_daily(below).collect()
    assert (fine.pm25, fine.pm10, fine.day_index) == (9.0, None, 50)
    assert (coarse.pm25, coarse.pm10, coarse.day_index, coarse.main_pollutant) == (None, 0.0, 0, "pm10")


def shuffles(df):
    """The exchanges of a plan that are not repeated ones."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line for line in plan.splitlines() if "Exchange " in line and "ReusedExchange" not in line]


def test_lines_are_shuffled_once_for_the_history(spark):
    lines = "devid bigint, arrived_at timestamp, seq bigint, payload string"
    payload = '{"output":{"sensor":"s","data":{"name":"n","value":1}}}'
    accepted = spark.createDataFrame([(1, at(0), 5, payload), (1, at(0), 5, payload), (2, at(90_000), 6, payload)], lines)
    rows = measured(accepted)
    assert len(shuffles(rows)) == 1
    assert sorted(r.seq for r in rows.collect()) == [5, 6]


def test_fine_dust_and_humidity_are_shuffled_once(spark):
    row = (1, at(0).date(), at(0), 1, "s", "pm2.5", 1, Decimal(5), air_index.UNIT)
    assert len(shuffles(humidity.corrected_fine_dust(spark.createDataFrame([row], schemas.HISTORY)))) == 1


def test_a_longer_history_is_sorted_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(operators_history, "ROWS_PER_TASK", 10)
    day = at(0).date()
    rows = spark.createDataFrame([(1, day, at(i), i, "s", "m", i, Decimal(i // 3), "u") for i in range(200)], schemas.HISTORY)
    frame = series.stuck_sensors(rows)
    assert any("REPARTITION_BY_NUM" in line and ", 20)" in line for line in shuffles(frame))
    assert [(r.value, r.run_rows, r.run_start.second, r.n_rows) for r in frame.collect()] == [(0, 3, 0, 200)]
