"""Metrics, mask samples and status events of real tables against plain Python."""

import os

import pytest

from fleetring.plans import ring
from tests import brute
from tests.frames import assert_same_rows, spark_rows


def _timeline(spark, folder):
    return [(r.updatetime, r.datastring, r.devname) for r in ring.unroll_timeline(spark, folder).collect()]


def _norm(rows):
    from tests.frames import _norm as norm

    return [tuple(norm(v) for v in row) for row in rows]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_metrics(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    want = _norm(brute.metric_rows(_timeline(spark, folder)))
    assert_same_rows(spark_rows(ring.metrics(spark, folder)), want)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_mask_samples(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    want = _norm(brute.mask_rows(_timeline(spark, folder)))
    assert_same_rows(spark_rows(ring.explode_masks(spark, folder)), want)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_status_events(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    want = _norm(brute.event_rows(_timeline(spark, folder)))
    assert_same_rows(spark_rows(ring.status_events(spark, folder)), want)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_status_events_with_fleet_wide_edges(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    want = _norm(brute.event_rows(_timeline(spark, folder), per_device=False))
    assert_same_rows(spark_rows(ring.status_events_global_edges(spark, folder)), want)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_sensor_dropouts(spark, data_dir, scale):
    from fleetring.operators.devices import device_settings
    from fleetring.operators.metric_reports import sensor_dropouts
    from fleetring.operators.store import migrate_legacy_ring
    from fleetring.operators.timeline import unroll_timeline
    from fleetring.sources.tables import load_fleet

    folder = os.path.join(data_dir, scale)
    fleet = load_fleet(spark, folder)
    timeline = unroll_timeline(migrate_legacy_ring(fleet.ring_slots, device_settings(fleet.dev_config, fleet.cursors)), fleet.devices)
    rows = [(r.updatetime, r.datastring, r.devname) for r in timeline.collect()]
    seen, newest = {}, {}
    for t, text, dev in rows:
        newest[dev] = max(newest.get(dev, t), t)
        for item in brute.items(brute.load(text)):
            for block in brute.lax(item, "output"):
                name = brute.text(block, "sensor")
                if name is not None:
                    lo, hi = seen.get((dev, name), (t, t))
                    seen[(dev, name)] = (min(lo, t), max(hi, t))
    want = []
    for (dev, name), (first, last) in seen.items():
        missing = sum(1 for t, _, d in rows if d == dev and t > last)
        if missing:
            want.append((dev, name, first, last, newest[dev], missing))
    assert want, "the tables hold sensors that stopped reporting"
    assert_same_rows(spark_rows(sensor_dropouts(timeline)), _norm(want))
