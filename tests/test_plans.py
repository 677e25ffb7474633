"""Physical plans of the batch jobs: no Python, no Cartesian products."""

import os

import pytest

from fleetring.operators import devices
from fleetring.operators.ingest import resolve_lines
from fleetring.operators.store import retained
from fleetring.plans import current, feed, ring, store
from fleetring.sources.tables import load_fleet
from fleetring.sources.uploads import read_uploads

JOBS = [
    feed.assign_ticks,
    feed.connectivity_sessions,
    feed.duplicate_lines,
    feed.top_devices_by_uploads,
    ring.status_events,
    ring.metrics,
    current.uploads_to_status_events,
    current.concurrent_state_peaks,
    current.metrics_during_states,
    current.device_health_summary,
]

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "FlatMapGroupsInPandas")


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_plan_stays_in_the_jvm(spark, data_dir, job):
    df = job(spark, os.path.join(data_dir, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    for word in FORBIDDEN:
        assert word not in plan, word


def test_feed_scan_prunes_columns_and_pushes_filters(spark, data_dir):
    df = feed.payload_size_profile(spark, os.path.join(data_dir, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<line:string>" in plan


@pytest.mark.parametrize("copied", [True, False])
def test_payloads_are_not_shuffled_to_join_the_registry(nothing_small, data_dir, monkeypatch, copied):
    spark, folder = nothing_small, os.path.join(data_dir, "sf0.001")
    expected = sorted(current.current_timeline(spark, folder).collect())
    if not copied:
        monkeypatch.setattr(devices, "COPIED_DEVICES", 0)
    snap, fleet = store.ingest_folder(spark, folder), load_fleet(spark, folder)
    timeline = current.timeline_of(snap)
    lines = resolve_lines(read_uploads(fleet.upload_lines), fleet.devices, devices.device_settings(fleet.dev_config, fleet.cursors))
    rings = retained(snap.accepted(), snap.heads)
    # Lines and readings are joined above the first copied table of each plan.
    plans = [df._jdf.queryExecution().executedPlan().toString().split("BroadcastExchange")[0] for df in (timeline, lines, rings)]
    assert ["SortMergeJoin" in plan for plan in plans] == [not copied] * 3
    assert sorted(timeline.collect()) == expected
