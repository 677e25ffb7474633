"""Ticks, overwrites, gaps, wrap and retention on one hand-traced device."""

import pytest
from pyspark.sql import functions as F

from fleetring.operators.devices import device_settings
from fleetring.operators.ingest import check_lines, ingest
from fleetring.operators.store import migrate_legacy_ring, stored_readings
from fleetring.operators.timeline import current_timeline, empty_positions
from tests.builders import UPLOADS, at, seconds, tables

ARRIVALS = [(10, "A"), (21, "B"), (24, "C"), (49, "D"), (60, "E"), (79, "F"), (129, "G")]


def run(spark, arrivals, numrows=6, interval=10, segment_seconds=60):
    devices, config, cursors, ring = tables(
        spark, [(1, "SN-1", "dev")], [(1, 1, numrows, interval)], [(1, 1, 1, at(0))]
    )
    uploads = spark.createDataFrame(
        [(i + 1, at(t), '{"p":"%s"}' % p, "dev") for i, (t, p) in enumerate(arrivals)], UPLOADS
    )
    settings = device_settings(config, cursors)
    lines = check_lines(uploads, devices, settings, segment_seconds=segment_seconds)
    stored = stored_readings(migrate_legacy_ring(ring, settings))
    store = ingest(lines, stored, cursors, settings)
    timeline = current_timeline(store.readings, store.heads, devices)
    got = sorted((seconds(r.updatetime), r.datastring[6]) for r in timeline.collect())
    return got, lines, store


EXPECTED = {
    1: [(10, "A")],
    2: [(11, "A"), (21, "B")],
    3: [(14, "A"), (24, "C")],
    4: [(9, "A"), (19, "C"), (49, "D")],
    5: [(10, "A"), (20, "C"), (50, "D"), (60, "E")],
    6: [(49, "D"), (59, "E"), (79, "F")],
    7: [(79, "F"), (129, "G")],
}


@pytest.mark.parametrize("upto", sorted(EXPECTED))
def test_ring_after_each_upload(spark, upto):
    got, _, _ = run(spark, ARRIVALS[:upto])
    assert got == [(float(t), p) for t, p in EXPECTED[upto]]


@pytest.mark.parametrize("segment_seconds", [1, 7, 60, 3600])
def test_segment_length_does_not_change_ticks(spark, segment_seconds):
    _, lines, _ = run(spark, ARRIVALS, segment_seconds=segment_seconds)
    ticks = [(r.seq, r.step, r.tick, r.rrid) for r in lines.orderBy("seq").collect()]
    assert ticks == [(1, 1, 1, 2), (2, 1, 2, 3), (3, 0, 2, 3), (4, 3, 5, 6), (5, 1, 6, 1), (6, 2, 8, 3), (7, 5, 13, 2)]


def test_uploads_within_one_tick_keep_the_last(spark):
    got, _, _ = run(spark, [(4, "A"), (8, "B"), (12, "C")])
    assert got == [(12.0, "C")]


@pytest.mark.parametrize(
    "arrival, expected, slot",
    [(139, [(139.0, "X")], 3), (179, [(179.0, "X")], 1)],
)
def test_gap_of_a_whole_ring_keeps_only_the_newest(spark, arrival, expected, slot):
    got, lines, _ = run(spark, ARRIVALS[:6] + [(arrival, "X")])
    assert got == expected
    assert lines.where(F.col("seq") == 7).first().rrid == slot


def test_upload_before_the_cursor_is_late(spark):
    devices, config, cursors, _ = tables(spark, [(1, "SN-1", "dev")], [(1, 1, 6, 10)], [(1, 3, 1, at(79))])
    uploads = spark.createDataFrame([(1, at(59), '{"p":"X"}', "dev")], UPLOADS)
    lines = check_lines(uploads, devices, device_settings(config, cursors))
    row = lines.first()
    assert row.reject_reason == "late" and row.tick is None


def test_config_without_slots_holds_nothing(spark):
    devices, config, cursors, _ = tables(spark, [(1, "SN-1", "dev")], [(1, 1, 0, 10)], [(1, 1, 1, at(0))])
    uploads = spark.createDataFrame([(1, at(5), "{}", "dev")], UPLOADS)
    row = check_lines(uploads, devices, device_settings(config, cursors)).first()
    assert row.reject_reason == "unknown_device"


def test_fixed_tick_replaces_the_interval(spark):
    from fleetring.operators.ingest import resolve_lines
    from fleetring.operators.ticks import assign_ticks

    devices, config, cursors, _ = tables(spark, [(1, "SN-1", "dev")], [(1, 1, 100, 60)], [(1, 1, 1, at(0))])
    uploads = spark.createDataFrame([(1, at(60), "{}", "dev"), (2, at(125), "{}", "dev")], UPLOADS)
    resolved = resolve_lines(uploads, devices, device_settings(config, cursors))
    assert [r.tick for r in assign_ticks(resolved).orderBy("seq").collect()] == [1, 2]
    assert [r.tick for r in assign_ticks(resolved, fixed_tick_s=10).orderBy("seq").collect()] == [6, 13]


def test_empty_positions_are_laid_out_after_the_last_shuffle(spark):
    rings = spark.createDataFrame([(1, 5), (2, 70_000), (3, 0)], "devid bigint, numrows int")
    taken = spark.createDataFrame([(1, 2), (1, 2), (1, 5), (2, 65_536), (2, 65_537)], "devid bigint, rrid bigint")
    empty = empty_positions(rings, taken, 1, "rrid")
    plan = empty._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Generate explode(sequence(") < plan.index("Exchange")
    got = {(r.devid, r.rrid) for r in empty.collect()}
    assert got == {(1, i) for i in (1, 3, 4)} | {(2, i) for i in range(1, 70_001) if i not in (65_536, 65_537)}
