"""Every job that SQL can state is compared with its DuckDB statement."""

import os

import pytest

from fleetring.plans import current, current_sql, feed, feed_sql, registry, registry_sql, ring, ring_sql
from tests.frames import assert_same_rows, duck, duck_rows, spark_rows

CASES = {
    "read_uploads": (feed.read_uploads, feed_sql.READ_UPLOADS),
    "validate_payloads": (feed.validate_payloads, feed_sql.VALIDATE_PAYLOADS),
    "resolve_devices": (feed.resolve_devices, feed_sql.RESOLVE_DEVICES),
    "assign_ticks": (feed.assign_ticks, feed_sql.ASSIGN_TICKS),
    "wrap_slots": (feed.wrap_slots, feed_sql.WRAP_SLOTS),
    "upload_rejects": (feed.upload_rejects, feed_sql.UPLOAD_REJECTS),
    "reject_summary": (feed.reject_summary, feed_sql.REJECT_SUMMARY),
    "late_uploads": (feed.late_uploads, feed_sql.LATE_UPLOADS),
    "upload_counts_hourly": (feed.upload_counts_hourly, feed_sql.UPLOAD_COUNTS_HOURLY),
    "payload_size_profile": (feed.payload_size_profile, feed_sql.PAYLOAD_SIZE_PROFILE),
    "top_devices_by_uploads": (feed.top_devices_by_uploads, feed_sql.TOP_DEVICES_BY_UPLOADS),
    "duplicate_lines": (feed.duplicate_lines, feed_sql.DUPLICATE_LINES),
    "tick_collisions": (feed.tick_collisions, feed_sql.TICK_COLLISIONS),
    "connectivity_sessions": (feed.connectivity_sessions, feed_sql.CONNECTIVITY_SESSIONS),
    "silent_devices": (feed.silent_devices, feed_sql.SILENT_DEVICES),
    "migrate_legacy_ring": (ring.migrate_legacy_ring, ring_sql.MIGRATE_LEGACY_RING),
    "unroll_timeline": (ring.unroll_timeline, ring_sql.UNROLL_TIMELINE),
    "timeline_fixed_tick": (ring.timeline_fixed_tick, ring_sql.TIMELINE_FIXED_TICK),
    "slot_grid": (ring.slot_grid, ring_sql.SLOT_GRID),
    "duplicate_device_names": (ring.duplicate_device_names, ring_sql.DUPLICATE_DEVICE_NAMES),
    "registry_integrity": (ring.registry_integrity, ring_sql.REGISTRY_INTEGRITY),
    "ring_capacity": (registry.ring_capacity, registry_sql.RING_CAPACITY),
    "registration_rejects": (registry.registration_rejects, registry_sql.REGISTRATION_REJECTS),
    "assign_keys": (registry.assign_keys, registry_sql.ASSIGN_KEYS),
    "upsert_latest": (current.upsert_latest, current_sql.UPSERT_LATEST),
    "ingest_uploads": (current.ingest_uploads, current_sql.INGEST_UPLOADS),
    "expire_readings": (current.expire_readings, current_sql.INGEST_UPLOADS),
    "advance_cursors": (current.advance_cursors, current_sql.ADVANCE_CURSORS),
    "current_timeline": (current.current_timeline, current_sql.CURRENT_TIMELINE),
    "fleet_capacity_report": (current.fleet_capacity_report, current_sql.FLEET_CAPACITY_REPORT),
    "timeline_gaps": (current.timeline_gaps, current_sql.TIMELINE_GAPS),
    "timeline_drift": (current.timeline_drift, current_sql.TIMELINE_DRIFT),
    "latest_reading_per_device": (current.latest_reading_per_device, current_sql.LATEST_READING_PER_DEVICE),
    "dense_timeline": (current.dense_timeline, current_sql.DENSE_TIMELINE),
    "ingest_in_batches": (current.ingest_in_batches, current_sql.INGEST_UPLOADS),
    "register_fleet": (registry.register_fleet, registry_sql.REGISTER_FLEET),
    "register_then_ingest": (current.register_then_ingest, current_sql.REGISTER_THEN_INGEST),
    "timeline_as_of": (current.timeline_as_of, current_sql.TIMELINE_AS_OF),
}

# Jobs sorted by (devname, updatetime); rows tied on both keep no set order.
SORTED = {"current_timeline", "unroll_timeline", "timeline_fixed_tick", "timeline_as_of"}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, data_dir, name, scale):
    folder = os.path.join(data_dir, scale)
    job, sql = CASES[name]
    got = spark_rows(job(spark, folder))
    want = duck_rows(duck(folder), sql)
    assert_same_rows(got, want)
    if name in SORTED:
        keys = [(row[2], row[0]) for row in got]
        assert keys == sorted(keys, key=lambda k: (k[0].encode("utf-8"), k[1]))
