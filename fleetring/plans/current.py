"""Jobs over the store after the whole feed is ingested.

Each job ingests the folder's feed into a new snapshot (see
:func:`fleetring.plans.store.ingest_snapshot`) and reports from the tables
read back from it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetring import schemas
from fleetring.operators import metric_reports as MR
from fleetring.operators import metrics as M
from fleetring.operators import ring_reports as RR
from fleetring.operators import state_reports as SR
from fleetring.operators import status as S
from fleetring.operators import store as R
from fleetring.operators import timeline as T
from fleetring.operators.devices import device_settings
from fleetring.plans.store import Snapshot, ingest_folder, ingest_in_days, ingest_snapshot
from fleetring.session import new_folder
from fleetring.sources import snapshots as snap_io
from fleetring.sources.tables import load_fleet

# Moment of the past dashboard view rebuilt by timeline_as_of.
AS_OF = dt.datetime(2025, 6, 9, tzinfo=dt.timezone.utc)

def timeline_of(snap: Snapshot) -> DataFrame:
    """The unsorted, deduplicated timeline of a snapshot."""
    return T.current_timeline(snap.readings, snap.heads, snap.devices)


def events_of(snap: Snapshot) -> DataFrame:
    """Status events of a snapshot's timeline, unsorted."""
    return S.status_events(timeline_of(snap))


def metrics_of(snap: Snapshot) -> DataFrame:
    """The metrics table of a snapshot's timeline, unsorted."""
    return M.metrics(timeline_of(snap))


# Steps of the upload pipeline, over the published snapshot.


def upsert_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Stored readings merged with the newest line of each tick, before retention,
    published as a table of the snapshot."""
    fleet = load_fleet(spark, folder)
    snap = ingest_folder(spark, folder)
    stored = R.stored_readings(R.migrate_legacy_ring(fleet.ring_slots, device_settings(fleet.dev_config, fleet.cursors)))
    merged = R.upsert_latest(stored, snap.accepted())
    return snap_io.save(spark, merged, new_folder(spark, "merged"), "readings", schemas.READINGS)


def expire_readings(spark: SparkSession, folder: str) -> DataFrame:
    """The readings retention keeps: the store of an ingest."""
    return ingest_folder(spark, folder).readings


def ingest_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the whole feed into the ring store; the new readings."""
    return ingest_folder(spark, folder).readings


def advance_cursors(spark: SparkSession, folder: str) -> DataFrame:
    """Cursors after ingest, written with the readings in one snapshot."""
    return ingest_folder(spark, folder).cursors


def ingest_in_batches(spark: SparkSession, folder: str) -> DataFrame:
    """The readings after ingesting the feed one UTC day at a time."""
    fleet = load_fleet(spark, folder)
    days = ingest_in_days(spark, fleet)
    if not days:
        settings = device_settings(fleet.dev_config, fleet.cursors)
        return R.stored_readings(R.migrate_legacy_ring(fleet.ring_slots, settings))
    return days[-1].readings


def register_then_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Register pending devices, then ingest the feed against the new registry."""
    from fleetring.plans.registry import register_snapshot

    fleet = load_fleet(spark, folder)
    reg = register_snapshot(spark, fleet)
    settings = device_settings(fleet.dev_config, fleet.cursors)
    stored = R.stored_readings(R.migrate_legacy_ring(fleet.ring_slots, settings))
    registered = fleet.with_tables(devices=reg.devices, dev_config=reg.dev_config, cursors=reg.cursors)
    return ingest_snapshot(spark, registered, stored=stored).readings


# Timelines.


def current_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """The dated timeline after ingest, sorted by device and time."""
    return T.sort_timeline(timeline_of(ingest_folder(spark, folder)))


def dense_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Every tick of every ring after ingest, dated, with its reading or null."""
    snap = ingest_folder(spark, folder)
    return T.dense_timeline(snap.readings, snap.heads)


def timeline_as_of(spark: SparkSession, folder: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """The timeline a dashboard showed at ``as_of``: only lines received by then."""
    fleet = load_fleet(spark, folder)
    past = fleet.with_tables(upload_lines=fleet.upload_lines.where(F.col("received_at") <= F.lit(as_of)))
    return T.sort_timeline(timeline_of(ingest_snapshot(spark, past)))


def uploads_to_status_events(spark: SparkSession, folder: str) -> DataFrame:
    """From the raw feed to condition intervals, sorted by device and start;
    also registers them as the view ``status_events``."""
    events = S.sort_events(events_of(ingest_folder(spark, folder)))
    events.createOrReplaceTempView("status_events")
    return events


def uploads_to_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """From the raw feed to the metrics table, written to the snapshot."""
    snap = ingest_folder(spark, folder)
    table = snap_io.save(spark, metrics_of(snap), new_folder(spark, "metrics"), "metrics", schemas.METRICS)
    return M.sort_metrics(table)


# Store reports.


def fleet_capacity_report(spark: SparkSession, folder: str) -> DataFrame:
    """How full each ring is after ingest and which span it covers."""
    snap = ingest_folder(spark, folder)
    return RR.fleet_capacity_report(snap.readings, snap.heads)


def timeline_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of empty ticks between retained readings."""
    snap = ingest_folder(spark, folder)
    return RR.timeline_gaps(snap.readings, snap.heads)


def timeline_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuilt time against true arrival for every uploaded reading."""
    snap = ingest_folder(spark, folder)
    return RR.timeline_drift(snap.readings, snap.heads)


def retention_losses(spark: SparkSession, folder: str) -> DataFrame:
    """New ticks and stored rows that retention discarded, per device."""
    fleet = load_fleet(spark, folder)
    snap = ingest_folder(spark, folder)
    migrated = R.migrate_legacy_ring(fleet.ring_slots, device_settings(fleet.dev_config, fleet.cursors))
    return RR.retention_losses(migrated, snap.accepted(), snap.readings)


def latest_reading_per_device(spark: SparkSession, folder: str) -> DataFrame:
    """Each device's newest retained reading."""
    return RR.latest_reading_per_device(timeline_of(ingest_folder(spark, folder)))


def device_health_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One row per registered device: setup, feed volume, rejects, last upload,
    ring fill and open conditions."""
    from fleetring.operators.devices import latest_cursor

    snap = ingest_folder(spark, folder)
    fleet_devices = snap.devices.select("devid", "devname")
    configs = snap.dev_config.where(F.col("devid").isNotNull()).select("devid").distinct().withColumn("has_config", F.lit(True))
    fleet = load_fleet(spark, folder)
    cursor = latest_cursor(fleet.cursors).select("devid", "cursor_time").withColumn("has_cursor", F.lit(True))
    line_counts = (
        snap.lines.where(F.col("devid").isNotNull())
        .groupBy("devid")
        .agg(
            F.count("*").alias("n_lines"),
            F.count(F.when(F.col("reject_reason").isin("empty_payload", "too_large", "invalid_json", "late"), 1)).alias("n_rejected"),
            F.max(F.when(F.col("tick").isNotNull(), F.col("arrived_at"))).alias("_last_accepted"),
        )
    )
    capacity = RR.fleet_capacity_report(snap.readings, snap.heads).select("devid", "retained", "fill_ratio")
    open_counts = (
        events_of(snap).where(F.col("end_time").isNull()).groupBy("devname").agg(F.count("*").alias("n_open"))
    )
    joined = (
        fleet_devices.join(configs, "devid", "left")
        .join(cursor, "devid", "left")
        .join(line_counts, "devid", "left")
        .join(capacity, "devid", "left")
        .join(open_counts, "devname", "left")
    )
    return joined.select(
        "devid",
        "devname",
        F.coalesce("has_config", F.lit(False)).alias("has_config"),
        F.coalesce("has_cursor", F.lit(False)).alias("has_cursor"),
        F.coalesce("n_lines", F.lit(0)).cast("bigint").alias("n_lines"),
        F.coalesce("n_rejected", F.lit(0)).cast("bigint").alias("n_rejected"),
        F.when(F.col("has_cursor"), F.coalesce("_last_accepted", "cursor_time")).alias("last_seen"),
        "retained",
        "fill_ratio",
        F.coalesce("n_open", F.lit(0)).cast("bigint").alias("n_open"),
    )


# Metric reports.


def metric_cast_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements whose timestamp or value cannot be typed."""
    return M.metric_cast_failures(timeline_of(ingest_folder(spark, folder)))


def metric_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Which metrics each device reports, with units, counts and first and last time."""
    return MR.metric_catalog(metrics_of(ingest_folder(spark, folder)))


def unit_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Metrics the fleet reports under more than one unit."""
    return MR.unit_conflicts(metrics_of(ingest_folder(spark, folder)))


def latest_metric_values(spark: SparkSession, folder: str) -> DataFrame:
    """The newest value of every metric on every device."""
    return MR.latest_metric_values(metrics_of(ingest_folder(spark, folder)))


def metric_hourly_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly statistics per device, sensor, metric and unit."""
    return MR.metric_hourly_rollup(metrics_of(ingest_folder(spark, folder)))


def fleet_metric_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly fleet statistics per sensor, metric and unit."""
    return MR.fleet_metric_hourly(metrics_of(ingest_folder(spark, folder)))


def approx_metric_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quartiles and 95th percentile per sensor, metric and unit."""
    return MR.approx_metric_quantiles(metrics_of(ingest_folder(spark, folder)))


def metrics_during_states(spark: SparkSession, folder: str) -> DataFrame:
    """Mean of each metric while each condition is active and while it is not."""
    return MR.metrics_during_states(timeline_of(ingest_folder(spark, folder)))


def sensor_dropouts(spark: SparkSession, folder: str) -> DataFrame:
    """Sensors missing from a device's newest readings after ingest."""
    return MR.sensor_dropouts(timeline_of(ingest_folder(spark, folder)))


# Condition reports.


def state_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Time each device spent in each condition, from closed intervals."""
    return SR.state_durations(events_of(ingest_folder(spark, folder)))


def open_states(spark: SparkSession, folder: str) -> DataFrame:
    """Conditions still active at the end of the data, with their age."""
    snap = ingest_folder(spark, folder)
    return SR.open_states(events_of(snap), timeline_of(snap))


def state_time_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Time spent in each condition per UTC day."""
    return SR.state_time_daily(events_of(ingest_folder(spark, folder)))


def concurrent_state_peaks(spark: SparkSession, folder: str) -> DataFrame:
    """The most devices in each condition at once, and when that first happened."""
    return SR.concurrent_state_peaks(events_of(ingest_folder(spark, folder)))


def status_word_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """How often each status word occurs per device."""
    return SR.status_word_histogram(timeline_of(ingest_folder(spark, folder)))


def mask_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """The status mask definitions each device sends over time."""
    return SR.mask_catalog(timeline_of(ingest_folder(spark, folder)))


# Publishing.


def snapshot_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Write devices, config, cursors and readings into a new snapshot folder,
    load them with declared schemas and count their rows."""
    snap = ingest_folder(spark, folder)
    out = new_folder(spark, "published")
    tables = {
        "devices": (snap.devices, schemas.DEVICES),
        "config": (snap.dev_config, schemas.DEV_CONFIG),
        "cursors": (snap.cursors, schemas.HEAD_CURSORS),
        "readings": (snap.readings, schemas.READINGS),
    }
    counts = None
    for name, (df, schema) in tables.items():
        loaded = snap_io.save(spark, df, out, name, schema)
        row = loaded.agg(F.count("*").alias("n_rows")).select(F.lit(name).alias("table_name"), "n_rows")
        counts = row if counts is None else counts.unionByName(row)
    return counts


def export_ring(spark: SparkSession, folder: str) -> DataFrame:
    """The ingested store in the legacy ring layout, written with its cursors."""
    snap = ingest_folder(spark, folder)
    out = new_folder(spark, "ring_export")
    snap_io.save(spark, snap.cursors.select("rrcid", "rrid", "devid", "updatetime"), out, "cursors", schemas.CURSORS)
    return snap_io.save(spark, snap.readings.select("rrid", "devid", "datastring"), out, "ring_slots", schemas.RING_SLOTS).select(
        "devid", "rrid", "datastring"
    )


VIEW_NAMES = ("timeline", "metrics", "status_events")


def register_views(spark: SparkSession, snap: Snapshot) -> dict[str, DataFrame]:
    """Expose the timeline, metrics and status events of a snapshot as SQL
    views, replacing older definitions."""
    views = {"timeline": T.sort_timeline(timeline_of(snap)), "metrics": metrics_of(snap), "status_events": events_of(snap)}
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return views


def publish_sql_views(spark: SparkSession, folder: str) -> DataFrame:
    """Register the three views and count the rows SQL returns from each."""
    register_views(spark, ingest_folder(spark, folder))
    counts = [spark.sql(f"SELECT '{name}' AS view_name, count(*) AS n_rows FROM {name}") for name in VIEW_NAMES]
    result = counts[0]
    for part in counts[1:]:
        result = result.unionByName(part)
    return result
