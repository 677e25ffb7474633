"""Jobs over the exported ring store and registry, before any ingest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetring.operators import devices as D
from fleetring.operators import metrics as M
from fleetring.operators import status as S
from fleetring.operators import store as R
from fleetring.operators import timeline as T
from fleetring.session import new_folder
from fleetring.sources.snapshots import save
from fleetring.sources.tables import load_fleet


def _ring_timeline(spark: SparkSession, folder: str) -> DataFrame:
    fleet = load_fleet(spark, folder)
    settings = D.device_settings(fleet.dev_config, fleet.cursors)
    return T.unroll_timeline(R.migrate_legacy_ring(fleet.ring_slots, settings), fleet.devices)


def migrate_legacy_ring(spark: SparkSession, folder: str) -> DataFrame:
    """The ring export as readings with absolute ticks and dates, written as a new table."""
    fleet = load_fleet(spark, folder)
    readings = R.migrate_legacy_ring(fleet.ring_slots, D.device_settings(fleet.dev_config, fleet.cursors))
    return save(spark, readings, new_folder(spark, "migrated"), "readings", readings.schema)


def unroll_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """The dated timeline of the ring export, sorted by device and time."""
    return T.sort_timeline(_ring_timeline(spark, folder))


def timeline_fixed_tick(spark: SparkSession, folder: str) -> DataFrame:
    """The ring timeline dated as the legacy view did (10 s before the cursor)."""
    fleet = load_fleet(spark, folder)
    settings = D.device_settings(fleet.dev_config, fleet.cursors)
    return T.sort_timeline(T.timeline_fixed_tick(fleet.ring_slots, settings, fleet.devices))


def slot_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Every configured device's whole ring, one row per slot and payload."""
    fleet = load_fleet(spark, folder)
    return T.slot_grid(fleet.dev_config, fleet.ring_slots)


def metrics(spark: SparkSession, folder: str) -> DataFrame:
    """The metrics view of the ring timeline, sorted."""
    return M.sort_metrics(M.metrics(_ring_timeline(spark, folder)))


def explode_sensors(spark: SparkSession, folder: str) -> DataFrame:
    """Each sensor block of every ring timeline payload."""
    return M.explode_sensors(_ring_timeline(spark, folder))


def explode_masks(spark: SparkSession, folder: str) -> DataFrame:
    """One status sample per named mask of every ring timeline payload."""
    return S.explode_masks(_ring_timeline(spark, folder))


def flag_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Status samples flagged active or not."""
    return S.flag_activity(S.explode_masks(_ring_timeline(spark, folder)))


def detect_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Status samples with rising and falling edge flags per device and state."""
    return S.detect_edges(S.flag_activity(S.explode_masks(_ring_timeline(spark, folder))))


def pair_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Each rise paired with the first later fall of its device and state."""
    edges = S.detect_edges(S.flag_activity(S.explode_masks(_ring_timeline(spark, folder))))
    return S.pair_edges(edges).select("devname", "state", "start_time", "end_time", "status")


def status_events(spark: SparkSession, folder: str) -> DataFrame:
    """Condition intervals of the ring timeline, sorted by device and start."""
    return S.sort_events(S.status_events(_ring_timeline(spark, folder)))


def status_events_global_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Condition intervals with edges compared across all devices of a state,
    as the legacy dashboard view computed them."""
    return S.sort_events(S.status_events(_ring_timeline(spark, folder), per_device=False))


def registry_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Half-finished registrations, dangling device keys and slots outside rings."""
    from fleetring.operators.registry import registry_integrity as audit

    fleet = load_fleet(spark, folder)
    return audit(fleet.devices, fleet.dev_config, fleet.cursors, fleet.ring_slots)


def duplicate_device_names(spark: SparkSession, folder: str) -> DataFrame:
    """Device names held by more than one device."""
    from fleetring.operators.registry import duplicate_device_names as dups

    return dups(load_fleet(spark, folder).devices)
