"""The whole upload step: validate, resolve, tick, upsert, expire, advance.

:func:`check_lines` gives every feed line its verdict and, when accepted, its
tick.  :func:`ingest` turns checked lines and the stored readings into the new
store.  Both are lazy; :mod:`fleetring.plans.store` materializes them as a
snapshot.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetring.functions.payload import MAX_PAYLOAD_BYTES
from fleetring.operators.devices import device_settings, resolve_devices
from fleetring.operators.store import (
    accepted_lines,
    advance_cursors,
    expire_readings,
    head_positions,
    migrate_legacy_ring,
    stored_readings,
    upsert_latest,
)
from fleetring.operators.ticks import SEGMENT_SECONDS, assign_ticks
from fleetring.operators.validate import validate_payloads
from fleetring.sources.uploads import read_uploads

LINE_COLUMNS = [
    "seq",
    "arrived_at",
    "payload",
    "devname",
    "devid",
    "reject_reason",
    "step",
    "tick",
    "rrid",
    "numrows",
    "interval_s",
]

REJECT_COLUMNS = ["seq", "arrived_at", "payload", "devname", "reject_reason"]


def resolve_lines(
    uploads: DataFrame, devices: DataFrame, settings: DataFrame, max_bytes: int | None = MAX_PAYLOAD_BYTES
) -> DataFrame:
    """Every upload with its payload verdict, device and ring settings."""
    return resolve_devices(validate_payloads(uploads, max_bytes), devices, settings)


def tick_lines(resolved: DataFrame, segment_seconds: int = SEGMENT_SECONDS) -> DataFrame:
    """Resolved lines with their tick and slot, or rejected as late."""
    return assign_ticks(resolved, segment_seconds).select(*LINE_COLUMNS)


def check_lines(
    uploads: DataFrame,
    devices: DataFrame,
    settings: DataFrame,
    max_bytes: int | None = MAX_PAYLOAD_BYTES,
    segment_seconds: int = SEGMENT_SECONDS,
) -> DataFrame:
    """Every upload with its reject reason or its tick and slot.

    ``uploads`` has ``seq, arrived_at, payload, devname`` (see
    :func:`fleetring.sources.uploads.read_uploads`).
    """
    return tick_lines(resolve_lines(uploads, devices, settings, max_bytes), segment_seconds)


def rejected_lines(lines: DataFrame) -> DataFrame:
    """The quarantine: lines with a reason, as read."""
    return lines.where(F.col("reject_reason").isNotNull()).select(*REJECT_COLUMNS)


@dataclass(frozen=True)
class Store:
    """The readings store and the cursors that date it."""

    readings: DataFrame
    cursors: DataFrame
    heads: DataFrame


def ingest(lines: DataFrame, readings: DataFrame, cursors: DataFrame, settings: DataFrame) -> Store:
    """Apply checked lines to stored readings.

    Per device and tick the newest accepted line replaces what was there;
    readings that fall out of the newest ``numrows`` ticks are dropped;
    reporting devices' cursors move to their head.
    """
    accepted = accepted_lines(lines)
    heads = head_positions(settings, accepted)
    merged = upsert_latest(readings, accepted)
    return Store(
        readings=expire_readings(merged, heads),
        cursors=advance_cursors(cursors, heads),
        heads=heads,
    )


def ingest_uploads(
    upload_lines: DataFrame,
    devices: DataFrame,
    dev_config: DataFrame,
    cursors: DataFrame,
    ring_slots: DataFrame,
    max_bytes: int | None = MAX_PAYLOAD_BYTES,
) -> tuple[Store, DataFrame]:
    """Ingest raw feed lines into the exported ring store, lazily.

    Returns the new store and the checked lines (the quarantine is
    :func:`rejected_lines` of them).
    """
    settings = device_settings(dev_config, cursors)
    lines = check_lines(read_uploads(upload_lines), devices, settings, max_bytes)
    stored = stored_readings(migrate_legacy_ring(ring_slots, settings))
    return ingest(lines, stored, cursors, settings), lines
