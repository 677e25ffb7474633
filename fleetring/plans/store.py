"""Ingest jobs that publish the store as snapshots.

:func:`ingest_snapshot` runs the upload step once and writes, into a new
snapshot folder, the checked feed, the quarantine, the readings, the advanced
cursors and each device's head.  Reports read those tables back, so the
expensive part (JSON validation and the tick scan) runs once per snapshot and
a lost executor only costs the tasks of the stage it was running.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetring import schemas
from fleetring.operators.devices import copied_if_small, device_settings
from fleetring.operators.ingest import rejected_lines, resolve_lines, tick_lines
from fleetring.operators.store import (
    accepted_lines,
    advance_cursors,
    expire_readings,
    head_positions,
    migrate_legacy_ring,
    retained,
    stored_readings,
    upsert_latest,
)
from fleetring.session import new_folder
from fleetring.sources.snapshots import read_table, save
from fleetring.sources.tables import Fleet, load_fleet, spread
from fleetring.sources.uploads import read_uploads


@dataclass(frozen=True)
class Snapshot:
    """The store after one ingest, read back from its snapshot folder."""

    path: str
    lines: DataFrame
    rejects: DataFrame
    readings: DataFrame
    cursors: DataFrame
    heads: DataFrame
    devices: DataFrame
    dev_config: DataFrame

    def accepted(self) -> DataFrame:
        return self.lines.where(F.col("tick").isNotNull())


def write_lines(spark: SparkSession, fleet: Fleet, folder: str, uploads: DataFrame | None = None) -> DataFrame:
    """Check every line of the feed and publish it with its tick or reject reason."""
    settings = device_settings(fleet.dev_config, fleet.cursors)
    uploads = uploads if uploads is not None else read_uploads(spread(fleet.upload_lines))
    # The tick scan reads the resolved lines several times; writing them first
    # validates every payload only once.
    resolved = resolve_lines(uploads, fleet.devices, settings)
    resolved = save(spark, resolved, folder, "resolved", resolved.schema)
    return save(spark, tick_lines(resolved), folder, "lines", schemas.CHECKED_LINES)


def ingest_snapshot(
    spark: SparkSession,
    fleet: Fleet,
    folder: str | None = None,
    stored: DataFrame | None = None,
    uploads: DataFrame | None = None,
    lines: DataFrame | None = None,
) -> Snapshot:
    """Ingest the fleet's feed into its stored readings and publish the result.

    ``stored`` defaults to the fleet's ring export migrated to readings and
    ``uploads`` to the fleet's whole feed as read by
    :func:`fleetring.sources.uploads.read_uploads`.  ``folder`` defaults to a
    new folder under the session's shared checkpoint folder; ``lines`` are its
    checked lines if :func:`write_lines` has published them there.
    """
    folder = folder or new_folder(spark, "snapshots")
    settings = device_settings(fleet.dev_config, fleet.cursors)
    lines = lines if lines is not None else write_lines(spark, fleet, folder, uploads)
    if stored is None:
        stored = stored_readings(migrate_legacy_ring(fleet.ring_slots, settings))
    accepted = accepted_lines(lines)
    heads = copied_if_small(save(spark, head_positions(settings, accepted), folder, "heads", schemas.HEADS))
    # What retention drops is known by now and never reaches the merge's shuffle.
    readings = upsert_latest(expire_readings(stored, heads), retained(accepted, heads))
    return Snapshot(
        path=folder,
        lines=lines,
        rejects=save(spark, rejected_lines(lines), folder, "rejects", schemas.UPLOAD_REJECTS),
        readings=save(spark, readings, folder, "readings", schemas.READINGS),
        cursors=save(spark, advance_cursors(fleet.cursors, heads), folder, "cursors", schemas.HEAD_CURSORS),
        heads=heads,
        devices=fleet.devices,
        dev_config=fleet.dev_config,
    )


def open_snapshot(spark: SparkSession, fleet: Fleet, folder: str) -> Snapshot:
    """A published snapshot of the fleet's feed, read with the given session."""
    return Snapshot(
        path=folder,
        lines=read_table(spark, folder, "lines", schemas.CHECKED_LINES),
        rejects=read_table(spark, folder, "rejects", schemas.UPLOAD_REJECTS),
        readings=read_table(spark, folder, "readings", schemas.READINGS),
        cursors=read_table(spark, folder, "cursors", schemas.HEAD_CURSORS),
        heads=copied_if_small(read_table(spark, folder, "heads", schemas.HEADS)),
        devices=fleet.devices,
        dev_config=fleet.dev_config,
    )


# Folders of the snapshots published by this application, by their inputs, and of
# those that so far have the checked lines alone.
_PUBLISHED: dict[tuple, str] = {}
_CHECKED: dict[tuple, str] = {}


def _file_system(spark: SparkSession, folder: str) -> tuple:
    """The Hadoop path of a folder and its file system."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    return path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def input_fingerprint(spark: SparkSession, folder: str) -> tuple:
    """Path, length and modification time of every file of the six tables."""
    entries = []
    for name in schemas.SOURCE_TABLES:
        path, fs = _file_system(spark, f"{folder.rstrip('/')}/{name}.parquet")
        files = fs.listFiles(path, True)
        while files.hasNext():
            status = files.next()
            entries.append((status.getPath().toString(), status.getLen(), status.getModificationTime()))
    return tuple(sorted(entries))


def _existing(spark: SparkSession, published: dict[tuple, str], key: tuple) -> str | None:
    """The folder published for some inputs, if it is still there."""
    if key in published:
        path, fs = _file_system(spark, published[key])
        if fs.exists(path):
            return published[key]
    return None


def _key(spark: SparkSession, folder: str) -> tuple:
    return spark.sparkContext.applicationId, folder, input_fingerprint(spark, folder)


def checked_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The folder's feed with ticks and reject reasons, without touching the ring.

    An ingest of the same files goes on from these lines."""
    key = _key(spark, folder)
    path = _existing(spark, _PUBLISHED, key) or _existing(spark, _CHECKED, key)
    if path:
        return read_table(spark, path, "lines", schemas.CHECKED_LINES)
    path = new_folder(spark, "snapshots")
    lines = write_lines(spark, load_fleet(spark, folder), path)
    _CHECKED[key] = path
    return lines


def ingest_folder(spark: SparkSession, folder: str) -> Snapshot:
    """The store after ingesting the whole feed of a folder of fleet tables.

    A snapshot is immutable, so one that this application published from the
    very same input files is opened again instead of ingesting twice, as long
    as its folder exists.
    """
    key = _key(spark, folder)
    fleet = load_fleet(spark, folder)
    if path := _existing(spark, _PUBLISHED, key):
        return open_snapshot(spark, fleet, path)
    lines, path = checked_lines(spark, folder), _CHECKED.pop(key)
    snap = ingest_snapshot(spark, fleet, path, lines=lines)
    _PUBLISHED[key] = snap.path
    return snap


def feed_days(upload_lines: DataFrame) -> list[dt.date]:
    """The UTC days present in the feed, in order (one small row per day)."""
    days = upload_lines.select(F.to_date("received_at").alias("day")).distinct().orderBy("day")
    return [row.day for row in days.collect()]


def ingest_in_days(spark: SparkSession, fleet: Fleet, root: str | None = None) -> list[Snapshot]:
    """Ingest the feed day by day, each day against the previous day's
    snapshot (the ring export before the first), one snapshot per day."""
    root = root or new_folder(spark, "daily")
    snapshots: list[Snapshot] = []
    current = fleet
    stored = None
    for day in feed_days(fleet.upload_lines):
        start = dt.datetime.combine(day, dt.time(), tzinfo=dt.timezone.utc)
        end = start + dt.timedelta(days=1)
        day_lines = fleet.upload_lines.where((F.col("received_at") >= F.lit(start)) & (F.col("received_at") < F.lit(end)))
        snap = ingest_snapshot(
            spark,
            current.with_tables(upload_lines=day_lines),
            folder=f"{root}/{day.isoformat()}",
            stored=stored,
        )
        snapshots.append(snap)
        current = current.with_tables(cursors=snap.cursors)
        stored = snap.readings
    return snapshots
