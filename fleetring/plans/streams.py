"""Streaming jobs run to completion over a folder's feed.

Each job starts its streams with an available-now trigger, waits for them to
drain the feed and returns the final table.  Checkpoints and sinks live in a
new folder under the session's shared folder.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetring import schemas
from fleetring.operators import metrics as M
from fleetring.operators import status as S
from fleetring.operators import timeline as T
from fleetring.session import new_folder
from fleetring.sources.tables import load_fleet
from fleetring.streaming import ingest as SI
from fleetring.streaming import reports as SR
from fleetring.streaming.store import DerivedTable, StreamStore


# Feed files per micro-batch: bounds the work that a stop can lose when a
# stream catches up on a large backlog.  It does not change any ingest result.
FILES_PER_TRIGGER = 100


def feed_glob(folder: str) -> str:
    """The feed files of a folder of fleet tables."""
    return os.path.join(folder, "upload_lines*.parquet")


def run_ingest(
    spark: SparkSession, folder: str, derived: tuple[DerivedTable, ...] = (), files_per_trigger: int | None = FILES_PER_TRIGGER
) -> StreamStore:
    """Run the ingest stream over the folder's feed; the store it leaves."""
    fleet = load_fleet(spark, folder)
    feed = SI.feed_stream(spark, feed_glob(folder), files_per_trigger)
    store, query = SI.ingest_feed(fleet, feed, new_folder(spark, "streams"), derived)
    query.awaitTermination()
    return store


def stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Readings after ingesting the feed as a stream."""
    return run_ingest(spark, folder).readings()


def ingest_collector_files(spark: SparkSession, folder: str, files: str, arrived_at: Column | None = None) -> DataFrame:
    """Every line of the collectors' text files with its device, tick or reject reason,
    and whether the ring still holds it."""
    fleet = load_fleet(spark, folder)
    store, query = SI.ingest_files(spark, fleet, files, new_folder(spark, "streams"), arrived_at, FILES_PER_TRIGGER)
    query.awaitTermination()
    return SI.lines_with_fate(store)


def stream_upload_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Lines per device name in closed 5-minute windows of the live feed."""
    root = new_folder(spark, "streams")
    out = os.path.join(root, "counts")
    query = SR.upload_counts_stream(
        SI.feed_stream(spark, feed_glob(folder), FILES_PER_TRIGGER), out, os.path.join(root, "checkpoint")
    )
    query.awaitTermination()
    return spark.read.schema(SR.COUNTS_SCHEMA).parquet(out)


def _timeline(readings: DataFrame, state: DataFrame, devices: DataFrame) -> DataFrame:
    return T.current_timeline(readings, state, devices)


METRICS = DerivedTable("metrics", schemas.METRICS, lambda *store: M.metrics(_timeline(*store)))
STATUS_EVENTS = DerivedTable("status_events", schemas.STATUS_EVENTS, lambda *store: S.status_events(_timeline(*store)))


def stream_device_last_seen(spark: SparkSession, folder: str) -> DataFrame:
    """Each device's accepted count and newest line, from the state the ingest stream keeps."""
    seen = run_ingest(spark, folder).state().where("reported")
    return seen.select("devid", "n_accepted", F.col("head_time").alias("last_arrived_at"), "last_seq", "last_status")


def stream_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """The metrics table, refreshed by every micro-batch of the ingest stream for its devices."""
    return M.sort_metrics(run_ingest(spark, folder, (METRICS,)).table("metrics"))


def stream_status_events(spark: SparkSession, folder: str) -> DataFrame:
    """The status events, refreshed by every micro-batch of the ingest stream for its devices."""
    return S.sort_events(run_ingest(spark, folder, (STATUS_EVENTS,)).table("status_events"))
