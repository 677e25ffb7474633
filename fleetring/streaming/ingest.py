"""Feeds of uploads as streams, and the store they keep current."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetring import schemas
from fleetring.operators.ingest import REJECT_COLUMNS
from fleetring.sources.snapshots import save
from fleetring.sources.tables import Fleet
from fleetring.sources.uploads import FILE_LINES, number_lines, read_uploads, stream_feed_files
from fleetring.streaming.store import DerivedTable, StreamStore, keep_current


def feed_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """Raw feed rows from Parquet files under ``path`` (a folder or glob),
    read as a stream with the declared schema."""
    reader = spark.readStream.schema(schemas.UPLOAD_LINES)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


def ingest_feed(
    fleet: Fleet, feed: DataFrame, root: str, derived: tuple[DerivedTable, ...] = (), processing_time: str | None = None
) -> tuple[StreamStore, StreamingQuery]:
    """Ingest a stream of raw feed rows into a store under ``root``, in feed order."""
    store = StreamStore(feed.sparkSession, fleet, os.path.join(root, "store"), derived=derived)
    return store, keep_current(store, feed, os.path.join(root, "checkpoint"), processing_time=processing_time)


def ingest_files(
    spark: SparkSession,
    fleet: Fleet,
    path: str,
    root: str,
    arrived_at: Column | None = None,
    files_per_trigger: int | None = None,
    processing_time: str | None = None,
) -> tuple[StreamStore, StreamingQuery]:
    """Ingest collector output files, as they land under ``path``, into a store under ``root``.

    Lines count in the order in which their files arrived, whenever they are
    picked up.  See :func:`fleetring.sources.uploads.stream_feed_files`.
    """
    store = StreamStore(spark, fleet, os.path.join(root, "store"), by_arrival=True)

    def uploads(batch: DataFrame, folder: str) -> DataFrame:
        rows = batch.withColumn("row", F.monotonically_increasing_id())
        return read_uploads(number_lines(save(spark, rows, folder, "text", FILE_LINES)))

    feed = stream_feed_files(spark, path, arrived_at, files_per_trigger)
    return store, keep_current(store, feed, os.path.join(root, "checkpoint"), uploads, processing_time)


def quarantine(store: StreamStore) -> DataFrame:
    """All rejected lines of a store, late ones included, with their reason."""
    return store.lines().where("reject_reason is not null").select(*REJECT_COLUMNS)


def lines_with_fate(store: StreamStore) -> DataFrame:
    """Every line of a store with its tick or reject reason, and ``kept``: whether it
    is the reading that the ring holds for its tick."""
    held = store.readings().where("seq is not null").select("devid", "tick", "arrived_at", "seq", F.lit(True).alias("held"))
    lines = store.lines().join(held, ["devid", "tick", "arrived_at", "seq"], "left")
    return lines.select("arrived_at", "payload", "devname", "devid", "tick", "reject_reason", F.col("held").isNotNull().alias("kept"))
