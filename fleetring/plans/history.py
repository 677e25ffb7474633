"""Jobs over the history of measurements.

The history of a folder's feed is a table beside the snapshot of its ingest.  Each
job first adds what the history lacks, which is nothing from the second job on.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from fleetring.operators import air_index, alignment, humidity, profiles, series
from fleetring.operators.archive import add_to_archive, read_archive
from fleetring.operators.history import add_to_history
from fleetring.plans.store import ingest_folder
from fleetring.session import new_folder


def measurement_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every measurement of the accepted uploads, dated by its arrival."""
    snap = ingest_folder(spark, folder)
    return add_to_history(snap.accepted(), os.path.join(snap.path, "history"))


def measurement_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements far out of their series' range of the day before."""
    return series.measurement_spikes(measurement_history(spark, folder))


def stuck_sensors(spark: SparkSession, folder: str) -> DataFrame:
    """The longest run of unchanged measurements in each series."""
    return series.stuck_sensors(measurement_history(spark, folder))


def particle_index_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Each device's air quality index by day, from its dust readings."""
    return air_index.particle_index_daily(measurement_history(spark, folder))


def measurement_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly, daily and monthly summaries of every series, each within its retention."""
    archive = new_folder(spark, "archive")
    add_to_archive(spark, ingest_folder(spark, folder).accepted(), measurement_history(spark, folder), archive)
    return read_archive(spark, archive)


def weekly_metric_profile(spark: SparkSession, folder: str) -> DataFrame:
    """What each metric looked like over the week before each day, from daily sketches."""
    summaries = os.path.join(ingest_folder(spark, folder).path, "daily_summaries")
    return profiles.weekly_profile(profiles.add_daily_summaries(measurement_history(spark, folder), summaries))


def corrected_fine_dust(spark: SparkSession, folder: str) -> DataFrame:
    """Fine dust readings corrected for the humidity measured nearest in time."""
    return humidity.corrected_fine_dust(measurement_history(spark, folder))


def device_clock_times(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements dated by their device's own running clock."""
    return alignment.device_clock_times(measurement_history(spark, folder))


def aligned_series(spark: SparkSession, folder: str) -> DataFrame:
    """Every series of measurements on one five-minute grid."""
    return alignment.aligned_series(measurement_history(spark, folder))
