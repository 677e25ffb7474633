"""Reports on the readings store after an ingest: fill, gaps, drift, losses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetring.functions.time import seconds_between
from fleetring.operators.store import minus_intervals


def _time_of(tick: str) -> Column:
    return minus_intervals(F.col("head_time"), F.col("head_tick") - F.col(tick), F.col("interval_s"))


def fleet_capacity_report(readings: DataFrame, heads: DataFrame) -> DataFrame:
    """Per device: capacity, retained ticks, fill ratio and the time span covered."""
    kept = readings.groupBy("devid").agg(
        F.count_distinct("tick").alias("retained"), F.min("tick").alias("_lo"), F.max("tick").alias("_hi")
    )
    return heads.join(kept, "devid", "left").select(
        "devid",
        "numrows",
        F.coalesce(F.col("retained"), F.lit(0)).cast("bigint").alias("retained"),
        (F.coalesce(F.col("retained"), F.lit(0)) / F.col("numrows")).cast("double").alias("fill_ratio"),
        _time_of("_lo").alias("oldest"),
        _time_of("_hi").alias("newest"),
    )


def timeline_gaps(readings: DataFrame, heads: DataFrame) -> DataFrame:
    """Runs of empty ticks between consecutive retained readings per device.

    The scan per device is bounded by the device's ring capacity.
    """
    ticks = readings.select("devid", "tick").distinct()
    w = Window.partitionBy("devid").orderBy("tick")
    pairs = ticks.withColumn("_prev", F.lag("tick").over(w)).where(F.col("tick") - F.col("_prev") > 1)
    return pairs.join(heads.select("devid", "head_tick", "head_time", "interval_s"), "devid").select(
        "devid",
        (F.col("_prev") + 1).alias("gap_start_tick"),
        (F.col("tick") - 1).alias("gap_end_tick"),
        (F.col("tick") - F.col("_prev") - 1).alias("missing"),
        minus_intervals(F.col("head_time"), F.col("head_tick") - F.col("_prev") - 1, F.col("interval_s")).alias("gap_from"),
        minus_intervals(F.col("head_time"), F.col("head_tick") - F.col("tick") + 1, F.col("interval_s")).alias("gap_to"),
    )


def timeline_drift(readings: DataFrame, heads: DataFrame) -> DataFrame:
    """How far each uploaded reading's rebuilt time lies from its arrival."""
    dated = readings.where(F.col("arrived_at").isNotNull()).join(
        heads.select("devid", "head_tick", "head_time", "interval_s"), "devid"
    )
    return dated.select(
        "devid", "tick", "arrived_at", _time_of("tick").alias("updatetime")
    ).withColumn("drift_s", seconds_between(F.col("updatetime"), F.col("arrived_at")))


def retention_losses(migrated: DataFrame, accepted: DataFrame, readings: DataFrame) -> DataFrame:
    """Per device, how many new ticks and stored rows retention discarded."""
    new_ticks = accepted.select("devid", "tick").distinct()
    new_counts = new_ticks.groupBy("devid").agg(F.count("*").alias("new_ticks"))
    kept_new = readings.where(F.col("seq").isNotNull()).groupBy("devid").agg(F.count_distinct("tick").alias("new_kept"))
    stored = migrated.select("devid", "tick", "datastring")
    replaced = stored.join(new_ticks, ["devid", "tick"], "left_semi")
    survived = stored.join(
        readings.where(F.col("seq").isNull()).select("devid", "tick", "datastring"), ["devid", "tick", "datastring"], "left_semi"
    )
    stored_counts = stored.groupBy("devid").agg(F.count("*").alias("stored_rows"))
    replaced_counts = replaced.groupBy("devid").agg(F.count("*").alias("stored_replaced"))
    survived_counts = survived.groupBy("devid").agg(F.count("*").alias("_survived"))
    devices = new_counts.select("devid").unionByName(stored_counts.select("devid")).distinct()
    joined = (
        devices.join(new_counts, "devid", "left")
        .join(kept_new, "devid", "left")
        .join(stored_counts, "devid", "left")
        .join(replaced_counts, "devid", "left")
        .join(survived_counts, "devid", "left")
    )
    return joined.select(
        "devid",
        _zero_if_null("new_ticks").alias("new_ticks"),
        _zero_if_null("new_kept").alias("new_kept"),
        (_zero_if_null("new_ticks") - _zero_if_null("new_kept")).alias("new_expired"),
        _zero_if_null("stored_rows").alias("stored_rows"),
        _zero_if_null("stored_replaced").alias("stored_replaced"),
        (_zero_if_null("stored_rows") - _zero_if_null("stored_replaced") - _zero_if_null("_survived")).alias("stored_expired"),
    )


def _zero_if_null(column: str) -> Column:
    return F.coalesce(F.col(column), F.lit(0)).cast("bigint")


def latest_reading_per_device(timeline: DataFrame) -> DataFrame:
    """Each device name's newest timeline row (bytewise greatest payload on ties)."""
    return timeline.groupBy("devname").agg(
        F.max("updatetime").alias("updatetime"),
        F.max_by("datastring", F.struct("updatetime", "datastring")).alias("datastring"),
        F.count("*").alias("n_readings"),
    )
