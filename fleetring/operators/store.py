"""The readings store: ring export migration, upsert, retention and cursors.

Readings carry an absolute ``tick`` per device, so a reading's time follows
from its distance to the device's head tick, never from slot positions.  Every
operator returns a new DataFrame; nothing is updated in place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetring.operators.ticks import MICROS

READING_COLUMNS = ["devid", "tick", "rrid", "arrived_at", "seq", "datastring"]


def minus_intervals(time: Column, count: Column, interval_s: Column) -> Column:
    """``time`` less ``count`` intervals of ``interval_s`` seconds."""
    return F.timestamp_micros(F.unix_micros(time) - count.cast("bigint") * interval_s.cast("bigint") * MICROS)


def migrate_legacy_ring(ring_slots: DataFrame, settings: DataFrame) -> DataFrame:
    """Turn exported ring slots into readings with absolute ticks.

    Empty slots, slots of devices without config or cursor and slots outside
    1..numrows are dropped; repeated rows count once.  With cursor slot ``c``,
    slot ``s`` is ``age = pmod(c − s, N)`` ticks old, so ``tick = c − 1 − age``
    and ``updatetime`` = cursor time − age × interval.
    """
    age = F.pmod(F.col("cursor_rrid") - F.col("rrid"), F.col("numrows"))
    return (
        ring_slots.where(F.col("datastring").isNotNull() & F.col("devid").isNotNull())
        .select("devid", "rrid", "datastring")
        .distinct()
        .join(settings.select("devid", "numrows", "interval_s", "cursor_rrid", "cursor_time"), "devid")
        .where((F.col("rrid") >= 1) & (F.col("rrid") <= F.col("numrows")))
        .withColumn("_age", age)
        .select(
            "devid",
            (F.col("cursor_rrid") - 1 - F.col("_age")).alias("tick"),
            "rrid",
            "datastring",
            minus_intervals(F.col("cursor_time"), F.col("_age"), F.col("interval_s")).alias("updatetime"),
        )
    )


def stored_readings(migrated: DataFrame) -> DataFrame:
    """Migrated ring rows in the readings layout (no arrival, no feed order)."""
    return migrated.select(
        "devid",
        "tick",
        "rrid",
        F.lit(None).cast("timestamp").alias("arrived_at"),
        F.lit(None).cast("bigint").alias("seq"),
        "datastring",
    )


def accepted_lines(ticked: DataFrame) -> DataFrame:
    """Lines that received a tick."""
    return ticked.where(F.col("tick").isNotNull())


def upsert_latest(readings: DataFrame, accepted: DataFrame) -> DataFrame:
    """Merge ticked lines into readings: per device and tick the line with the
    greatest ``(arrived_at, seq)`` wins and replaces what was stored there.

    The winner is chosen by a grouped ``max_by``, which Spark pre-aggregates
    before the shuffle, so a busy device does not load a single task.
    """
    latest = (
        accepted.groupBy("devid", "tick")
        .agg(
            F.max_by(
                F.struct("rrid", "arrived_at", "seq", F.col("payload").alias("datastring")),
                F.struct("arrived_at", "seq"),
            ).alias("w")
        )
        .select("devid", "tick", "w.rrid", "w.arrived_at", "w.seq", "w.datastring")
    )
    kept = readings.join(latest.select("devid", "tick"), ["devid", "tick"], "left_anti")
    return kept.select(*READING_COLUMNS).unionByName(latest.select(*READING_COLUMNS))


def head_positions(settings: DataFrame, accepted: DataFrame) -> DataFrame:
    """Each device's head after ingest.

    ``head_tick`` is the greatest accepted tick, else the cursor's tick;
    ``head_time`` the greatest accepted arrival, else the cursor time.
    One row per device with config and cursor, with its ring settings.
    """
    moved = accepted.groupBy("devid").agg(
        F.max("tick").alias("_new_head"), F.max("arrived_at").alias("_new_time"), F.count("*").alias("n_accepted")
    )
    return (
        settings.join(moved, "devid", "left")
        .withColumn("head_tick", F.coalesce(F.col("_new_head"), F.col("base_tick")))
        .withColumn("head_time", F.coalesce(F.col("_new_time"), F.col("cursor_time")))
        .withColumn("reported", F.col("_new_head").isNotNull())
        .withColumn("n_accepted", F.coalesce(F.col("n_accepted"), F.lit(0)))
        .drop("_new_head", "_new_time")
    )


def retained(rows: DataFrame, heads: DataFrame) -> DataFrame:
    """The rows whose tick retention still covers: ``H − N < tick ≤ H`` per device."""
    rings = heads.select("devid", F.col("head_tick").alias("_head"), (F.col("head_tick") - F.col("numrows")).alias("_gone"))
    covered = (F.col("tick") > F.col("_gone")) & (F.col("tick") <= F.col("_head"))
    return rows.join(rings, "devid").where(covered).select(*rows.columns)


def expire_readings(readings: DataFrame, heads: DataFrame) -> DataFrame:
    """Keep the readings retention still covers."""
    return retained(readings, heads).select(*READING_COLUMNS)


def advance_cursors(cursors: DataFrame, heads: DataFrame) -> DataFrame:
    """Move the cursor of every reporting device to its head tick and newest
    arrival; every other cursor keeps its slot, time and tick."""
    moved = heads.where(F.col("reported")).select(
        "rrcid",
        F.col("head_tick").alias("_head"),
        (F.pmod(F.col("head_tick"), F.col("numrows")) + 1).cast("int").alias("_rrid"),
        F.col("head_time").alias("_time"),
    )
    old_head = F.col("head_tick") if "head_tick" in cursors.columns else F.col("rrid").cast("bigint") - 1
    return cursors.join(moved, "rrcid", "left").select(
        "rrcid",
        "devid",
        F.coalesce(F.col("_head"), old_head).alias("head_tick"),
        F.coalesce(F.col("_rrid"), F.col("rrid")).alias("rrid"),
        F.coalesce(F.col("_time"), F.col("updatetime")).alias("updatetime"),
    )
