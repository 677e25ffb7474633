"""Dated timelines of the readings store.

A reading's time is its device's head time less the reading's distance to the
head tick in intervals.  So every new upload re-dates the older readings of
its device by the rounding of its step, exactly as a ring rebuilt from its
cursor does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetring.operators.devices import copied_if_small
from fleetring.operators.store import minus_intervals

TIMELINE_COLUMNS = ["updatetime", "datastring", "devname"]


def named_devices(devices: DataFrame) -> DataFrame:
    """Devices that have a key and a name."""
    named = devices.where(F.col("devname").isNotNull() & F.col("devid").isNotNull()).select("devid", "devname")
    return copied_if_small(named, devices)


def sort_timeline(timeline: DataFrame) -> DataFrame:
    """Order by device name (bytewise), then time."""
    return timeline.orderBy(F.col("devname").asc_nulls_last(), F.col("updatetime").asc_nulls_last())


def unroll_timeline(migrated: DataFrame, devices: DataFrame) -> DataFrame:
    """Timeline of the exported ring: migrated rows with their device name,
    one row per distinct ``(devname, updatetime, datastring)``.  A name held by
    two devices merges their rows.  Unsorted; see :func:`sort_timeline`."""
    return migrated.join(named_devices(devices), "devid").select(*TIMELINE_COLUMNS).distinct()


def timeline_fixed_tick(ring_slots: DataFrame, settings: DataFrame, devices: DataFrame, tick_s: int = 10) -> DataFrame:
    """The ring timeline with slots at or before the cursor dated in fixed
    ``tick_s``-second steps and older slots in the device's own interval, the
    dating of the legacy ring view.  Same rows as :func:`unroll_timeline`."""
    ring = (
        ring_slots.where(F.col("datastring").isNotNull() & F.col("devid").isNotNull())
        .select("devid", "rrid", "datastring")
        .distinct()
        .join(settings.select("devid", "numrows", "interval_s", "cursor_rrid", "cursor_time"), "devid")
        .where((F.col("rrid") >= 1) & (F.col("rrid") <= F.col("numrows")))
    )
    c, s = F.col("cursor_rrid"), F.col("rrid")
    updatetime = F.when(s <= c, minus_intervals(F.col("cursor_time"), c - s, F.lit(tick_s))).otherwise(
        minus_intervals(F.col("cursor_time"), c - s + F.col("numrows"), F.col("interval_s"))
    )
    return (
        ring.withColumn("updatetime", updatetime)
        .join(named_devices(devices), "devid")
        .select(*TIMELINE_COLUMNS)
        .distinct()
    )


def dated_readings(readings: DataFrame, heads: DataFrame) -> DataFrame:
    """Readings with ``updatetime`` = head time − (head tick − tick) × interval."""
    return readings.join(heads.select("devid", "head_tick", "head_time", "interval_s", "numrows"), "devid").withColumn(
        "updatetime", minus_intervals(F.col("head_time"), F.col("head_tick") - F.col("tick"), F.col("interval_s"))
    )


def current_timeline(readings: DataFrame, heads: DataFrame, devices: DataFrame) -> DataFrame:
    """Timeline of the store after ingest, unsorted and deduplicated."""
    return (
        dated_readings(readings, heads)
        .join(named_devices(devices), "devid")
        .select(*TIMELINE_COLUMNS)
        .distinct()
    )


# Rings are laid out in chunks of this many positions, each by a task of its own.
GRID_CHUNK = 65_536
# Positions that one task lays out, about.
POSITIONS_PER_TASK = 4_000_000


def empty_positions(rings: DataFrame, taken: DataFrame, start: int, column: str) -> DataFrame:
    """The rows of ``rings``, one for each position ``start .. start + numrows − 1`` that
    ``taken`` does not hold for its ``devid``, in column ``column``.

    The gaps between taken positions are found first and only then expanded, so
    that no empty position is ever shuffled.  A gap ends with its chunk, so a very
    large ring never rests on one task or one in-memory array.
    """
    rings = rings.where(F.col("numrows") >= 1)
    chunks = rings.select("devid", "numrows", F.explode(F.sequence(F.lit(0), F.expr(f"(numrows - 1) div {GRID_CHUNK}"))).alias("_chunk"))
    first = (F.col("_chunk") * GRID_CHUNK).cast("long")
    # Each chunk opens behind the position before it and closes with a mark after its last one.
    ends = F.array(first - 1, F.least(first + GRID_CHUNK, F.col("numrows").cast("long")))
    marks = chunks.select("devid", F.col("_chunk").cast("long").alias("_chunk"), F.explode(ends).alias("_at"))
    at = F.col(column).cast("long") - start
    held = taken.select("devid", F.floor(at / GRID_CHUNK).alias("_chunk"), at.alias("_at"))
    following = F.lead("_at").over(Window.partitionBy("devid", "_chunk").orderBy("_at"))
    gaps = marks.unionByName(held).withColumn("_next", following).where(F.col("_next") - F.col("_at") > 1)
    n_positions = rings.agg(F.sum(F.col("numrows").cast("long"))).first()[0] or 0
    tasks = max(rings.sparkSession.sparkContext.defaultParallelism, n_positions // POSITIONS_PER_TASK)
    gaps = gaps.join(rings, "devid").repartition(tasks)
    places = F.sequence(F.col("_at") + 1 + start, F.col("_next") - 1 + start)
    return gaps.select(*rings.columns, F.explode(places).alias(column))


def dense_timeline(readings: DataFrame, heads: DataFrame) -> DataFrame:
    """Every tick of every device's ring, newest ``numrows`` ticks, dated, with
    its reading or null.  Two stored payloads in one tick give two rows."""
    rings = heads.select("devid", "numrows", "interval_s", "head_tick", "head_time")
    held = readings.select("devid", "tick", "datastring").join(rings, "devid").withColumn("age", F.col("head_tick") - F.col("tick"))
    held = held.where((F.col("age") >= 0) & (F.col("age") < F.col("numrows")))
    empty = empty_positions(rings, held.select("devid", "age"), 0, "age").withColumn("tick", F.col("head_tick") - F.col("age"))
    return held.unionByName(empty, allowMissingColumns=True).select(
        "devid",
        "tick",
        (F.pmod(F.col("tick"), F.col("numrows")) + 1).cast("int").alias("rrid"),
        minus_intervals(F.col("head_time"), F.col("age"), F.col("interval_s")).alias("updatetime"),
        "datastring",
    )


def slot_grid(dev_config: DataFrame, ring_slots: DataFrame) -> DataFrame:
    """Every configured device's whole ring, one row per slot 1..numrows, with
    each distinct stored payload or null for an empty slot."""
    from fleetring.operators.devices import latest_config

    rings = latest_config(dev_config).select("devid", "numrows")
    stored = (
        ring_slots.where(F.col("datastring").isNotNull() & F.col("devid").isNotNull())
        .select("devid", "rrid", "datastring")
        .distinct()
        .join(rings, "devid")
        .where((F.col("rrid") >= 1) & (F.col("rrid") <= F.col("numrows")))
    )
    empty = empty_positions(rings, stored.select("devid", "rrid"), 1, "rrid")
    return stored.unionByName(empty, allowMissingColumns=True).select("devid", F.col("rrid").cast("int"), "datastring")
