"""Turn status bit fields into condition intervals.

Each payload carries ``status`` (a 64-bit word) and ``status masks`` (state
name to mask).  A state is active when its mask shares a bit with the status,
tested as a signed 64-bit value greater than zero.  Per device and state, a
rise is an active sample after an inactive one and a fall the reverse; each
rise ends at the earliest later fall.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetring.functions import payload as P
from fleetring.operators.metrics import payload_items

# Order of the samples of one state: time, then active, then status, nulls first.
SAMPLE_ORDER = ("updatetime", "active", "status")


class StatusCastFailure(ValueError):
    """Raised by a strict run when a status word or mask cannot be read."""


def status_cast_failures(timeline: DataFrame) -> DataFrame:
    """Payload elements whose ``status masks`` is present but not an object,
    or whose status or a mask is present but not a 64-bit integer."""
    items = payload_items(timeline)
    masks = P.field(F.col("item"), "status masks")
    status = P.field(F.col("item"), "status")
    entries = F.map_values(P.variant_map(F.col("item"), "status masks"))
    bad_mask = F.exists(
        F.coalesce(entries, F.array().cast("array<variant>")),
        lambda v: ~F.is_variant_null(v) & P.whole_number_of(v).isNull(),
    )
    bad_status = status.isNotNull() & ~F.is_variant_null(status) & P.whole_number(F.col("item"), "status").isNull()
    not_object = masks.isNotNull() & P.variant_map(F.col("item"), "status masks").isNull()
    return items.where(not_object | (masks.isNotNull() & (bad_mask | bad_status))).select("updatetime", "devname", "datastring")


def explode_masks(timeline: DataFrame, strict: bool = False) -> DataFrame:
    """One sample per entry of ``status masks``: ``updatetime, devname, state,
    mask, status``.  Payloads whose masks are missing, null or not an object
    give no samples, and values that are not integers read as null.

    ``strict=True`` raises :class:`StatusCastFailure` instead when any payload
    has such a mask field or value.
    """
    if strict and status_cast_failures(timeline).limit(1).count() > 0:
        raise StatusCastFailure("status words or masks that cannot be read; see status_cast_failures")
    items = payload_items(timeline)
    return items.select(
        "updatetime",
        "devname",
        P.whole_number(F.col("item"), "status").alias("status"),
        F.explode(P.variant_map(F.col("item"), "status masks")).alias("state", "_mask"),
    ).select("updatetime", "devname", "state", P.whole_number_of(F.col("_mask")).alias("mask"), "status")


def flag_activity(masks: DataFrame) -> DataFrame:
    """Add ``active``: 1 when mask AND status > 0 (signed), 0 otherwise,
    null when either is null."""
    return masks.withColumn(
        "active",
        F.when(F.col("mask").isNull() | F.col("status").isNull(), F.lit(None).cast("int")).otherwise(
            (F.col("mask").bitwiseAND(F.col("status")) > 0).cast("int")
        ),
    )


# Length of the time segments of the fleet-wide edge comparison.
GLOBAL_SEGMENT_SECONDS = 60


def previous_active(flags: DataFrame, keys: list[str], order: list[str], segment_seconds: int) -> DataFrame:
    """Add ``_prev``: ``active`` of the previous sample in ``order`` within
    ``keys``, and ``_has_prev``.

    The comparison runs inside time segments; a small table with the last
    sample of every segment carries the value across segments, so no key's
    samples need to meet in one task.
    """
    sort = [F.col(c).asc_nulls_first() for c in order]
    rows = flags.withColumn("_seg", F.floor(F.unix_micros("updatetime") / (segment_seconds * 1_000_000)))
    local = Window.partitionBy(*keys, "_seg").orderBy(*sort)
    rows = rows.withColumn("_lp", F.lag(F.struct(F.col("active").alias("v"))).over(local))
    # Structs order field by field with nulls first, as the samples do.
    last = rows.groupBy(*keys, "_seg").agg(
        F.max_by(F.struct(F.col("active").alias("v")), F.struct(*order)).alias("_last")
    )
    carry = last.withColumn("_carry", F.lag("_last").over(Window.partitionBy(*keys).orderBy("_seg"))).select(
        *keys, "_seg", "_carry"
    )
    prev = F.coalesce(F.col("_lp"), F.col("_carry"))
    return (
        rows.join(carry, [*keys, "_seg"])
        .withColumn("_has_prev", prev.isNotNull())
        .withColumn("_prev", prev.getField("v"))
        .drop("_seg", "_lp", "_carry")
    )


def detect_edges(flags: DataFrame, per_device: bool = True) -> DataFrame:
    """Add ``is_rising_edge`` and ``is_falling_edge`` by comparing each sample
    with the previous one of its state.

    Per device, a state's samples are bounded by the device's ring capacity
    and are compared in one window.  ``per_device=False`` compares across all
    devices of a state, ordered by time and then device name, as the legacy
    dashboard view did; those samples grow with the fleet, so the comparison
    runs in time segments (:func:`previous_active`).
    """
    if per_device:
        w = Window.partitionBy("devname", "state").orderBy(*[F.col(c).asc_nulls_first() for c in SAMPLE_ORDER])
        flagged = flags.withColumn("_prev", F.lag("active").over(w))
    else:
        order = ["updatetime", "devname", "active", "status"]
        flagged = previous_active(flags, ["state"], order, GLOBAL_SEGMENT_SECONDS).drop("_has_prev")
    return (
        flagged.withColumn("is_rising_edge", F.coalesce((F.col("_prev") == 0) & (F.col("active") == 1), F.lit(False)))
        .withColumn("is_falling_edge", F.coalesce((F.col("_prev") == 1) & (F.col("active") == 0), F.lit(False)))
        .drop("_prev")
    )


def pair_edges(edges: DataFrame) -> DataFrame:
    """One row per rise with ``end_time`` = the earliest fall of the same
    device and state strictly after it, or null.

    A reverse running minimum over a range frame that excludes ties finds it
    in one sorted pass; no rise is joined to every later fall.
    """
    later = (
        Window.partitionBy("devname", "state")
        .orderBy(F.col("_t").desc())
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    return (
        edges.where(F.col("is_rising_edge") | F.col("is_falling_edge"))
        .withColumn("_t", F.unix_micros("updatetime"))
        .withColumn("end_time", F.min(F.when(F.col("is_falling_edge"), F.col("updatetime"))).over(later))
        .where(F.col("is_rising_edge"))
        .select("devname", "state", F.col("updatetime").alias("start_time"), "end_time", "status")
    )


def status_events(timeline: DataFrame, per_device: bool = True, strict: bool = False) -> DataFrame:
    """Condition intervals: ``state, start_time, end_time, status, devname``,
    ``status`` being the word at the rise in hex.  Unsorted."""
    samples = explode_masks(timeline, strict=strict)
    pairs = pair_edges(detect_edges(flag_activity(samples), per_device=per_device))
    return pairs.select("state", "start_time", "end_time", P.hex_word(F.col("status")).alias("status"), "devname")


def sort_events(events: DataFrame) -> DataFrame:
    """Order by device name, then start time."""
    return events.orderBy(F.col("devname").asc_nulls_last(), F.col("start_time").asc_nulls_last())
