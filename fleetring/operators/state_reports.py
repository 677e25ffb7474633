"""Reports on condition intervals: durations, open states, daily time, peaks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetring.functions import payload as P
from fleetring.functions.time import hours_between, seconds_between
from fleetring.operators.metrics import payload_items
from fleetring.operators.status import explode_masks

MICROS = 1_000_000
DAY_US = 86_400 * MICROS

# Length of the time segments of the running device count per state.
PEAK_SEGMENT_SECONDS = 86_400


def state_durations(events: DataFrame) -> DataFrame:
    """Per device and state: events, closed events, closed time, longest, open since."""
    length = seconds_between(F.col("end_time"), F.col("start_time"))
    return events.groupBy("devname", "state").agg(
        F.count("*").alias("n_events"),
        F.count("end_time").alias("n_closed"),
        F.coalesce(F.sum(length), F.lit(0.0)).alias("closed_seconds"),
        F.max(length).alias("longest_seconds"),
        F.max(F.when(F.col("end_time").isNull(), F.col("start_time"))).alias("open_since"),
    )


def open_states(events: DataFrame, timeline: DataFrame) -> DataFrame:
    """Events without end, aged from their device's newest timeline time."""
    newest = timeline.groupBy("devname").agg(F.max("updatetime").alias("_newest"))
    return (
        events.where(F.col("end_time").isNull())
        .join(newest, "devname", "left")
        .select("devname", "state", "start_time", "status", hours_between(F.col("_newest"), F.col("start_time")).alias("age_hours"))
    )


def state_time_daily(events: DataFrame) -> DataFrame:
    """Closed intervals split at UTC midnights: seconds and events per day."""
    closed = events.where(F.col("end_time").isNotNull() & (F.col("end_time") > F.col("start_time")))
    s, e = F.unix_micros("start_time"), F.unix_micros("end_time")
    days = closed.select(
        "devname",
        "state",
        s.alias("_s"),
        e.alias("_e"),
        F.explode(F.sequence(F.floor(s / DAY_US), F.floor((e - 1) / DAY_US))).alias("_d"),
    )
    covered = F.least(F.col("_e"), (F.col("_d") + 1) * DAY_US) - F.greatest(F.col("_s"), F.col("_d") * DAY_US)
    return (
        days.withColumn("_cov", covered)
        .where(F.col("_cov") > 0)
        .groupBy("devname", "state", F.date_from_unix_date(F.col("_d").cast("int")).alias("day"))
        .agg((F.sum("_cov") / F.lit(float(MICROS))).alias("seconds"), F.count("*").alias("n_events"))
    )


def concurrent_state_peaks(events: DataFrame, segment_seconds: int = PEAK_SEGMENT_SECONDS) -> DataFrame:
    """Per state, the most devices in it at once and when that first happened.

    Each device's overlapping intervals of a state are merged first, so a
    device counts once.  A sweep over +1 at starts and −1 at ends then gives
    the count; its running sum per state is computed inside time segments,
    with a small table of per-segment totals carrying the count across them.
    """
    n_events = events.groupBy("state").agg(F.count("*").alias("n_events"))
    far = F.lit(2**62)
    iv = events.select(
        "state", "devname", F.unix_micros("start_time").alias("_s"), F.coalesce(F.unix_micros("end_time"), far).alias("_e")
    ).where(F.col("_e") > F.col("_s"))
    per_device = Window.partitionBy("state", "devname").orderBy("_s", "_e")
    iv = iv.withColumn("_reach", F.max("_e").over(per_device.rowsBetween(Window.unboundedPreceding, -1)))
    iv = iv.withColumn("_new", (F.col("_reach").isNull() | (F.col("_s") > F.col("_reach"))).cast("int"))
    iv = iv.withColumn("_grp", F.sum("_new").over(per_device.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    merged = iv.groupBy("state", "devname", "_grp").agg(F.min("_s").alias("_s"), F.max("_e").alias("_e"))

    deltas = merged.select("state", F.col("_s").alias("_t"), F.lit(1).alias("_d")).unionByName(
        merged.where(F.col("_e") < far).select("state", F.col("_e").alias("_t"), F.lit(-1).alias("_d"))
    )
    points = deltas.groupBy("state", "_t").agg(F.sum("_d").alias("_d"))
    points = points.withColumn("_seg", F.floor(F.col("_t") / (segment_seconds * MICROS)))
    local = Window.partitionBy("state", "_seg").orderBy("_t")
    points = points.withColumn("_local", F.sum("_d").over(local.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    segs = points.groupBy("state", "_seg").agg(F.sum("_d").alias("_total"))
    segs = segs.withColumn(
        "_carried",
        F.coalesce(
            F.sum("_total").over(Window.partitionBy("state").orderBy("_seg").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("state", "_seg", "_carried")
    counts = points.join(segs, ["state", "_seg"]).withColumn("_count", F.col("_carried") + F.col("_local"))
    peaks = counts.groupBy("state").agg(
        F.max("_count").alias("peak_devices"),
        F.min_by("_t", F.struct(-F.col("_count"), F.col("_t"))).alias("_at"),
    )
    return peaks.join(n_events, "state").select(
        "state", F.col("peak_devices").cast("bigint"), F.timestamp_micros("_at").alias("peak_at"), "n_events"
    )


def status_word_histogram(timeline: DataFrame) -> DataFrame:
    """How often each status word occurs per device, with its hex form."""
    items = payload_items(timeline).select("devname", P.whole_number(F.col("item"), "status").alias("status"))
    return items.groupBy("devname", "status").agg(F.count("*").alias("n")).withColumn("hex", P.hex_word(F.col("status")))


def mask_catalog(timeline: DataFrame) -> DataFrame:
    """Each device's mask definitions per state, with counts and first and last time."""
    return explode_masks(timeline).groupBy("devname", "state", "mask").agg(
        F.count("*").alias("n"), F.min("updatetime").alias("first_seen"), F.max("updatetime").alias("last_seen")
    )
