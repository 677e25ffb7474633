"""Group each device's uploads into online sessions.

A session ends where the device stays silent for more than a gap.  Finding
the previous arrival and carrying the session start forward are scans in
arrival order per device; like the tick scan they run in two levels over
fixed time segments, so one busy device never loads a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MICROS = 1_000_000


def online_sessions(accepted: DataFrame, gap_seconds: int = 600, segment_seconds: int = 3600) -> DataFrame:
    """One row per session: ``devid, session_start, session_end, n_lines,
    duration_s``.  ``accepted`` has ``devid, seq, arrived_at``."""
    seg_us = segment_seconds * MICROS
    rows = accepted.select("devid", "seq", F.unix_micros("arrived_at").alias("_t")).withColumn(
        "_seg", F.floor(F.col("_t") / seg_us)
    )
    local = Window.partitionBy("devid", "_seg").orderBy("_t", "seq")
    rows = rows.withColumn("_prev", F.lag("_t").over(local))

    per_device = Window.partitionBy("devid").orderBy("_seg")
    segs = rows.groupBy("devid", "_seg").agg(F.max("_t").alias("_last"))
    segs = segs.withColumn("_seg_prev", F.lag("_last").over(per_device)).select("devid", "_seg", "_seg_prev")
    rows = rows.join(segs, ["devid", "_seg"]).withColumn("_prev", F.coalesce("_prev", "_seg_prev"))
    rows = rows.withColumn(
        "_start",
        F.when(F.col("_prev").isNull() | (F.col("_t") - F.col("_prev") > gap_seconds * MICROS), F.col("_t")),
    )
    # The session of a line starts at the latest start at or before it.
    rows = rows.withColumn(
        "_local_start", F.max("_start").over(local.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    starts = rows.groupBy("devid", "_seg").agg(F.max("_start").alias("_seg_start"))
    starts = starts.withColumn(
        "_carried", F.max("_seg_start").over(per_device.rowsBetween(Window.unboundedPreceding, -1))
    ).select("devid", "_seg", "_carried")
    rows = rows.join(starts, ["devid", "_seg"]).withColumn(
        "_session", F.coalesce("_local_start", "_carried")
    )
    return (
        rows.groupBy("devid", "_session")
        .agg(F.max("_t").alias("_end"), F.count("*").alias("n_lines"))
        .select(
            "devid",
            F.timestamp_micros("_session").alias("session_start"),
            F.timestamp_micros("_end").alias("session_end"),
            "n_lines",
            ((F.col("_end") - F.col("_session")) / F.lit(1_000_000.0)).alias("duration_s"),
        )
    )


def uptime_daily(sessions: DataFrame) -> DataFrame:
    """Online time per device and UTC day: sessions split at midnights.

    One row per ``(devid, day)`` a session touches: ``online_seconds`` = the
    session time inside that day, ``n_sessions`` = sessions touching it (a
    session of one upload counts with zero seconds).
    """
    day_us = 86_400 * MICROS
    s, e = F.unix_micros("session_start"), F.unix_micros("session_end")
    days = sessions.select(
        "devid",
        s.alias("_s"),
        e.alias("_e"),
        F.explode(F.sequence(F.floor(s / day_us), F.floor(e / day_us))).alias("_d"),
    )
    inside = F.least(F.col("_e"), (F.col("_d") + 1) * day_us) - F.greatest(F.col("_s"), F.col("_d") * day_us)
    return (
        days.withColumn("_in", F.greatest(inside, F.lit(0)))
        .groupBy("devid", F.date_from_unix_date(F.col("_d").cast("int")).alias("day"))
        .agg((F.sum("_in") / F.lit(float(MICROS))).alias("online_seconds"), F.count("*").alias("n_sessions"))
    )
