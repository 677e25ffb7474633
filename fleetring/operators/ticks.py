"""Bucket accepted uploads into ticks of each device's sampling interval.

A device's tick advances by the time since its previous upload, rounded to
whole intervals (halves up), starting from its stored cursor.  The tick is a
running sum per device.  A plain window over each device would put a busy
device's whole feed into one task, so the sum is computed in two levels:
every device's feed is cut into fixed time segments, the sum runs inside
each segment, and a small table of per-segment totals carries the offset
from one segment to the next.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LATE = "late"

# Length of the time segments of the two-level running sum.  A segment holds
# at most one device's uploads of this many seconds, whatever the device's
# share of the feed; the segment table holds at most one row per device and
# segment.
SEGMENT_SECONDS = 60

# Feed numbers in a segment of the running maximum over the feed order.
SEGMENT_LINES = 65_536

MICROS = 1_000_000


def rounded_steps(elapsed_us: str, interval_us: str) -> Column:
    """Whole intervals in a non-negative elapsed time, halves rounded up.

    Both arguments are SQL expressions in microseconds; the division is exact
    integer arithmetic.
    """
    return F.expr(f"(2 * ({elapsed_us}) + {interval_us}) div (2 * {interval_us})")


def assign_ticks(
    resolved: DataFrame, segment_seconds: int = SEGMENT_SECONDS, fixed_tick_s: int | None = None
) -> DataFrame:
    """Number the tick of every accepted line.

    Input: resolved lines with the ring settings of their device
    (``numrows, interval_s, cursor_time, base_tick``).  A line that arrived
    before its device's cursor time is rejected as ``late``.  The rest get, in
    ``(arrived_at, seq)`` order per device, ``step`` = rounded intervals since
    the previous line (or the cursor time) and ``tick`` = the cursor's tick plus
    the running sum of steps, and ``rrid`` = the ring slot of that tick.
    Rejected lines keep their reason and get null ``step``, ``tick``, ``rrid``.

    ``fixed_tick_s`` replaces every device's interval with a fixed tick, as
    the legacy ring update did with 10 seconds.
    """
    reason = F.coalesce(
        F.col("reject_reason"),
        F.when(F.col("arrived_at") < F.col("cursor_time"), F.lit(LATE)),
    )
    judged = resolved.withColumn("reject_reason", reason)
    # Rejected lines take no part in the sums, so they are not shuffled for them.
    rejected = judged.where(F.col("reject_reason").isNotNull())
    lines = (
        judged.where(F.col("reject_reason").isNull())
        .withColumn("_t", F.unix_micros("arrived_at"))
        .withColumn("_i", (F.lit(fixed_tick_s) if fixed_tick_s else F.col("interval_s")).cast("bigint") * MICROS)
        .withColumn("_seg", F.floor(F.col("_t") / (segment_seconds * MICROS)))
    )
    keys = ["devid", "_seg"]
    local = Window.partitionBy(*keys).orderBy("_t", "seq")
    lines = (
        lines.withColumn("_prev_t", F.lag("_t").over(local))
        .withColumn("_local_step", rounded_steps("_t - _prev_t", "_i"))
    ).withColumn(
        "_local_sum",
        F.sum(F.coalesce(F.col("_local_step"), F.lit(0))).over(
            local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ),
    )

    # Segment totals are grouped on the window's own keys, so they need no
    # shuffle of their own.
    per_device = Window.partitionBy("devid").orderBy("_seg")
    segments = lines.groupBy(*keys).agg(
        F.min("_t").alias("_first_t"),
        F.max("_t").alias("_last_t"),
        F.sum("_local_step").alias("_inner"),
        F.first("_i").alias("_i"),
        F.first(F.unix_micros("cursor_time")).alias("_t0"),
    )
    segments = (
        segments.withColumn("_prev_last", F.coalesce(F.lag("_last_t").over(per_device), F.col("_t0")))
        .withColumn("_first_step", rounded_steps("_first_t - _prev_last", "_i"))
        .withColumn("_total", F.col("_first_step") + F.coalesce(F.col("_inner"), F.lit(0)))
        .withColumn(
            "_before",
            F.coalesce(
                F.sum("_total").over(per_device.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
            ),
        )
        .select(*keys, "_first_step", "_before")
    )

    tick = F.col("base_tick") + F.col("_before") + F.col("_first_step") + F.col("_local_sum")
    ticked = (
        lines.join(segments, keys)
        .withColumn("step", F.coalesce("_local_step", "_first_step"))
        .withColumn("tick", tick)
        .select(*judged.columns, "step", "tick")
    )
    return wrap_slots(ticked).unionByName(rejected, allowMissingColumns=True)


def reject_overtaken(resolved: DataFrame, segment_lines: int = SEGMENT_LINES) -> DataFrame:
    """Reject as ``late`` what arrived before an earlier line of its device.

    Lines are taken in feed order (``seq``).  A late line arrived before the
    greatest arrival so far, so it never raises that bound itself.  The running
    maximum is taken inside segments of ``segment_lines`` feed numbers and
    carried over by a table of segment maxima.  Only lines without a reject
    reason may be passed in.
    """
    keys = ["devid", "_seg"]
    lines = resolved.withColumn("_seg", F.floor(F.col("seq") / segment_lines))
    earlier = Window.partitionBy(*keys).orderBy("seq").rangeBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy("devid").orderBy("_seg").rowsBetween(Window.unboundedPreceding, -1)
    segments = lines.groupBy(*keys).agg(F.max("arrived_at").alias("_last")).select(*keys, F.max("_last").over(before).alias("_carried"))
    newest = F.greatest(F.max("arrived_at").over(earlier), F.col("_carried"))
    return (
        lines.join(segments, keys)
        .withColumn("reject_reason", F.when(F.col("arrived_at") < newest, F.lit(LATE)))
        .select(*resolved.columns)
    )


def wrap_slots(ticked: DataFrame) -> DataFrame:
    """The ring slot of each tick: ``pmod(tick, numrows) + 1``, in 1..numrows."""
    return ticked.withColumn("rrid", (F.pmod(F.col("tick"), F.col("numrows")) + 1).cast("int"))
