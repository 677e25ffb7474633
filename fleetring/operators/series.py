"""Faults and outliers in long series of measurements.

A busy series can hold a large share of all rows, so none is scanned as a whole:
each is cut at midnight (UTC) and what a day needs of others is carried along.
"""

from __future__ import annotations


import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetring.operators.history import SERIES, in_tasks, with_values

BASELINE_HOURS = 24
LEAST_VALUES = 30
DEVIATIONS = 3

_DAY = 86_400_000_000


def stuck_sensors(history: DataFrame) -> DataFrame:
    """The longest run of equal values in each series, the earliest on a tie.

    Rows are ordered by arrival, line and value.  A day is reduced to its first
    run, its last one and the longest between; runs that meet at midnight are then
    joined in a table of at most three rows for each series and day.

    The days are dealt to more tasks the more rows there are, and each task sorts
    its rows once, so its memory does not grow with the history.
    """
    in_day, across = [*SERIES, "day"], Window.partitionBy(*SERIES).orderBy("day", "run")
    order = Window.partitionBy(*in_day).orderBy("arrived_at", "seq", "value")
    rows = with_values(history).select(*in_day, "arrived_at", "seq", "value")
    rows = in_tasks(rows, history.count(), *in_day).select(
        *in_day,
        "value",
        F.col("arrived_at").alias("start"),
        F.row_number().over(order).cast("long").alias("run"),
        F.coalesce(F.col("value") != F.lag("value").over(order), F.lit(True)).alias("changed"),
        F.lag("arrived_at").over(order).alias("before"),
        F.lead("value").over(order).isNull().alias("ends"),
    )
    # A run is numbered by its first row and ends before the next one or with the day.
    following = F.lead(F.struct("run", "changed", "before", "start")).over(Window.partitionBy(*in_day).orderBy("run"))
    bounds = rows.where("changed or ends").withColumn("next", following)
    runs = bounds.where("changed").select(
        *in_day,
        "run",
        "value",
        "start",
        F.when(F.col("next").isNull(), F.lit(1)).otherwise(F.col("next.run") - F.col("run") + F.when(F.col("next.changed"), 0).otherwise(1)).alias("rows"),
        F.when(F.col("next").isNull(), F.col("start")).when(F.col("next.changed"), F.col("next.before")).otherwise(F.col("next.start")).alias("end"),
        F.coalesce(~F.col("next.changed"), F.lit(True)).alias("last"),
    )
    run = F.struct("run", "value", "rows", "start", "end")
    length = F.when((F.col("run") > 1) & ~F.col("last"), F.struct("rows", -F.col("run")))
    days = runs.groupBy(*in_day).agg(
        F.min(run).alias("first"), F.max(run).alias("final"), F.max_by(run, length).alias("middle"), F.sum("rows").alias("n")
    )
    kept = days.select(*in_day, "n", F.explode(F.array_distinct(F.array("first", "middle", "final"))).alias("r")).where("r is not null")
    kept = kept.select(*in_day, F.when(F.col("r.run") == 1, F.col("n")).otherwise(0).alias("n"), "r.*")
    joined = (F.col("run") == 1) & (F.col("value") == F.lag("value").over(across))
    kept = kept.withColumn("starts", (~F.coalesce(joined, F.lit(False))).cast("long"))
    kept = kept.withColumn("number", F.sum("starts").over(across.rowsBetween(Window.unboundedPreceding, 0)))
    whole = kept.groupBy(*SERIES, "number").agg(
        F.first("value").alias("value"), F.sum("rows").alias("rows"), F.min("start").alias("start"), F.max("end").alias("end"), F.sum("n").alias("n")
    )
    best = F.max_by(F.struct("value", "rows", "start", "end"), F.struct("rows", -F.col("number"))).alias("b")
    return whole.groupBy(*SERIES).agg(best, F.sum("n").alias("n_rows")).select(
        *SERIES, "b.value", F.col("b.rows").alias("run_rows"), F.col("b.start").alias("run_start"), F.col("b.end").alias("run_end"), "n_rows"
    )


def _whole(values: pa.Array) -> np.ndarray:
    """Decimals as Python integers in units of their last place, for exact sums."""
    return np.array([int(v.scaleb(12)) for v in values.to_pylist()], object)


def measurement_spikes(history: DataFrame) -> DataFrame:
    """Measurements more than three standard deviations from the day before them.

    A measurement's baseline is what its series measured in the 24 hours before,
    not counting its own arrival time; it needs 30 values that are not all equal.
    Every day gets the rows of the day before too.  Sums run over whole numbers, so
    a spike that leaves the baseline leaves no trace in it.
    """
    rows = with_values(history).select(*SERIES, "arrived_at", "seq", "value")
    day = F.floor(F.unix_micros("arrived_at") / _DAY)
    dealt = rows.withColumn("day", day).withColumn("of", F.explode(F.array("day", F.col("day") + 1)))
    out = "devid long, sensorname string, metric string, unit string, arrived_at timestamp, seq long, value decimal(38,12)"
    added = ["n_baseline", "baseline_mean", "baseline_sd", "z"]

    def judge(group: pa.Table) -> pa.Table:
        group = group.sort_by("arrived_at")
        at = group["arrived_at"].cast(pa.int64()).to_numpy()
        value = _whole(group["value"])
        before = lambda v: np.r_[np.zeros(1, object), np.cumsum(v)]
        sums, squares = before(value), before(value * value)
        first, last = np.searchsorted(at, at - BASELINE_HOURS * 3_600_000_000), np.searchsorted(at, at)
        n = last - first
        own = np.flatnonzero((n >= LEAST_VALUES) & (group["day"].to_numpy() == group["of"].to_numpy()))
        first, last, n = first[own], last[own], n[own].astype(object)
        total = sums[last] - sums[first]
        spread = n * (squares[last] - squares[first]) - total * total  # n (n - 1) variances
        off = n * value[own] - total  # n times the distance from the mean
        far = np.flatnonzero((off * off * (n - 1) > DEVIATIONS**2 * n * spread) & (spread > 0))
        n, total, spread, off = n[far], total[far], spread[far], off[far]
        sd = np.array([_root(s, m * (m - 1)) for s, m in zip(spread, n)], "f8") / 1e12
        mean = np.array([t / (m * 10**12) for t, m in zip(total, n)], "f8")
        distance = np.array([o / (m * 10**12) for o, m in zip(off, n)], "f8")
        found = group.select([*SERIES, "arrived_at", "seq", "value"]).take(own[far])
        for name, column in zip(added, [n.astype("i8"), mean, sd, distance / sd]):
            found = found.append_column(name, pa.array(column))
        return found

    return dealt.groupBy(*SERIES, "of").applyInArrow(judge, out + ", n_baseline long, baseline_mean double, baseline_sd double, z double")


def _root(top: int, bottom: int) -> float:
    return (top / bottom) ** 0.5
