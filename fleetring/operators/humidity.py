"""Correct fine dust readings with the humidity measured nearest in time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetring.operators.air_index import UNIT
from fleetring.operators.history import in_tasks

REACH_MINUTES = 30
# Length of the time segments that are searched apart from each other.
SEGMENT_MINUTES = 60

_MINUTE = 60_000_000


def _segment(t: Column) -> Column:
    return F.floor(t / (SEGMENT_MINUTES * _MINUTE))


def corrected_fine_dust(history: DataFrame) -> DataFrame:
    """Fine dust readings with the nearest humidity at most half an hour away.

    Any device's humidity counts; of equally near ones the dust reading's own
    device comes first, then the earlier one, then the smallest device, line and
    value.  Without one the correction is null.

    Time is cut into segments.  A humidity row is dealt to every segment that it
    reaches, so that a segment's dust needs no other and all rows are shuffled once.
    """
    t, reach = F.col("t"), REACH_MINUTES * _MINUTE
    is_dust = (F.col("metric") == "pm2.5") & (F.col("unit") == UNIT) & F.col("value").isNotNull()
    is_damp = (F.col("metric") == "humidity") & (F.col("unit") == "%") & F.col("value").between(0, 100)
    rows = history.where(is_dust | is_damp).withColumn("t", F.unix_micros("arrived_at")).withColumn("damp", is_damp)
    segments = F.when(F.col("damp"), F.sequence(_segment(t - reach), _segment(t + reach))).otherwise(F.array(_segment(t)))
    name = F.when(~F.col("damp"), F.col("sensorname")).alias("sensorname")
    rows = rows.select("devid", name, "seq", "value", "t", "damp", F.explode(segments).alias("segment"))
    rows = in_tasks(rows, history.count(), "segment")

    def nearest(keys: list[str], other: int) -> Column:
        """The nearest humidity of the same keys, with its distance."""
        # The latest mark before is a maximum, whose ties go to the smallest device, line and value.
        down = F.struct("t", F.bitwise_not("devid").alias("devid"), F.bitwise_not("seq").alias("seq"), (-F.col("value")).alias("value"))
        frame = lambda order: Window.partitionBy(*keys).orderBy(order).rangeBetween(Window.unboundedPreceding, 0)
        before = F.max(F.when(F.col("damp"), down)).over(frame(F.asc("t")))
        after = F.min(F.when(F.col("damp"), F.struct("t", "devid", "seq", "value"))).over(frame(F.desc("t")))
        sides = (
            (before, F.bitwise_not(before["devid"]), F.bitwise_not(before["seq"]), -before["value"]),
            (after, after["devid"], after["seq"], after["value"]),
        )
        found = []
        for at, devid, seq, value in sides:
            away = F.abs(at["t"] - t)
            mark = F.struct(at["t"].alias("t"), devid.alias("devid"), seq.alias("seq"), value.cast("decimal(38,12)").alias("value"))
            found.append(F.when(away <= reach, F.struct(away.alias("away"), F.lit(other).alias("other"), mark.alias("mark"))))
        return F.when(~F.col("damp"), F.array_min(F.array(*found)))

    near = rows.withColumn("any", nearest(["segment"], 1)).withColumn("own", nearest(["segment", "devid"], 0))
    near = near.where(~F.col("damp")).withColumn("best", F.array_min(F.array("own", "any")))
    humidity, value = F.col("best.mark.value"), F.col("value").cast("double")
    return near.select(
        "devid",
        "sensorname",
        F.timestamp_micros("t").alias("arrived_at"),
        "seq",
        "value",
        humidity.alias("humidity"),
        F.timestamp_micros("best.mark.t").alias("humidity_at"),
        F.col("best.mark.devid").alias("humidity_devid"),
        (F.lit(0.524) * value - F.lit(0.0862) * humidity.cast("double") + F.lit(5.75)).alias("corrected"),
    )
