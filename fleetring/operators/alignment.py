"""Put measurements on a common time: the devices' own clocks and one grid for all series."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetring.operators.history import SERIES, with_values

_SECOND = 1_000_000
_MINUTE = 60 * _SECOND
_DAY = 1440 * _MINUTE

# Device clocks count the milliseconds since the device started; greater ones are faulty.
LONGEST_UPTIME_MS = 10**11
# Start times further apart than this belong to different starts.
START_GAP = 30 * _MINUTE

GRID = 5 * _MINUTE
# Neighbours further apart than this are not connected.
REACH = 15 * _MINUTE


def device_clock_times(history: DataFrame) -> DataFrame:
    """Measurements dated by the device's running clock instead of their arrival.

    Each measurement suggests when its device started: its arrival less the clock.
    Suggestions close to each other are one start, dated by the middle one.  A busy
    device's suggestions are first counted by second; only the second that holds
    the middle one is looked at more closely.  Rows without a usable clock drop out.
    """
    timed = history.where(F.col("timemillis").between(0, LONGEST_UPTIME_MS))
    timed = timed.withColumn("start", F.unix_micros("arrived_at") - F.col("timemillis") * 1000)
    timed = timed.withColumn("second", F.col("start") - F.pmod("start", F.lit(_SECOND)))
    seconds = timed.groupBy("devid", "second").agg(F.count("*").alias("n"), F.min("start").alias("low"), F.max("start").alias("high"))
    by_time, by_start = Window.partitionBy("devid").orderBy("second"), Window.partitionBy("devid", "boot")
    begins = F.coalesce(F.col("low") - F.lag("high").over(by_time) > START_GAP, F.lit(True)).cast("long")
    seconds = seconds.withColumn("begins", begins).withColumn("boot", F.sum("begins").over(by_time))
    upto = F.sum("n").over(by_start.orderBy("second"))
    middle = F.floor((F.sum("n").over(by_start) + 1) / 2)
    seconds = seconds.select("devid", "second", "boot", "n", (middle - upto + F.col("n")).alias("nth"))

    holding = seconds.where("nth between 1 and n").select("devid", "second", "boot", "nth")
    near = timed.select("devid", "second", "start").join(holding, ["devid", "second"]).groupBy("devid", "boot", "nth", "start").count()
    reached = near.withColumn("upto", F.sum("count").over(by_start.orderBy("start"))).where("upto >= nth")
    boots = seconds.select("devid", "second", "boot").join(reached.groupBy("devid", "boot").agg(F.min("start").alias("boot_at")), ["devid", "boot"])
    return timed.join(boots, ["devid", "second"]).select(
        "devid",
        "seq",
        "arrived_at",
        "sensorname",
        "metric",
        "value",
        "unit",
        F.timestamp_micros("boot_at").alias("boot_at"),
        F.timestamp_micros(F.col("boot_at") + F.col("timemillis") * 1000).alias("measured_at"),
    )


def aligned_series(history: DataFrame) -> DataFrame:
    """Every series at whole multiples of five minutes.

    A value lies on the straight line between the measurements before and after it,
    if these are at most 15 minutes apart; a measurement right on the grid counts as
    it is.  Values that arrive together are averaged first.  Series are cut at
    midnight, and each day also gets the first measurement of the next.
    """
    points = with_values(history).groupBy(*SERIES, F.unix_micros("arrived_at").alias("t")).agg(F.avg(F.col("value").cast("double")).alias("v"))
    points = points.withColumn("day", F.floor(F.col("t") / _DAY))
    first = points.groupBy(*SERIES, "day").agg(F.min(F.struct("t", "v")).alias("p"))
    borrowed = first.select(*SERIES, "p.t", "p.v", (F.col("day") - 1).alias("day"), F.lit(True).alias("borrowed"))
    rows = points.withColumn("borrowed", F.lit(False)).unionByName(borrowed)
    rows = rows.withColumn("next", F.lead(F.struct("t", "v")).over(Window.partitionBy(*SERIES, "day").orderBy("t"))).where("not borrowed")
    start = F.col("t") + F.pmod(-F.col("t"), F.lit(GRID))
    end = F.when(F.col("next.t") - F.col("t") <= REACH, F.col("next.t") - 1).otherwise(F.col("t"))
    rows = rows.withColumn("at", F.explode(F.when(start <= end, F.sequence(start, F.greatest(start, end), F.lit(GRID)))))
    way = (F.col("at") - F.col("t")) / (F.col("next.t") - F.col("t"))
    value = F.when(F.col("at") == F.col("t"), F.col("v")).otherwise(F.col("v") + (F.col("next.v") - F.col("v")) * way)
    return rows.select(*SERIES, F.timestamp_micros("at").alias("grid_time"), value.alias("value"))
