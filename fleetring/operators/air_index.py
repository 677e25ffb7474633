"""The US air quality index of a device's particle readings, day by day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNIT = "µg/m³"

# The index at the first and last level of each band.
INDEX = [(0, 50), (51, 100), (101, 150), (151, 200), (201, 300), (301, 500)]
# Levels of fine dust in tenths of a microgram, and of coarse dust in micrograms.
FINE = [(0, 90), (91, 354), (355, 554), (555, 1254), (1255, 2254), (2255, 3254)]
COARSE = [(0, 54), (55, 154), (155, 254), (255, 354), (355, 424), (425, 604)]
HIGHEST = 500


def band_index(level: Column, bands: list[tuple[int, int]]) -> Column:
    """The index of a whole level: linear in its band, to the nearest whole number."""
    found = F.when(level.isNull(), F.lit(None).cast("int"))
    for (low, high), (first, last) in zip(bands, INDEX):
        width = high - low
        rise = (2 * (last - first) * (level - low) + width) / (2 * width)
        found = found.when(level <= high, (F.lit(first) + F.floor(rise)).cast("int"))
    return found.otherwise(F.lit(HIGHEST))


def _level(metric: str, steps: int) -> Column:
    """The mean of a metric in whole steps of a microgram, cut and never below zero;
    null without values."""
    value = F.when(F.col("metric") == metric, F.col("value"))
    # A sum of 18 digits before the point leaves room to scale it exactly.
    total = F.try_sum(value).try_cast("decimal(30,12)") * F.lit(steps)
    exact = F.call_function("div", total, F.count(value).cast("decimal(19,0)"))
    level = F.coalesce(exact, F.floor(F.avg(value.cast("double")) * steps))
    return F.when(F.count(value) > 0, F.greatest(level, F.lit(0)))


def particle_index_daily(history: DataFrame) -> DataFrame:
    """Fine and coarse dust levels, the greater index of the two and its pollutant,
    per device and UTC day, with the number of hours that have a reading."""
    used = history.where(F.col("metric").isin("pm2.5", "pm10") & (F.col("unit") == UNIT) & F.col("value").isNotNull())
    days = used.groupBy("devid", "day").agg(
        _level("pm2.5", 10).alias("fine"), _level("pm10", 1).alias("coarse"), F.size(F.collect_set(F.hour("arrived_at"))).cast("long").alias("n_hours")
    )
    fine, coarse = F.coalesce(band_index(F.col("fine"), FINE), F.lit(-1)), F.coalesce(band_index(F.col("coarse"), COARSE), F.lit(-1))
    return days.select(
        "devid",
        "day",
        (F.col("fine") / 10).alias("pm25"),
        F.col("coarse").cast("double").alias("pm10"),
        F.greatest(fine, coarse).alias("day_index"),
        F.when(fine >= coarse, "pm2.5").otherwise("pm10").alias("main_pollutant"),
        "n_hours",
    )
