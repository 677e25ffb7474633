"""Summaries of measurements by hour, day and month, each with its own retention.

A measurement is a summary of itself, and summaries of a series merge into longer
ones.  So each level is built from the one below, and a later part of the feed adds
to the stored levels without the measurements that came before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetring import schemas
from fleetring.operators.history import SERIES, with_values
from fleetring.sources.snapshots import read_table, save

LEVELS = ("hour", "day", "month")
# How many days before a device's newest upload the periods of a level may start.
RETENTION_DAYS = {"hour": 3, "day": 7}

_LINE = T.StructType([schemas.HISTORY["arrived_at"], schemas.HISTORY["seq"], schemas.HISTORY["value"]])
SUMMARY = T.StructType(
    [
        *[schemas.HISTORY[name] for name in SERIES],
        T.StructField("period_start", T.TimestampType()),
        T.StructField("n", T.LongType()),
        T.StructField("min_value", T.DecimalType(38, 12)),
        T.StructField("max_value", T.DecimalType(38, 12)),
        # The exact total, null beyond its type, and one that is always there.
        T.StructField("total", T.DecimalType(38, 12)),
        T.StructField("rough_total", T.DoubleType()),
        T.StructField("last", _LINE),
    ]
)
NEWEST = T.StructType([schemas.HISTORY["devid"], schemas.HISTORY["arrived_at"], schemas.HISTORY["seq"]])


def _single(history: DataFrame) -> DataFrame:
    """Each measurement as a summary of itself."""
    value, rough = F.col("value"), F.col("value").cast("double")
    return with_values(history).select(
        *SERIES,
        F.col("arrived_at").alias("period_start"),
        F.lit(1).cast("long").alias("n"),
        value.alias("min_value"),
        value.alias("max_value"),
        value.alias("total"),
        rough.alias("rough_total"),
        F.struct("arrived_at", "seq", "value").alias("last"),
    )


def merged(summaries: DataFrame, level: str) -> DataFrame:
    """Summaries of one series and period of a level as one."""
    exact = F.count("total") == F.count("*")
    return summaries.groupBy(*SERIES, F.date_trunc(level, "period_start").alias("period_start")).agg(
        F.sum("n").alias("n"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
        F.when(exact, F.try_sum("total")).cast("decimal(38,12)").alias("total"),
        F.sum("rough_total").alias("rough_total"),
        F.max("last").alias("last"),
    )


def add_to_archive(spark: SparkSession, accepted: DataFrame, history: DataFrame, folder: str, before: str | None = None) -> None:
    """Write to a new ``folder`` the archive in folder ``before`` with a part of the feed added.

    ``accepted`` are the part's accepted lines and ``history`` their measurements.
    Parts come in order of arrival; lines that are not newer than their device's
    newest line in the archive are there already and add nothing.
    """
    newest = accepted.groupBy("devid").agg(F.max(F.struct("arrived_at", "seq")).alias("l")).select("devid", "l.*")
    if before:
        known = read_table(spark, before, "newest", NEWEST)
        mark = known.select("devid", F.struct("arrived_at", "seq").alias("mark"))
        history = history.join(mark, "devid", "left").where(F.col("mark").isNull() | (F.struct("arrived_at", "seq") > F.col("mark"))).drop("mark")
        newest = newest.union(known).groupBy("devid").agg(F.max(F.struct("arrived_at", "seq")).alias("l")).select("devid", "l.*")
    newest = save(spark, newest, folder, "newest", NEWEST)
    part = _single(history)
    for level in LEVELS:
        part = save(spark, merged(part, level), folder, f"new_{level}", SUMMARY)
        whole = part if before is None else merged(part.union(read_table(spark, before, level, SUMMARY)), level)
        if level in RETENTION_DAYS:
            oldest = F.col("arrived_at") - F.expr(f"INTERVAL {RETENTION_DAYS[level]} DAYS")
            whole = whole.join(newest.select("devid", oldest.alias("oldest")), "devid").where("period_start >= oldest").drop("oldest")
        save(spark, whole, folder, level, SUMMARY)


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """All levels of an archive with the mean and last value of each period."""
    mean = (F.coalesce(F.col("total").cast("double"), F.col("rough_total")) / F.col("n")).alias("avg_value")
    columns = [*SERIES, "period_start", "n", "min_value", "max_value", mean, F.col("last.value").alias("last_value")]
    levels = [read_table(spark, folder, level, SUMMARY).select(F.lit(level).alias("level"), *columns) for level in LEVELS]
    return levels[0].union(levels[1]).union(levels[2])
