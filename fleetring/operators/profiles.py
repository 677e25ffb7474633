"""Weekly profiles of metrics from stored daily sketches.

A day's summary of a metric holds its number of values, a sketch of the devices that
sent them and one of their distribution.  Sketches merge, so a week is answered from
seven small rows, however many values it had.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetring.operators.history import with_values

DAYS = 7
# 2^14 registers: a standard error below one percent of the number of devices.
DEVICE_BITS = 14
# Keeps the rank of a quantile within about half a percent of the number of values.
VALUE_ACCURACY = 800

SUMMARY = T.StructType(
    [
        T.StructField("metric", T.StringType()),
        T.StructField("unit", T.StringType()),
        T.StructField("n", T.LongType()),
        T.StructField("devices", T.BinaryType()),
        T.StructField("values", T.BinaryType()),
        T.StructField("day", T.DateType()),
    ]
)


def read_summaries(spark: SparkSession, path: str) -> DataFrame:
    """The stored daily summaries under ``path``."""
    try:
        return spark.read.schema(SUMMARY).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], SUMMARY)


def add_daily_summaries(history: DataFrame, path: str) -> DataFrame:
    """Summarise the days that the table under ``path`` lacks and return the table.

    A day is summarised once, when it is complete; stored days stay as they are.
    """
    spark = history.sparkSession
    done = [row.day for row in read_summaries(spark, path).select("day").distinct().collect()]
    new = with_values(history).where(F.col("unit").isNotNull() & ~F.col("day").isin(done))
    summaries = new.groupBy("metric", "unit", "day").agg(
        F.count("*").alias("n"),
        F.hll_sketch_agg("devid", DEVICE_BITS).alias("devices"),
        F.kll_sketch_agg_double(F.col("value").cast("double"), VALUE_ACCURACY).alias("values"),
    )
    summaries.select(*SUMMARY.names).repartition("day").write.mode("append").partitionBy("day").parquet(path)
    return read_summaries(spark, path)


def weekly_profile(summaries: DataFrame) -> DataFrame:
    """Per metric, unit and day: values, devices, median and 95th percentile of the
    seven days that end with it, up to the last day of all summaries."""
    last = summaries.agg(F.max("day")).scalar()
    ends = F.sequence("day", F.least(F.date_add("day", DAYS - 1), last))
    weeks = summaries.select("metric", "unit", "n", "devices", "values", F.explode(ends).alias("day")).groupBy("metric", "unit", "day")
    merged = weeks.agg(F.sum("n").alias("n"), F.hll_union_agg("devices").alias("devices"), F.kll_merge_agg_double("values", VALUE_ACCURACY).alias("values"))
    quantile = lambda rank: F.kll_sketch_get_quantile_double("values", F.lit(rank))
    devices = F.greatest(F.hll_sketch_estimate("devices"), F.lit(1))
    return merged.select("metric", "unit", "day", "n", devices.alias("n_devices"), quantile(0.5).alias("q50"), quantile(0.95).alias("q95"))
