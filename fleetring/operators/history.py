"""The measurements of accepted uploads, kept for good and dated by their arrival."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetring import schemas
from fleetring.operators.metrics import measurements, typed

# What tells one series of measurements from another; null is a value of its own.
SERIES = ["devid", "sensorname", "metric", "unit"]

# Into how many files the rows of a day are dealt at most.
FILES_PER_DAY = 32

# Measurements that one task puts in order, about.
ROWS_PER_TASK = 250_000


def single_lines(lines: DataFrame) -> DataFrame:
    """Each line once; rows that share a ``seq`` are copies.

    Only the few lines that do have copies are shuffled with their payloads."""
    copied = lines.groupBy("seq").count().where("count > 1").select("seq")
    once = lines.join(copied, "seq", "left_anti").select(lines.columns)
    return once.unionByName(lines.join(copied, "seq", "left_semi").select(lines.columns).dropDuplicates(["seq"]))


def measured(accepted: DataFrame) -> DataFrame:
    """One row per measurement of each accepted line, dated by the line's arrival.

    Rows that share a ``seq`` are copies and count once.  Lines are dealt out by day
    before they are flattened, so that they are shuffled once, as compact payloads,
    and their measurements not at all."""
    keep = ("devid", "day", "arrived_at", "seq")
    dealt = F.pmod(F.xxhash64("devid", "seq"), F.lit(FILES_PER_DAY))
    lines = accepted.select("devid", F.to_date("arrived_at").alias("day"), "arrived_at", "seq", F.col("payload").alias("datastring"))
    lines = lines.withColumn("dealt", dealt).repartition("day", "dealt").dropDuplicates(["day", "dealt", "seq"])
    return typed(measurements(lines, keep), keep).select(*schemas.HISTORY.names)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """The history under ``path``; a filter on ``day`` reads the files of those days only."""
    try:
        return spark.read.schema(schemas.HISTORY).parquet(path).select(*schemas.HISTORY.names)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schemas.HISTORY)


def add_to_history(accepted: DataFrame, path: str) -> DataFrame:
    """Add the measurements of accepted lines to the history under ``path`` and return it.

    Lines that the history holds already add nothing, so a feed, or a part of it,
    may be loaded again.
    """
    spark = accepted.sparkSession
    known = read_history(spark, path).select("day", "seq").distinct()
    same = (accepted["seq"] == known["seq"]) & (F.to_date("arrived_at") == known["day"])
    new = accepted if known.isEmpty() else accepted.join(known, same, "left_anti")
    measured(new).write.mode("append").partitionBy("day").parquet(path)
    return read_history(spark, path)


def in_tasks(rows: DataFrame, n_rows: int, *keys: str) -> DataFrame:
    """Rows dealt by keys to more tasks the more rows there are, which bounds a task's memory."""
    tasks = max(rows.sparkSession.sparkContext.defaultParallelism, n_rows // ROWS_PER_TASK)
    return rows.repartition(tasks, *keys)


def with_values(history: DataFrame) -> DataFrame:
    """The measurements that have a metric and a value."""
    return history.where(F.col("metric").isNotNull() & F.col("value").isNotNull())
