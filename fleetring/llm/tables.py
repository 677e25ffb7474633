"""Helpers shared by the corpus operators: written tables and running totals."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetring.session import new_folder


# Whether a query's shuffle files go when it ends, not when the driver next collects garbage.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of a folder of Parquet tables."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def written(df: DataFrame, kind: str, within: str | None = None) -> DataFrame:
    """Write ``df`` to a new table in the shared folder, or in a folder ``within``
    it, and read it back.

    Later steps then start from files that every executor can read, so a lost
    executor costs only the step that was running, and what was shuffled for the
    table takes no disk any more.
    """
    spark = df.sparkSession
    path = os.path.join(within, f"{kind}-{uuid.uuid4().hex}") if within else new_folder(spark, kind)
    schema, before = df.schema, spark.conf.get(FREE_SHUFFLES)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.schema(schema).parquet(path)


@contextmanager
def scratch_folder(spark: SparkSession, kind: str) -> Iterator[str]:
    """A new folder for tables that nothing reads once the block has ended."""
    folder = new_folder(spark, kind)
    try:
        yield folder
    finally:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def without(df: DataFrame, *names: str) -> DataFrame:
    """``df`` without the columns that an operator is about to add."""
    taken = {name.lower() for name in names}
    return df.select(*[df[f"`{c}`"] for c in df.columns if c.lower() not in taken])


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name += "_"
    return name


def split_count(spark: SparkSession) -> int:
    """Into how many parts a hot key is dealt: as many as a shuffle has partitions."""
    return max(8, int(spark.conf.get("spark.sql.shuffle.partitions")))


def running_total(df: DataFrame, key: str, order: list[str], size: Column, name: str) -> DataFrame:
    """Add ``name``: the sum of ``size`` over the rows of the same ``key`` that
    come before this row in a fixed pseudo-random order.

    With a size of 1 this is the row's rank within its key.  Each key's rows
    are dealt to parts by a hash of the ``order`` columns, totalled per part
    and shifted by the totals of earlier parts, so no task holds a whole key.
    ``order`` should tell the rows of a key apart; rows equal in it may swap.
    """
    part, before, amount, of = "_part", "_before", "_amount", "_of"
    dealt = df.withColumn(part, F.pmod(F.xxhash64(*order), F.lit(split_count(df.sparkSession))).cast("int"))
    # As structs, missing keys are equal too, and the join finds the rows dealt out as the window left them.
    dealt = dealt.withColumn(amount, size.cast("long")).withColumn(of, F.struct(key))
    earlier = Window.partitionBy("_key").orderBy("_key_part").rowsBetween(Window.unboundedPreceding, -1)
    totals = dealt.groupBy(F.col(of).alias("_key"), F.col(part).alias("_key_part")).agg(F.sum(amount).alias("_total"))
    starts = totals.select("_key", "_key_part", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias(before))
    within = Window.partitionBy(of, part).orderBy(F.xxhash64(F.lit(1), *order), *order)
    summed = dealt.withColumn(name, F.sum(amount).over(within.rowsBetween(Window.unboundedPreceding, 0)) - F.col(amount))
    joined = summed.join(starts, (F.col(of) == F.col("_key")) & (F.col(part) == F.col("_key_part")), "left")
    return joined.withColumn(name, F.col(name) + F.col(before)).drop(part, before, amount, of, "_key", "_key_part")
