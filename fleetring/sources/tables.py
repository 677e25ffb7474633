"""Load the fleet's source tables with declared schemas."""

from __future__ import annotations

import os
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from fleetring import schemas
from fleetring.session import configure


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(schemas.SOURCE_TABLES[name]).parquet(os.path.join(folder, f"{name}.parquet"))


@dataclass(frozen=True)
class Fleet:
    """The registry, the ring export and the inputs of one fleet."""

    upload_lines: DataFrame
    registrations: DataFrame
    devices: DataFrame
    dev_config: DataFrame
    cursors: DataFrame
    ring_slots: DataFrame

    def with_tables(self, **tables: DataFrame) -> "Fleet":
        return replace(self, **tables)


def load_fleet(spark: SparkSession, folder: str) -> Fleet:
    """Lazily read all six fleet tables from a folder of Parquet files."""
    configure(spark)
    return Fleet(**{name: read_table(spark, folder, name) for name in schemas.SOURCE_TABLES})


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer partitions than the cluster has cores.

    A small feed in one Parquet row group is read by one task; the CPU-heavy
    JSON checks then use one core.  A large feed already has many splits and
    is returned unchanged, without a shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
