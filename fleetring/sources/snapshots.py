"""Write and read typed tables in snapshot folders.

A snapshot is a new folder per run.  A table is written once, into a folder
that did not exist, and read back with its declared schema, so a reader never
sees a half-written table and no folder in use is ever overwritten.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Payloads repeat their keys; zstd stores them in about half the space of the default codec.
COMPRESSION = "zstd"


def write_table(df: DataFrame, folder: str, name: str, schema: T.StructType) -> str:
    """Write ``df`` as Parquet table ``name`` in ``folder`` with a fixed column
    order and types; fails if the table already exists."""
    path = os.path.join(folder, name)
    columns = [df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields]
    df.select(*columns).write.mode("errorifexists").parquet(path, compression=COMPRESSION)
    return path


def read_table(spark: SparkSession, folder: str, name: str, schema: T.StructType) -> DataFrame:
    """Read table ``name`` of a snapshot folder with its declared schema."""
    return spark.read.schema(schema).parquet(os.path.join(folder, name))


def save(spark: SparkSession, df: DataFrame, folder: str, name: str, schema: T.StructType) -> DataFrame:
    """Write a table and return it read back, which cuts the lineage."""
    write_table(df, folder, name, schema)
    return read_table(spark, folder, name, schema)
