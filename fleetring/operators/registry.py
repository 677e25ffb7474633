"""Device registration in bulk, and audits of the registry.

Registration is idempotent on the device name: a name that a device already
holds changes nothing, and among several valid requests for one new name the
earliest wins.  New keys continue each table's current maximum, in name order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetring.operators.devices import latest_config, latest_cursor
from fleetring.session import shared_dir

MISSING_SETTING = "missing_setting"
BAD_INTERVAL = "bad_interval"
NO_SLOTS = "no_slots"
ALREADY_REGISTERED = "already_registered"
DUPLICATE_REQUEST = "duplicate_request"


def ring_capacity(requests: DataFrame) -> DataFrame:
    """Add ``numrows`` = retention hours × 3600 ÷ interval, truncated toward
    zero; null when a setting is missing or the interval is not positive."""
    numrows = F.when(
        F.col("interval_s").isNull() | F.col("retention_h").isNull() | (F.col("interval_s") <= 0),
        F.lit(None).cast("int"),
    ).otherwise(F.expr("try_cast((retention_h * 3600) div interval_s AS INT)"))
    return requests.withColumn("numrows", numrows)


def request_verdicts(requests: DataFrame, devices: DataFrame) -> DataFrame:
    """Every request with its ``reject_reason`` (null for a winning request)."""
    held = devices.where(F.col("devname").isNotNull()).select("devname").distinct().withColumn("_held", F.lit(True))
    sized = ring_capacity(requests).join(held, "devname", "left")
    first_fault = (
        F.when(F.col("interval_s").isNull() | F.col("retention_h").isNull(), F.lit(MISSING_SETTING))
        .when(F.col("interval_s") <= 0, F.lit(BAD_INTERVAL))
        .when(F.col("numrows").isNull() | (F.col("numrows") < 1), F.lit(NO_SLOTS))
        .when(F.col("_held").isNotNull(), F.lit(ALREADY_REGISTERED))
    )
    sized = sized.withColumn("_fault", first_fault)
    winners = (
        sized.where(F.col("_fault").isNull())
        .groupBy("devname")
        .agg(F.min_by("req_id", F.struct("requested_at", "req_id")).alias("_winner"))
    )
    return (
        sized.join(winners, "devname", "left")
        .withColumn(
            "reject_reason",
            F.coalesce(
                F.col("_fault"),
                F.when(F.col("req_id") != F.col("_winner"), F.lit(DUPLICATE_REQUEST)),
            ),
        )
        .drop("_fault", "_winner", "_held")
    )


def ordinal_by(df: DataFrame, column: str, spark: SparkSession, partitions: int | None = None) -> DataFrame:
    """Add ``k`` = 1, 2, … in ascending (bytewise) order of ``column``.

    The rows are range-partitioned on the column and checkpointed, so every
    partition numbers its rows locally; a table of partition sizes, one row
    per partition, gives each partition its offset.  No task sees all rows.
    """
    shared_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, F.col(column)).withColumn("_pid", F.spark_partition_id()).checkpoint()
    sizes = ranged.groupBy("_pid").agg(F.count("*").alias("_n"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select("_pid", "_offset")
    local = Window.partitionBy("_pid").orderBy(F.col(column))
    return (
        ranged.join(F.broadcast(offsets), "_pid")
        .withColumn("k", F.col("_offset") + F.row_number().over(local))
        .drop("_pid", "_offset")
    )


def assign_keys(new_names: DataFrame, devices: DataFrame, dev_config: DataFrame, cursors: DataFrame, spark: SparkSession) -> DataFrame:
    """Keys for new device names: the k-th name in bytewise order gets each
    table's current maximum key + k (0 for an empty table)."""
    max_devid = devices.agg(F.coalesce(F.max("devid"), F.lit(0))).scalar()
    max_dmid = dev_config.agg(F.coalesce(F.max("dmid"), F.lit(0))).scalar()
    max_rrcid = cursors.agg(F.coalesce(F.max("rrcid"), F.lit(0))).scalar()
    ranked = ordinal_by(new_names, "devname", spark)
    return ranked.select(
        "devname",
        (max_devid + F.col("k")).cast("bigint").alias("devid"),
        (max_dmid + F.col("k")).cast("bigint").alias("dmid"),
        (max_rrcid + F.col("k")).cast("bigint").alias("rrcid"),
        *[c for c in new_names.columns if c != "devname"],
    )


@dataclass(frozen=True)
class Registry:
    devices: DataFrame
    dev_config: DataFrame
    cursors: DataFrame
    rejects: DataFrame
    new_keys: DataFrame


def register_devices(
    requests: DataFrame, devices: DataFrame, dev_config: DataFrame, cursors: DataFrame, spark: SparkSession
) -> Registry:
    """Register every winning request: device, config and a cursor at slot 1
    dated at the request time.  Existing rows are kept unchanged."""
    verdicts = request_verdicts(requests, devices)
    winners = verdicts.where(F.col("reject_reason").isNull()).select(
        "devname", "serialnum", "numrows", "interval_s", "requested_at"
    )
    keyed = assign_keys(winners, devices, dev_config, cursors, spark)
    return Registry(
        devices=devices.unionByName(keyed.select("devid", "serialnum", "devname")),
        dev_config=dev_config.unionByName(keyed.select("dmid", "devid", "numrows", "interval_s")),
        cursors=cursors.unionByName(
            keyed.select("rrcid", F.lit(1).cast("int").alias("rrid"), "devid", F.col("requested_at").alias("updatetime"))
        ),
        rejects=verdicts.where(F.col("reject_reason").isNotNull()).select("req_id", "devname", "reject_reason"),
        new_keys=keyed.select("devname", "devid", "dmid", "rrcid"),
    )


def registry_view(devices: DataFrame, dev_config: DataFrame, cursors: DataFrame, new_devids: DataFrame | None = None) -> DataFrame:
    """One row per device with its latest config and cursor, null where missing."""
    config = latest_config(dev_config)
    cursor = latest_cursor(cursors).select(
        "devid", "rrcid", F.col("cursor_rrid").alias("rrid"), F.col("cursor_time").alias("updatetime")
    )
    view = devices.join(config, "devid", "left").join(cursor, "devid", "left")
    if new_devids is not None:
        view = view.join(new_devids.select("devid", F.lit(True).alias("_new")), "devid", "left")
        is_new = F.coalesce(F.col("_new"), F.lit(False))
    else:
        is_new = F.lit(False)
    return view.select(
        "devid", "serialnum", "devname", "dmid", "numrows", "interval_s", "rrcid", "rrid", "updatetime", is_new.alias("is_new")
    )


def registry_integrity(devices: DataFrame, dev_config: DataFrame, cursors: DataFrame, ring_slots: DataFrame) -> DataFrame:
    """Audit rows ``(entity, id, issue, n_rows)``: devices without config or
    cursor, rows naming an unknown device, and slots outside their ring."""
    known = devices.where(F.col("devid").isNotNull()).select("devid").distinct()
    has_config = dev_config.where(F.col("devid").isNotNull()).select("devid").distinct()
    has_cursor = cursors.where(F.col("devid").isNotNull()).select("devid").distinct()
    capacity = latest_config(dev_config).select("devid", "numrows")

    def unknown(df: DataFrame) -> DataFrame:
        return df.join(known.withColumn("_known", F.lit(True)), "devid", "left").where(F.col("_known").isNull())

    def out_of_range(df: DataFrame) -> DataFrame:
        return df.join(capacity, "devid").where((F.col("rrid") < 1) | (F.col("rrid") > F.col("numrows")))

    one = F.lit(1).cast("bigint").alias("n_rows")
    parts = [
        known.join(has_config, "devid", "left_anti").select(F.lit("device").alias("entity"), F.col("devid").alias("id"), F.lit("no_config").alias("issue"), one),
        known.join(has_cursor, "devid", "left_anti").select(F.lit("device").alias("entity"), F.col("devid").alias("id"), F.lit("no_cursor").alias("issue"), one),
        unknown(dev_config).select(F.lit("config").alias("entity"), F.col("dmid").alias("id"), F.lit("unknown_device").alias("issue"), one),
        unknown(cursors).select(F.lit("cursor").alias("entity"), F.col("rrcid").alias("id"), F.lit("unknown_device").alias("issue"), one),
        out_of_range(cursors).select(F.lit("cursor").alias("entity"), F.col("rrcid").alias("id"), F.lit("slot_out_of_range").alias("issue"), one),
        unknown(ring_slots)
        .groupBy("devid")
        .agg(F.count("*").alias("n_rows"))
        .select(F.lit("ring_slot").alias("entity"), F.col("devid").alias("id"), F.lit("unknown_device").alias("issue"), "n_rows"),
        out_of_range(ring_slots)
        .groupBy("devid")
        .agg(F.count("*").alias("n_rows"))
        .select(F.lit("ring_slot").alias("entity"), F.col("devid").alias("id"), F.lit("slot_out_of_range").alias("issue"), "n_rows"),
    ]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def duplicate_device_names(devices: DataFrame) -> DataFrame:
    """Names held by two or more devices, with all their keys in order."""
    return (
        devices.where(F.col("devname").isNotNull())
        .groupBy("devname")
        .agg(
            F.count("*").alias("n_devices"),
            F.sort_array(F.collect_list("devid")).alias("devids"),
            F.min("devid").alias("first_devid"),
        )
        .where(F.col("n_devices") >= 2)
    )
