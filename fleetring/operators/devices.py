"""Per-device ring settings and name lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNKNOWN_DEVICE = "unknown_device"

# Tables with a row per device are copied to every executor up to this many rows,
# which take about 100 MB.
COPIED_DEVICES = 500_000


def copied_if_small(per_device: DataFrame, source: DataFrame | None = None) -> DataFrame:
    """A table with at most one row per device, marked to be copied to every executor
    unless the fleet is very large.

    Lines and readings joined with it then stay where they are.  Left to the
    optimizer, whose limit a fleet of some ten thousand devices can pass, each such
    join shuffles all payloads.  ``source`` is a stored table with no fewer rows, to
    be counted instead of a table that is still to be computed.
    """
    few = (per_device if source is None else source).count() <= COPIED_DEVICES
    return F.broadcast(per_device) if few else per_device


def latest_config(dev_config: DataFrame) -> DataFrame:
    """One config row per device: the one with the highest ``dmid``."""
    return (
        dev_config.where(F.col("devid").isNotNull())
        .groupBy("devid")
        .agg(F.max_by(F.struct("dmid", "numrows", "interval_s"), "dmid").alias("c"))
        .select("devid", "c.dmid", "c.numrows", "c.interval_s")
    )


def latest_cursor(cursors: DataFrame) -> DataFrame:
    """One cursor per device: the one with the highest ``rrcid``.

    ``base_tick`` is the absolute tick of the cursor's slot: the stored
    ``head_tick`` of cursors written after an ingest, else slot − 1, as for
    cursors exported from a ring.
    """
    head = F.col("head_tick") if "head_tick" in cursors.columns else F.col("rrid").cast("bigint") - 1
    return (
        cursors.where(F.col("devid").isNotNull())
        .withColumn("base_tick", head)
        .groupBy("devid")
        .agg(F.max_by(F.struct("rrcid", "rrid", "updatetime", "base_tick"), "rrcid").alias("c"))
        .select(
            "devid",
            "c.rrcid",
            F.col("c.rrid").alias("cursor_rrid"),
            F.col("c.updatetime").alias("cursor_time"),
            "c.base_tick",
        )
    )


def device_settings(dev_config: DataFrame, cursors: DataFrame) -> DataFrame:
    """Ring settings of every device that has both a config and a cursor.

    Columns: ``devid, dmid, numrows, interval_s, rrcid, cursor_rrid,
    cursor_time, base_tick``.  A latest config without slots or with a
    non-positive interval cannot hold readings and counts as missing.
    One row per device, copied to the rows joined with it if the fleet is not very large.
    """
    usable = latest_config(dev_config).where((F.col("numrows") >= 1) & (F.col("interval_s") >= 1))
    return copied_if_small(usable.join(latest_cursor(cursors), "devid"), dev_config)


SETTING_COLUMNS = ("numrows", "interval_s", "rrcid", "cursor_rrid", "cursor_time", "base_tick")


def name_index(devices: DataFrame, settings: DataFrame) -> DataFrame:
    """Map each device name to the smallest ``devid`` holding it that has a
    config and a cursor, with that device's ring settings.

    Names compare bytewise: case, white space and Unicode form all count.
    """
    return (
        devices.where(F.col("devname").isNotNull() & F.col("devid").isNotNull())
        .select("devid", "devname")
        .join(settings, "devid")
        .groupBy("devname")
        .agg(F.min_by(F.struct("devid", *SETTING_COLUMNS), "devid").alias("d"))
        .select("devname", "d.*")
    )


def resolve_devices(validated: DataFrame, devices: DataFrame, settings: DataFrame) -> DataFrame:
    """Attach ``devid`` and its ring settings by exact device name.

    A line whose name matches no usable device is rejected as
    ``unknown_device`` unless it already has a reason.  The lookup table has
    one row per name; it is copied to the lines unless the fleet is very large, and
    then adaptive execution splits the partitions of very busy names.
    """
    index = copied_if_small(name_index(devices, settings), devices)
    return validated.join(index, "devname", "left").withColumn(
        "reject_reason",
        F.coalesce(
            F.col("reject_reason"),
            F.when(F.col("devid").isNull(), F.lit(UNKNOWN_DEVICE)),
        ),
    )
