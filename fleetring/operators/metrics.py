"""Flatten timeline payloads into typed measurements.

A payload holds ``output``: an array of sensor blocks, each with ``sensor``
and ``data``: an array of measurements ``{name, timemillis, value, unit}``.
Paths are lax (see :mod:`fleetring.functions.payload`): a root array stands
for its elements and a non-array ``output`` or ``data`` for a one-element
array.  Values that cannot be typed become null instead of failing the query;
:func:`metric_cast_failures` lists them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetring.functions import payload as P

METRIC_COLUMNS = ["devname", "updatetime", "sensorname", "metric", "timemillis", "value", "unit"]


class CastFailure(ValueError):
    """Raised by a strict metrics run when a measurement cannot be typed."""


def payload_items(df: DataFrame, column: str = "datastring") -> DataFrame:
    """One row per root element of each payload, as VARIANT column ``item``."""
    return df.withColumn("item", F.explode(P.lax_items(P.parse(F.col(column)))))


def sensor_blocks(timeline: DataFrame, column: str = "datastring") -> DataFrame:
    """One row per element of ``output``, as VARIANT column ``block``."""
    items = payload_items(timeline, column)
    return items.withColumn("block", F.explode(P.lax_items(P.field(F.col("item"), "output")))).drop("item")


def explode_sensors(timeline: DataFrame) -> DataFrame:
    """Sensor blocks with ``sensorname`` and ``n_data``, the number of
    measurements the block yields (0 when ``data`` is missing or empty)."""
    data = P.field(F.col("block"), "data")
    return sensor_blocks(timeline).select(
        "updatetime",
        "devname",
        P.text(F.col("block"), "sensor").alias("sensorname"),
        F.when(data.isNull(), F.lit(0)).otherwise(F.size(P.lax_items(data))).cast("bigint").alias("n_data"),
    )


def measurements(timeline: DataFrame, keep: tuple[str, ...] = ("devname", "updatetime")) -> DataFrame:
    """One row per measurement with the VARIANT ``m`` and ``sensorname``."""
    blocks = sensor_blocks(timeline)
    return blocks.select(
        *keep,
        P.text(F.col("block"), "sensor").alias("sensorname"),
        F.explode(P.lax_items(P.field(F.col("block"), "data"))).alias("m"),
    )


def typed(measured: DataFrame, keep: tuple[str, ...] = ("devname", "updatetime")) -> DataFrame:
    m = F.col("m")
    return measured.select(
        *keep,
        "sensorname",
        P.text(m, "name").alias("metric"),
        P.whole_number(m, "timemillis").alias("timemillis"),
        P.decimal_value(m, "value").alias("value"),
        P.text(m, "unit").alias("unit"),
    )


def metrics(timeline: DataFrame, strict: bool = False) -> DataFrame:
    """The metrics table, unsorted: one typed row per measurement.

    ``strict=True`` raises :class:`CastFailure` first when any measurement has
    a timestamp or value that cannot be typed.
    """
    if strict:
        failures = metric_cast_failures(timeline)
        if failures.limit(1).count() > 0:
            raise CastFailure("measurements with untypable timemillis or value; see metric_cast_failures")
    return typed(measurements(timeline))


def sort_metrics(df: DataFrame) -> DataFrame:
    """Order by device, time, sensor and metric, nulls last."""
    return df.orderBy(*[F.col(c).asc_nulls_last() for c in ("devname", "updatetime", "sensorname", "metric")])


def metric_cast_failures(timeline: DataFrame) -> DataFrame:
    """Measurements whose ``timemillis`` or ``value`` is present and not JSON
    null but cannot be typed: one row per measurement and failing field."""
    m = F.col("m")
    measured = measurements(timeline).select(
        "devname", "updatetime", "sensorname", P.text(m, "name").alias("metric"), "m"
    )
    checks = []
    for name, typed_value in (("timemillis", P.whole_number(m, "timemillis")), ("value", P.decimal_value(m, "value"))):
        member = P.field(m, name)
        checks.append(
            F.struct(
                F.lit(name).alias("field"),
                P.text(m, name).alias("raw"),
                (member.isNotNull() & ~F.is_variant_null(member) & typed_value.isNull()).alias("failed"),
            )
        )
    return (
        measured.select("devname", "updatetime", "sensorname", "metric", F.explode(F.array(*checks)).alias("c"))
        .where(F.col("c.failed"))
        .select("devname", "updatetime", "sensorname", "metric", "c.field", "c.raw")
    )
