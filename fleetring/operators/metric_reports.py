"""Reports on the metrics table: catalog, conflicts, latest values, rollups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetring.functions import payload as P
from fleetring.functions.time import utc_hour
from fleetring.operators.metrics import measurements

# Percentile sketches keep at most this many centroids per group; the rank
# error is at most 1/accuracy of the group's row count.
QUANTILE_ACCURACY = 10_000


def metric_catalog(metrics: DataFrame) -> DataFrame:
    """Per device, sensor, metric and unit: rows, null values, first and last time."""
    return metrics.groupBy("devname", "sensorname", "metric", "unit").agg(
        F.count("*").alias("n"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("n_null_values"),
        F.min("updatetime").alias("first_seen"),
        F.max("updatetime").alias("last_seen"),
    )


def unit_conflicts(metrics: DataFrame) -> DataFrame:
    """Metrics the fleet reports under two or more units (bytewise)."""
    named = metrics.where(F.col("sensorname").isNotNull() & F.col("metric").isNotNull() & F.col("unit").isNotNull())
    return (
        named.groupBy("sensorname", "metric")
        .agg(F.sort_array(F.collect_set("unit")).alias("units"), F.count_distinct("devname").alias("n_devices"))
        .where(F.size("units") >= 2)
    )


def latest_metric_values(metrics: DataFrame) -> DataFrame:
    """The newest value of every metric of every device.

    Among rows at the newest time the greatest value wins (nulls last), then
    the greatest unit, then the greatest timemillis.
    """
    order = F.struct(
        "updatetime",
        F.col("value").isNotNull(),
        "value",
        F.col("unit").isNotNull(),
        "unit",
        F.col("timemillis").isNotNull(),
        "timemillis",
    )
    return (
        metrics.where(F.col("metric").isNotNull())
        .groupBy("devname", "sensorname", "metric")
        .agg(F.max_by(F.struct("updatetime", "value", "unit", "timemillis"), order).alias("w"))
        .select("devname", "sensorname", "metric", "w.updatetime", "w.value", "w.unit", "w.timemillis")
    )


def metric_hourly_rollup(metrics: DataFrame) -> DataFrame:
    """Hourly count, extremes, mean and sum per device, sensor, metric and unit."""
    return (
        metrics.where(F.col("value").isNotNull() & F.col("metric").isNotNull())
        .groupBy("devname", "sensorname", "metric", "unit", utc_hour(F.col("updatetime")).alias("hour"))
        .agg(
            F.count("*").alias("n"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.avg(F.col("value").cast("double")).alias("avg_value"),
            F.try_sum("value").cast("decimal(38,12)").alias("sum_value"),
        )
    )


def fleet_metric_hourly(metrics: DataFrame) -> DataFrame:
    """Hourly fleet view per sensor, metric and unit: devices, rows, mean, extremes."""
    return (
        metrics.where(F.col("value").isNotNull() & F.col("metric").isNotNull() & F.col("unit").isNotNull())
        .groupBy("sensorname", "metric", "unit", utc_hour(F.col("updatetime")).alias("hour"))
        .agg(
            F.count_distinct("devname").alias("n_devices"),
            F.count("*").alias("n"),
            F.avg(F.col("value").cast("double")).alias("avg_value"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )


def approx_metric_quantiles(metrics: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quartiles and 95th percentile per sensor, metric and unit.

    ``percentile_approx`` keeps a mergeable sketch per group, so groups of any
    size are summarized without sorting their values in one task.
    """
    q = F.percentile_approx(F.col("value").cast("double"), [0.25, 0.5, 0.75, 0.95], accuracy)
    return (
        metrics.where(F.col("value").isNotNull() & F.col("metric").isNotNull() & F.col("unit").isNotNull())
        .groupBy("sensorname", "metric", "unit")
        .agg(F.count("*").alias("n"), q.alias("q"))
        .select(
            "sensorname",
            "metric",
            "unit",
            "n",
            F.col("q")[0].alias("q25"),
            F.col("q")[1].alias("q50"),
            F.col("q")[2].alias("q75"),
            F.col("q")[3].alias("q95"),
        )
    )


def metrics_during_states(timeline: DataFrame) -> DataFrame:
    """Mean of each metric while each condition is active and while it is not.

    Every timeline row pairs its own measurements with its own status mask
    samples, inside the row: no join between rows is needed.
    """
    items = P.lax_items(P.parse(F.col("datastring")))

    def samples_of(item):
        status = P.whole_number(item, "status")
        entries = F.map_entries(P.variant_map(item, "status masks"))
        return F.coalesce(
            F.transform(
                entries,
                lambda e: F.struct(
                    e["key"].alias("state"),
                    P.whole_number_of(e["value"]).alias("mask"),
                    status.alias("status"),
                ),
            ),
            F.array().cast("array<struct<state:string,mask:bigint,status:bigint>>"),
        )

    rows = timeline.withColumn("_samples", F.flatten(F.transform(items, samples_of)))
    measured = measurements(rows, keep=("devname", "updatetime", "_samples"))
    m = F.col("m")
    values = measured.select(
        "devname",
        "_samples",
        "sensorname",
        P.text(m, "name").alias("metric"),
        P.decimal_value(m, "value").alias("value"),
        P.text(m, "unit").alias("unit"),
    ).where(F.col("value").isNotNull())
    paired = values.select(
        "devname", "sensorname", "metric", "unit", "value", F.explode("_samples").alias("s")
    ).select(
        "devname",
        F.col("s.state").alias("state"),
        "sensorname",
        "metric",
        "unit",
        "value",
        F.when(F.col("s.mask").isNull() | F.col("s.status").isNull(), F.lit(None).cast("int"))
        .otherwise((F.col("s.mask").bitwiseAND(F.col("s.status")) > 0).cast("int"))
        .alias("active"),
    )
    return (
        paired.where(F.col("active").isNotNull())
        .groupBy("devname", "state", "sensorname", "metric", "unit", "active")
        .agg(F.count("*").alias("n"), F.avg(F.col("value").cast("double")).alias("avg_value"))
    )


def sensor_dropouts(timeline: DataFrame) -> DataFrame:
    """Sensors a device stopped reporting while the device kept uploading.

    One row per device name and sensor whose block is missing from the
    device's newest readings: ``first_seen`` and ``last_seen`` of the sensor,
    the device's newest time, and ``n_missing``, the device's timeline rows
    after the sensor's last appearance.  Counting later rows is a reverse
    running count per device (bounded by its ring), joined on the exact time.
    """
    from fleetring.operators.metrics import explode_sensors

    blocks = explode_sensors(timeline).where(F.col("sensorname").isNotNull())
    seen = blocks.groupBy("devname", "sensorname").agg(
        F.min("updatetime").alias("first_seen"), F.max("updatetime").alias("last_seen")
    )
    later = (
        Window.partitionBy("devname")
        .orderBy(F.col("_t").desc())
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    per_time = (
        timeline.select("devname", "updatetime", F.unix_micros("updatetime").alias("_t"))
        .withColumn("n_missing", F.count("*").over(later))
        .withColumn("device_last", F.max("updatetime").over(Window.partitionBy("devname")))
        .select("devname", F.col("updatetime").alias("last_seen"), "n_missing", "device_last")
        .distinct()
    )
    return (
        seen.join(per_time, ["devname", "last_seen"])
        .where(F.col("n_missing") > 0)
        .select("devname", "sensorname", "first_seen", "last_seen", "device_last", "n_missing")
    )
