"""Jobs over the upload feed: parsing, verdicts, ticks and feed reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetring.functions.payload import MAX_PAYLOAD_BYTES
from fleetring.functions.time import hours_between, seconds_between, utc_hour
from fleetring.operators import devices as D
from fleetring.operators import ingest as I
from fleetring.operators import payload_fields
from fleetring.operators import sessions as S
from fleetring.operators import ticks as K
from fleetring.operators import validate as V
from fleetring.plans.store import checked_lines, ingest_folder
from fleetring.sources import uploads as U
from fleetring.sources.tables import Fleet, load_fleet


def _checked(spark: SparkSession, folder: str) -> tuple[Fleet, DataFrame, DataFrame]:
    """The fleet, its device settings and its checked lines."""
    fleet = load_fleet(spark, folder)
    settings = D.device_settings(fleet.dev_config, fleet.cursors)
    return fleet, settings, checked_lines(spark, folder)


def read_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Each feed line split into payload and device name, with arrival and order."""
    return U.read_uploads(load_fleet(spark, folder).upload_lines)


def validate_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Each feed line with the reason its payload cannot be stored, if any."""
    return V.validate_payloads(read_uploads(spark, folder), MAX_PAYLOAD_BYTES)


def payload_schema_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Every field that valid payloads contain, with its types and when it was seen."""
    return payload_fields.payload_schema_catalog(validate_payloads(spark, folder).where(F.col("reject_reason").isNull()))


def resolve_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Each feed line with the key of the device its name designates."""
    fleet = load_fleet(spark, folder)
    settings = D.device_settings(fleet.dev_config, fleet.cursors)
    validated = V.validate_payloads(U.read_uploads(fleet.upload_lines), MAX_PAYLOAD_BYTES)
    return D.resolve_devices(validated, fleet.devices, settings).select(
        "seq", "arrived_at", "payload", "devname", "devid", "reject_reason"
    )


def assign_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Each resolved line with its step and tick, or rejected as late."""
    _, _, lines = _checked(spark, folder)
    return lines.where(F.col("reject_reason").isNull() | (F.col("reject_reason") == K.LATE)).select(
        "seq", "devid", "arrived_at", "step", "tick", "reject_reason"
    )


def wrap_slots(spark: SparkSession, folder: str) -> DataFrame:
    """Each ticked line with the ring slot its tick maps to."""
    _, _, lines = _checked(spark, folder)
    return lines.where(F.col("tick").isNotNull()).select("seq", "devid", "tick", "rrid")


def upload_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """The quarantine of an ingest: every rejected line with its reason."""
    return ingest_folder(spark, folder).rejects


def reject_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected lines per device name and reason, with first and last arrival."""
    _, _, lines = _checked(spark, folder)
    return (
        I.rejected_lines(lines)
        .groupBy("devname", "reject_reason")
        .agg(F.count("*").alias("n_lines"), F.min("arrived_at").alias("first_at"), F.max("arrived_at").alias("last_at"))
    )


def late_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Per device, the lines rejected for arriving before its cursor time."""
    _, settings, lines = _checked(spark, folder)
    late = lines.where(F.col("reject_reason") == K.LATE).groupBy("devid").agg(
        F.count("*").alias("n_late"),
        F.min("arrived_at").alias("_earliest"),
        F.max("arrived_at").alias("last_late_at"),
    )
    return late.join(settings.select("devid", F.col("cursor_time")), "devid").select(
        "devid",
        "n_late",
        "cursor_time",
        seconds_between(F.col("cursor_time"), F.col("_earliest")).alias("max_lateness_s"),
        "last_late_at",
    )


def duplicate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Payloads a device name sent more than once, with delivery counts.

    A first pass groups 64-bit hashes of ``(devname, payload)``, so only the
    hashes of the whole feed are shuffled; the exact grouping then runs on the
    few candidate lines only, which also settles hash collisions.
    """
    uploads = read_uploads(spark, folder).withColumn("_h", F.xxhash64("devname", "payload"))
    candidates = uploads.groupBy("_h").count().where(F.col("count") >= 2).select("_h")
    return (
        uploads.join(candidates, "_h", "left_semi")
        .groupBy("devname", "payload")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("seq").alias("n_line_ids"),
            F.min("arrived_at").alias("first_at"),
            F.max("arrived_at").alias("last_at"),
        )
        .where(F.col("n_rows") >= 2)
    )


def upload_counts_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Lines per device name and UTC hour, accepted and rejected, with bytes."""
    _, _, lines = _checked(spark, folder)
    return (
        lines.groupBy("devname", utc_hour(F.col("arrived_at")).alias("hour"))
        .agg(
            F.count("*").alias("n_lines"),
            F.count("tick").alias("n_accepted"),
            F.sum(F.octet_length("payload")).cast("bigint").alias("payload_bytes"),
        )
        .select(
            "devname",
            "hour",
            "n_lines",
            "n_accepted",
            (F.col("n_lines") - F.col("n_accepted")).alias("n_rejected"),
            "payload_bytes",
        )
    )


def payload_size_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Payload size statistics per device name, in UTF-8 bytes."""
    size = F.octet_length("payload").cast("bigint")
    return (
        read_uploads(spark, folder)
        .withColumn("_b", size)
        .groupBy("devname")
        .agg(
            F.count("*").alias("n_lines"),
            F.min("_b").alias("min_bytes"),
            F.max("_b").alias("max_bytes"),
            F.avg("_b").alias("avg_bytes"),
            F.count(F.when(F.col("_b") == 0, 1)).alias("n_empty"),
            F.count(F.when(F.col("_b") > MAX_PAYLOAD_BYTES, 1)).alias("n_over_limit"),
        )
    )


def top_devices_by_uploads(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` device names with the most lines and their share of the feed.

    The ranking is a top-k (``orderBy`` + ``limit``), which Spark computes
    per partition before merging; the total is a scalar subquery.
    """
    counts = read_uploads(spark, folder).groupBy("devname").agg(F.count("*").alias("n_lines"))
    total = counts.agg(F.sum("n_lines")).scalar()
    top = counts.orderBy(F.col("n_lines").desc(), F.col("devname").asc()).limit(k)
    return top.select(
        F.row_number().over(_rank_order()).cast("int").alias("rank"),
        "devname",
        "n_lines",
        (F.col("n_lines") / total).alias("share"),
    )


def _rank_order():
    from pyspark.sql import Window

    return Window.orderBy(F.col("n_lines").desc(), F.col("devname").asc())


def approx_distinct_devices_hourly(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Lines and an estimate of distinct device names per UTC hour.

    The estimate is HyperLogLog++ (``approx_count_distinct``), whose sketches
    merge across partitions without shuffling the names.
    """
    return (
        read_uploads(spark, folder)
        .groupBy(utc_hour(F.col("arrived_at")).alias("hour"))
        .agg(
            F.count("*").alias("n_lines"),
            F.greatest(F.approx_count_distinct("devname", rsd), F.lit(1)).cast("bigint").alias("n_devices"),
        )
    )


def connectivity_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Each device's accepted uploads grouped into online sessions."""
    _, _, lines = _checked(spark, folder)
    return S.online_sessions(lines.where(F.col("tick").isNotNull()), gap_seconds=600)


def device_uptime_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Online time and sessions per device and UTC day."""
    _, _, lines = _checked(spark, folder)
    return S.uptime_daily(S.online_sessions(lines.where(F.col("tick").isNotNull()), gap_seconds=600))


def tick_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Per device, accepted lines that landed in an already written tick."""
    _, _, lines = _checked(spark, folder)
    per_tick = lines.where(F.col("tick").isNotNull()).groupBy("devid", "tick").agg(F.count("*").alias("_n"))
    return per_tick.groupBy("devid").agg(
        F.sum("_n").cast("bigint").alias("n_accepted"),
        F.count("*").alias("n_ticks"),
        (F.sum("_n") - F.count("*")).cast("bigint").alias("overwritten"),
        F.max("_n").alias("max_per_tick"),
    )


def silent_devices(spark: SparkSession, folder: str, silence_hours: int = 24) -> DataFrame:
    """Configured devices whose last accepted upload is long before the feed's end."""
    fleet, settings, lines = _checked(spark, folder)
    as_of = fleet.upload_lines.agg(F.max("received_at")).scalar()
    last = lines.where(F.col("tick").isNotNull()).groupBy("devid").agg(F.max("arrived_at").alias("_last"))
    seen = (
        settings.join(last, "devid", "left")
        .join(fleet.devices.select("devid", "devname"), "devid")
        .withColumn("last_seen", F.coalesce("_last", "cursor_time"))
    )
    return seen.where(F.unix_micros("last_seen") < F.unix_micros(as_of) - silence_hours * 3_600_000_000).select(
        "devid", "devname", "last_seen", hours_between(as_of, F.col("last_seen")).alias("silent_hours")
    )
