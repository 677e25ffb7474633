"""Registration jobs: capacity, keys, the new registry snapshot and its rejects."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetring import schemas
from fleetring.operators import registry as G
from fleetring.session import new_folder
from fleetring.sources.snapshots import save
from fleetring.sources.tables import Fleet, load_fleet


@dataclass(frozen=True)
class RegistrySnapshot:
    path: str
    devices: DataFrame
    dev_config: DataFrame
    cursors: DataFrame
    rejects: DataFrame
    new_keys: DataFrame


NEW_KEYS = T.StructType(
    [
        T.StructField("devname", T.StringType()),
        T.StructField("devid", T.LongType()),
        T.StructField("dmid", T.LongType()),
        T.StructField("rrcid", T.LongType()),
    ]
)


def register_snapshot(spark: SparkSession, fleet: Fleet, folder: str | None = None) -> RegistrySnapshot:
    """Register the fleet's pending requests and publish the complete new
    registry (devices, dev_config, cursors), the keys given out and the
    rejected requests as one new snapshot.

    The keys are numbered from a checkpoint, so every table written here sees
    the same numbering.
    """
    folder = folder or new_folder(spark, "registry")
    reg = G.register_devices(fleet.registrations, fleet.devices, fleet.dev_config, fleet.cursors, spark)
    return RegistrySnapshot(
        path=folder,
        new_keys=save(spark, reg.new_keys, folder, "new_keys", NEW_KEYS),
        devices=save(spark, reg.devices, folder, "devices", schemas.DEVICES),
        dev_config=save(spark, reg.dev_config, folder, "dev_config", schemas.DEV_CONFIG),
        cursors=save(spark, reg.cursors, folder, "cursors", schemas.CURSORS),
        rejects=save(spark, reg.rejects, folder, "rejects", schemas.REGISTRATION_REJECTS),
    )


def ring_capacity(spark: SparkSession, folder: str) -> DataFrame:
    """Ring size of every registration request."""
    requests = load_fleet(spark, folder).registrations
    return G.ring_capacity(requests).select("req_id", "devname", "interval_s", "retention_h", "numrows")


def assign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Keys the pending registrations would receive, in name order."""
    fleet = load_fleet(spark, folder)
    verdicts = G.request_verdicts(fleet.registrations, fleet.devices)
    names = verdicts.where(F.col("reject_reason").isNull()).select("devname")
    return G.assign_keys(names, fleet.devices, fleet.dev_config, fleet.cursors, spark).select(
        "devname", "devid", "dmid", "rrcid"
    )


def registration_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Registration requests that change nothing, with the reason, as written
    next to the new registry snapshot."""
    return register_snapshot(spark, load_fleet(spark, folder)).rejects.select("req_id", "devname", "reject_reason")


def register_fleet(spark: SparkSession, folder: str) -> DataFrame:
    """The registry after registering the pending requests, one row per device."""
    snap = register_snapshot(spark, load_fleet(spark, folder))
    return G.registry_view(snap.devices, snap.dev_config, snap.cursors, snap.new_keys)
