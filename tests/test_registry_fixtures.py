"""Bulk registration: capacity, rejects, keys and idempotence."""

from pyspark.sql import functions as F

from fleetring import schemas
from fleetring.operators.registry import register_devices
from tests.builders import at


def requests(spark, rows):
    return spark.createDataFrame(
        [(i + 1, at(i), sn, name, interval, hours) for i, (sn, name, interval, hours) in enumerate(rows)],
        schemas.REGISTRATIONS,
    )


def empty(spark, schema):
    return spark.createDataFrame([], schema)


def test_two_batches(spark):
    batch1 = requests(
        spark,
        [("SN-1", "lab", 10, 40), ("SN-2", "roof", 7, 1), ("SN-3", "shed", 7200, 1), ("SN-4", "yard", 0, 1)],
    )
    reg = register_devices(
        batch1, empty(spark, schemas.DEVICES), empty(spark, schemas.DEV_CONFIG), empty(spark, schemas.CURSORS), spark
    )
    devices = sorted((r.devid, r.devname) for r in reg.devices.collect())
    assert devices == [(1, "lab"), (2, "roof")]
    assert sorted((r.devid, r.numrows) for r in reg.dev_config.collect()) == [(1, 14400), (2, 514)]
    assert sorted((r.devid, r.rrid) for r in reg.cursors.collect()) == [(1, 1), (2, 1)]
    assert sorted((r.devname, r.reject_reason) for r in reg.rejects.collect()) == [
        ("shed", "no_slots"),
        ("yard", "bad_interval"),
    ]

    batch2 = requests(spark, [("SN-1", "lab", 10, 40), ("SN-5", "attic", 60, 1), ("SN-6", "attic", 30, 1)])
    reg2 = register_devices(batch2, reg.devices, reg.dev_config, reg.cursors, spark)
    assert sorted((r.devid, r.devname) for r in reg2.devices.collect()) == [(1, "lab"), (2, "roof"), (3, "attic")]
    assert reg2.dev_config.where(F.col("devid") == 3).first().numrows == 60
    assert sorted((r.devname, r.reject_reason) for r in reg2.rejects.collect()) == [
        ("attic", "duplicate_request"),
        ("lab", "already_registered"),
    ]

    again = register_devices(batch2, reg2.devices, reg2.dev_config, reg2.cursors, spark)
    assert again.devices.count() == 3 and again.new_keys.count() == 0


def test_names_compare_bytewise_and_keys_follow_name_order(spark):
    batch = requests(spark, [(None, "b", 10, 1), (None, "B", 10, 1), (None, "b ", 10, 1)])
    devices = spark.createDataFrame([(7, "SN", "x")], schemas.DEVICES)
    config = spark.createDataFrame([(9, 7, 10, 10)], schemas.DEV_CONFIG)
    cursors = spark.createDataFrame([(4, 1, 7, at(0))], schemas.CURSORS)
    reg = register_devices(batch, devices, config, cursors, spark)
    keys = sorted((r.devname, r.devid, r.dmid, r.rrcid) for r in reg.new_keys.collect())
    assert keys == [("B", 8, 10, 5), ("b", 9, 11, 6), ("b ", 10, 12, 7)]
