"""Splitting and checking upload lines."""

from pyspark.sql import functions as F

from fleetring import schemas
from fleetring.operators.devices import device_settings, resolve_devices
from fleetring.operators.validate import validate_payloads
from fleetring.sources.uploads import read_uploads
from tests.builders import at, tables


def lines(spark, texts):
    return spark.createDataFrame([(i + 1, at(i), t) for i, t in enumerate(texts)], schemas.UPLOAD_LINES)


def test_split_on_the_last_tab_and_one_carriage_return(spark):
    df = read_uploads(lines(spark, ['{"a":1}\tlab', '{"a":"x\ty"}\tlab\r', "{}", "\tlab", "p\tq\tr\r\r"]))
    got = [(r.payload, r.devname) for r in df.orderBy("seq").collect()]
    assert got == [('{"a":1}', "lab"), ('{"a":"x\ty"}', "lab"), ("{}", "default"), ("", "lab"), ("p\tq", "r\r")]


def test_reasons(spark):
    # Payloads below are made up for the test, including the broken ones.
    big = '{"k":"' + "x" * 10240 + '"}'
    texts = [
        '{"status":0}\tlab',
        '{"note":"a \\"b\\""}\tlab',
        '{"status":0}\tghost',
        '{"status":0}',
        '{"status":\tlab',
        "\tlab",
        big + "\tlab",
        '{"a":1} trailing\tlab',
        '{"a":1}}\tlab',
        '[1,2]]\tlab',
        ' {"a":1,"a":2} \tlab',
        "NaN\tlab",
        "[1,]\tlab",
    ]
    devices, config, cursors, _ = tables(spark, [(1, "SN-1", "lab")], [(1, 1, 6, 10)], [(1, 1, 1, at(0))])
    checked = resolve_devices(
        validate_payloads(read_uploads(lines(spark, texts))), devices, device_settings(config, cursors)
    )
    got = [r.reject_reason for r in checked.orderBy("seq").collect()]
    assert got == [
        None,
        None,
        "unknown_device",
        "unknown_device",
        "invalid_json",
        "empty_payload",
        "too_large",
        "invalid_json",
        "invalid_json",
        "invalid_json",
        None,
        "invalid_json",
        "invalid_json",
    ]
    assert checked.where(F.col("seq") == 2).first().payload == '{"note":"a \\"b\\""}'
