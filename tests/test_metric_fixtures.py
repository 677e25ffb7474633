"""Lax JSON paths and typing of measurements."""

from decimal import Decimal

import pytest

from fleetring.operators.metrics import CastFailure, explode_sensors, metric_cast_failures, metrics
from tests.builders import TIMELINE, at

WELL_FORMED = (
    '{"status": 2, "status masks": {"warmup": 1, "fault": 6}, "output": ['
    '{"sensor": "climate", "data": ['
    '{"name": "temperature", "timemillis": 1000, "value": 21.5, "unit": "C"},'
    '{"name": "humidity", "timemillis": 1000, "value": 40, "unit": "%"}]},'
    '{"sensor": "dust", "data": [{"name": "pm2.5", "timemillis": 1005, "value": "7.25", "unit": "ug/m3"}]}]}'
)


def rows_of(spark, payload):
    df = spark.createDataFrame([(at(0), payload, "dev")], TIMELINE)
    out = metrics(df).collect()
    return sorted(
        ((r.sensorname, r.metric, r.timemillis, r.value, r.unit) for r in out),
        key=lambda r: tuple("" if v is None else str(v) for v in r),
    )


def test_well_formed_payload(spark):
    assert rows_of(spark, WELL_FORMED) == [
        ("climate", "humidity", 1000, Decimal("40"), "%"),
        ("climate", "temperature", 1000, Decimal("21.5"), "C"),
        ("dust", "pm2.5", 1005, Decimal("7.25"), "ug/m3"),
    ]


@pytest.mark.parametrize(
    "payload, expected",
    [
        ("{}", []),
        ('{"output":[{"sensor":"s"}]}', []),
        ('{"output":[{"sensor":"s","data":[]}]}', []),
        ('{"output":[{"sensor":"s","data":null}]}', [("s", None, None, None, None)]),
        ('{"output":{"sensor":"s","data":{"name":"m","value":1}}}', [("s", "m", None, Decimal("1"), None)]),
        ('[{"output":[{"data":[{"name":"m"}]}]}]', [(None, "m", None, None, None)]),
        ('{"output":[{"data":[{"name":"m","value":"n/a"}]}]}', [(None, "m", None, None, None)]),
        ('{"output":[{"data":[{"name":"m","timemillis":12.5}]}]}', [(None, "m", None, None, None)]),
        ('{"output":[{"data":[{"name":"m","timemillis":2147483648}]}]}', [(None, "m", 2147483648, None, None)]),
        ('{"output":[{"data":[{"name":"m","timemillis":"77"}]}]}', [(None, "m", 77, None, None)]),
    ],
)
def test_lax_paths(spark, payload, expected):
    assert rows_of(spark, payload) == expected


def test_sensor_blocks_count_their_measurements(spark):
    payload = '{"output":[{"sensor":"a","data":[1,2]},{"sensor":"b"},{"sensor":"c","data":null},{"sensor":"d","data":{}}]}'
    df = spark.createDataFrame([(at(0), payload, "dev")], TIMELINE)
    got = sorted((r.sensorname, r.n_data) for r in explode_sensors(df).collect())
    assert got == [("a", 2), ("b", 0), ("c", 1), ("d", 1)]


def test_cast_failures_are_listed_and_strict_mode_raises(spark):
    payload = '{"output":[{"sensor":"s","data":[{"name":"m","timemillis":1.5,"value":"x"},{"name":"ok","value":null}]}]}'
    df = spark.createDataFrame([(at(0), payload, "dev")], TIMELINE)
    got = sorted((r.metric, r.field, r.raw) for r in metric_cast_failures(df).collect())
    assert got == [("m", "timemillis", "1.5"), ("m", "value", "x")]
    with pytest.raises(CastFailure):
        metrics(df, strict=True)
