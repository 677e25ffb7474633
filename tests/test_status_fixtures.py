"""Condition intervals from status words, traced by hand."""

import json

from fleetring.operators.status import status_events
from tests.builders import TIMELINE, at, seconds


def timeline(spark, rows):
    return spark.createDataFrame(rows, TIMELINE)


def payload(status, masks):
    body = {"status masks": masks}
    if status is not None:
        body["status"] = status
    return json.dumps(body)


def events(df, per_device=True):
    out = status_events(df, per_device=per_device).collect()
    return sorted(
        (r.devname, r.state, seconds(r.start_time), None if r.end_time is None else seconds(r.end_time), r.status)
        for r in out
    )


def test_rises_pair_with_the_next_fall(spark):
    masks = {"warmup": 1, "fault": 6}
    statuses = [1, 0, 2, 6, 0, None, 4, 0, 10]
    df = timeline(spark, [(at(10 * i), payload(s, masks), "dev") for i, s in enumerate(statuses)])
    assert events(df) == [("dev", "fault", 20.0, 40.0, "0x2"), ("dev", "fault", 80.0, None, "0xa")]


def test_a_null_sample_hides_a_fall_so_two_rises_share_an_end(spark):
    statuses = [0, 1, None, 0, 1, 0]
    df = timeline(spark, [(at(10 * i), payload(s, {"on": 1}), "dev") for i, s in enumerate(statuses)])
    assert events(df) == [("dev", "on", 10.0, 50.0, "0x1"), ("dev", "on", 40.0, 50.0, "0x1")]


def test_edges_are_per_device_unless_asked_otherwise(spark):
    rows = [(at(t), payload(0, {"s": 1}), "a") for t in (0, 10, 20)]
    rows += [(at(t), payload(1, {"s": 1}), "b") for t in (5, 15, 25)]
    df = timeline(spark, rows)
    assert events(df) == []
    assert events(df, per_device=False) == [
        ("b", "s", 5.0, None, "0x1"),
        ("b", "s", 15.0, None, "0x1"),
        ("b", "s", 25.0, None, "0x1"),
    ]


def test_sign_bit_alone_is_not_active(spark):
    word = -(2**63)
    rows = [(at(0), payload(0, {"w": word}), "dev"), (at(10), payload(word, {"w": word}), "dev")]
    assert events(timeline(spark, rows)) == []
    rows.append((at(20), payload(word + 1, {"w": 1}), "dev"))
    rows[0] = (at(0), payload(0, {"w": 1}), "dev")
    rows[1] = (at(10), payload(0, {"w": 1}), "dev")
    assert events(timeline(spark, rows)) == [("dev", "w", 20.0, None, "0x8000000000000001")]


def test_masks_as_text_and_repeated_keys(spark):
    rows = [
        (at(0), '{"status":"0","status masks":{"s":"1"}}', "dev"),
        (at(10), '{"status":0,"status":1,"status masks":{"s":5,"s":1}}', "dev"),
        (at(20), '{"status masks":null}', "dev"),
        (at(30), '[{"status":0,"status masks":{"s":1}}]', "dev"),
    ]
    assert events(timeline(spark, rows)) == [("dev", "s", 10.0, 30.0, "0x1")]


def test_strict_run_fails_on_unreadable_masks(spark):
    import pytest

    from fleetring.operators.status import StatusCastFailure, status_cast_failures

    good = timeline(spark, [(at(0), payload(1, {"s": 1}), "dev"), (at(10), '{"status":3}', "dev")])
    assert status_events(good, strict=True).count() == 0
    for text in ('{"status masks":null}', '{"status":1,"status masks":[1]}', '{"status":1,"status masks":{"s":"x"}}', '{"status":1.5,"status masks":{"s":1}}'):
        bad = timeline(spark, [(at(0), text, "dev")])
        assert status_cast_failures(bad).count() == 1
        with pytest.raises(StatusCastFailure):
            status_events(bad, strict=True)
