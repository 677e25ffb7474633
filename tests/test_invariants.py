"""Invariants of an ingest over real tables."""

import os

import pytest
from pyspark.sql import functions as F

from fleetring.plans.current import events_of
from fleetring.plans.store import ingest_folder
from fleetring.sources.tables import load_fleet


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def snap(request, spark, data_dir):
    folder = os.path.join(data_dir, request.param)
    return load_fleet(spark, folder), ingest_folder(spark, folder)


def test_no_device_keeps_more_than_its_ring(snap):
    _, s = snap
    kept = s.readings.groupBy("devid").agg(F.count_distinct("tick").alias("n"), F.min("tick").alias("lo"), F.max("tick").alias("hi"))
    bad = kept.join(s.heads, "devid").where(
        (F.col("n") > F.col("numrows")) | (F.col("lo") <= F.col("head_tick") - F.col("numrows")) | (F.col("hi") > F.col("head_tick"))
    )
    assert bad.count() == 0


def test_slots_follow_ticks(snap):
    _, s = snap
    bad = s.readings.join(s.heads.select("devid", "numrows"), "devid").where(
        F.col("rrid") != F.pmod("tick", "numrows") + 1
    )
    assert bad.count() == 0


def test_every_line_is_accepted_or_quarantined_once(snap):
    fleet, s = snap
    assert s.lines.count() == fleet.upload_lines.count()
    accepted = s.lines.where(F.col("tick").isNotNull()).count()
    assert accepted + s.rejects.count() == fleet.upload_lines.count()
    assert s.lines.where(F.col("tick").isNotNull() & F.col("reject_reason").isNotNull()).count() == 0


def test_every_end_is_after_its_start(snap):
    _, s = snap
    events = events_of(s)
    assert events.where(F.col("end_time").isNotNull() & (F.col("end_time") <= F.col("start_time"))).count() == 0


def test_rejected_lines_never_move_a_cursor(snap):
    _, s = snap
    moved = s.cursors.join(s.heads.where(~F.col("reported")).select("rrcid"), "rrcid")
    assert moved.where(F.col("head_tick") != F.col("rrid").cast("bigint") - 1).count() == 0
