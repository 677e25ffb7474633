"""Approximate and watermark-bounded results stay within their stated bounds."""

import bisect
import math
import os

import pytest
from pyspark.sql import functions as F

from fleetring.plans import current, feed, streams
from fleetring.sources.tables import load_fleet
from fleetring.sources.uploads import read_uploads


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_devices_per_hour(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    got = {r.hour: (r.n_lines, r.n_devices) for r in feed.approx_distinct_devices_hourly(spark, folder).collect()}
    exact = (
        read_uploads(load_fleet(spark, folder).upload_lines)
        .groupBy(F.date_trunc("hour", "arrived_at").alias("hour"))
        .agg(F.count("*").alias("n"), F.count_distinct("devname").alias("d"))
        .collect()
    )
    assert len(got) == len(exact)
    for row in exact:
        n_lines, n_devices = got[row.hour]
        assert n_lines == row.n
        assert math.floor(row.d * 0.95) <= n_devices <= math.ceil(row.d * 1.05) and n_devices > 0


def test_quantile_rank_error(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    values = {}
    for r in current.metrics_of(current.ingest_folder(spark, folder)).where("value IS NOT NULL AND metric IS NOT NULL AND unit IS NOT NULL").collect():
        values.setdefault((r.sensorname, r.metric, r.unit), []).append(float(r.value))
    for r in current.approx_metric_quantiles(spark, folder).collect():
        group = sorted(values[(r.sensorname, r.metric, r.unit)])
        n = len(group)
        assert r.n == n
        for q, x in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75), (0.95, r.q95)):
            assert x in group
            # Tied values share every rank between these two counts.
            below, upto = bisect.bisect_left(group, x), bisect.bisect_right(group, x)
            assert below + 1 <= math.ceil(q * n + 0.01 * n) and upto >= math.floor(q * n - 0.01 * n)


def test_stream_counts_within_watermark_bounds(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    got = {(r.devname, r.window_start): r.n_lines for r in streams.stream_upload_counts(spark, folder).collect()}
    lines = sorted(
        (r.seq, r.arrived_at, r.devname) for r in read_uploads(load_fleet(spark, folder).upload_lines).collect()
    )
    window = 300
    sure, total, bound = {}, {}, None
    for seq, arrived, name in lines:
        key = (name, arrived.timestamp() // window * window)
        total[key] = total.get(key, 0) + 1
        if bound is None or arrived.timestamp() >= bound.timestamp() - 600:
            sure[key] = sure.get(key, 0) + 1
        bound = arrived if bound is None or arrived > bound else bound
    for (name, start), n in got.items():
        key = (name, start.timestamp())
        assert sure.get(key, 0) <= n <= total[key]
