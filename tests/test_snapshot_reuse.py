"""Published snapshots: reuse across sessions, changed inputs and lost folders."""

import os
import shutil
from decimal import Decimal

from fleetring.operators import metric_reports
from fleetring.plans import current, feed, ring, store
from fleetring.schemas import SOURCE_TABLES


def copied(data_dir, tmp_path):
    """A copy of the tables that may be changed, also where the tables may not."""
    folder = tmp_path / "fleet"
    folder.mkdir()
    for name in SOURCE_TABLES:
        shutil.copyfile(os.path.join(data_dir, "sf0.001", f"{name}.parquet"), folder / f"{name}.parquet")
    return folder


def test_views_work_in_a_second_session(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    first = {r.view_name: r.n_rows for r in current.publish_sql_views(spark, folder).collect()}
    other = spark.newSession()
    other.conf.set("spark.sql.session.timeZone", "UTC")
    other.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    assert {r.view_name: r.n_rows for r in current.publish_sql_views(other, folder).collect()} == first
    events = current.uploads_to_status_events(other, folder)
    assert other.table("status_events").count() == events.count()


def test_a_moved_snapshot_is_built_again(spark, data_dir, tmp_path):
    folder = str(copied(data_dir, tmp_path))
    snap = store.ingest_folder(spark, folder)
    assert store.ingest_folder(spark, folder).path == snap.path
    os.rename(snap.path.removeprefix("file:"), tmp_path / "moved")
    again = store.ingest_folder(spark, folder)
    assert again.path != snap.path and again.readings.count() > 0


def test_files_at_any_depth_count_as_input(spark, data_dir, tmp_path):
    folder = copied(data_dir, tmp_path)
    lines = folder / "upload_lines.parquet"
    os.makedirs(folder / "deep" / "day=1")
    os.rename(lines, folder / "deep" / "day=1" / "part.parquet")
    os.rename(folder / "deep", lines)
    before = store.input_fingerprint(spark, str(folder))
    os.utime(lines / "day=1" / "part.parquet", (1, 1))
    assert store.input_fingerprint(spark, str(folder)) != before


def test_means_of_very_large_values(spark):
    schema = "devname string, sensorname string, metric string, unit string, updatetime timestamp, value decimal(38,12)"
    rows = spark.createDataFrame([("d", "s", "m", "u", None, Decimal(10) ** 24)], schema)
    for report in (metric_reports.metric_hourly_rollup, metric_reports.fleet_metric_hourly):
        assert [r.avg_value for r in report(rows).collect()] == [1e24]


def test_migrated_readings_are_a_table_of_their_own(spark, data_dir):
    migrated = ring.migrate_legacy_ring(spark, os.path.join(data_dir, "sf0.001"))
    assert len(migrated.inputFiles()) > 0 and "migrated" in migrated.inputFiles()[0]


def test_ticks_need_no_ring(spark, data_dir, tmp_path):
    folder = copied(data_dir, tmp_path)
    ticks = feed.assign_ticks(spark, str(folder))
    path = os.path.dirname(os.path.dirname(ticks.inputFiles()[0].removeprefix("file://")))
    assert sorted(os.listdir(path)) == ["lines", "resolved"]
    assert store.ingest_folder(spark, str(folder)).path.removeprefix("file:") == path
