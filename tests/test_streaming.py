"""The stream store equals its batch statement, whatever the micro-batches and the
order of files, after every one of them and across restarts."""

import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fleetring.operators import metrics as M
from fleetring.operators import status as S
from fleetring.operators import timeline as T
from fleetring.operators.devices import device_settings
from fleetring.plans import current_sql, streams
from fleetring.sources.tables import load_fleet
from fleetring.sources.uploads import FILE_LINES, number_lines
from fleetring.streaming import ingest as SI
from fleetring.streaming.store import StreamStore
from tests import brute
from tests.frames import assert_same_rows, duck, duck_rows, spark_rows


def _split_feed(spark, folder, parts):
    """Copy the feed into ``parts`` files in feed order, one per micro-batch."""
    target = tempfile.mkdtemp(prefix="feed-")
    lines = load_fleet(spark, folder).upload_lines
    bounds = lines.approxQuantile("line_id", [i / parts for i in range(1, parts)], 0.0)
    edges = [None, *bounds, None]
    for i in range(parts):
        part = lines
        if edges[i] is not None:
            part = part.where(F.col("line_id") > edges[i])
        if edges[i + 1] is not None:
            part = part.where(F.col("line_id") <= edges[i + 1])
        part.coalesce(1).write.parquet(os.path.join(target, f"part{i:03d}"))
    return target


def test_stream_equals_batch_statement(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    got = spark_rows(streams.stream_ingest(spark, folder))
    want = duck_rows(duck(folder), current_sql.STREAM_INGEST)
    assert_same_rows(got, want)


def _last_seen(fleet, uploads):
    """Accepted lines per device, worked out line by line from the judged uploads."""
    cursors = device_settings(fleet.dev_config, fleet.cursors).select("devid", "cursor_time")
    newest = {r.devid: r.cursor_time for r in cursors.collect()}
    seen = {}
    for line in sorted(uploads, key=lambda r: r.seq):
        if line.arrived_at >= newest[line.devid]:
            newest[line.devid] = line.arrived_at
            seen[line.devid] = (seen.get(line.devid, (0,))[0] + 1, line.arrived_at, line.seq)
    return seen


@pytest.mark.parametrize("globs", [("part000", "part00[01]", "part*"), ("part003", "part00[23]", "part00[023]", "part*")])
def test_every_table_is_right_after_every_batch(spark, data_dir, globs):
    """One stream, stopped and restarted, with files in feed order and out of it."""
    folder = os.path.join(data_dir, "odd")
    fleet = load_fleet(spark, folder)
    feed, root = _split_feed(spark, folder, 4), tempfile.mkdtemp(prefix="stream-")
    derived = (streams.METRICS, streams.STATUS_EVENTS)
    for glob in globs:
        path = os.path.join(feed, glob)
        store, query = SI.ingest_feed(fleet, SI.feed_stream(spark, path, 1), root, derived)
        query.awaitTermination()
        read = spark.read.parquet(path)
        lines = store.lines().select("seq", "arrived_at", "devid", "reject_reason", "tick").collect()
        assert Counter(r.seq for r in lines) == Counter(r.line_id for r in read.select("line_id").collect())
        readable = [r for r in lines if r.reject_reason in (None, "late")]
        seen = _last_seen(fleet, readable)
        state = store.state().where("reported").collect()
        assert {r.devid: (r.n_accepted, r.head_time, r.last_seq) for r in state} == seen
        assert sum(r.tick is not None for r in lines) == sum(n for n, *_ in seen.values())
        timeline = T.current_timeline(store.readings(), store.state(), fleet.devices)
        assert_same_rows(spark_rows(store.table("metrics")), spark_rows(M.metrics(timeline)))
        assert_same_rows(spark_rows(store.table("status_events")), spark_rows(S.status_events(timeline)))
    want = duck_rows(duck(folder), current_sql.STREAM_INGEST)
    assert_same_rows(spark_rows(store.readings()), want)
    assert not SI.quarantine(store).where("reject_reason = 'late'").isEmpty()


def test_a_repeated_batch_replaces_itself(spark, data_dir):
    fleet = load_fleet(spark, os.path.join(data_dir, "sf0.001"))
    uploads = SI.read_uploads(fleet.upload_lines)
    store = StreamStore(spark, fleet, tempfile.mkdtemp(prefix="store-"), parts=3)
    store.start()
    middle = fleet.upload_lines.approxQuantile("line_id", [0.5], 0.0)[0]
    first, second = uploads.where(F.col("seq") <= middle), uploads.where(F.col("seq") > middle)
    store.apply(first, 0)
    store.apply(second, 1)
    once = spark_rows(store.readings()), spark_rows(store.state().drop("moved_in")), store.lines().count()
    store.apply(second, 1)
    store.start()
    again = spark_rows(store.readings()), spark_rows(store.state().drop("moved_in")), store.lines().count()
    assert_same_rows(once[0], again[0])
    assert_same_rows(once[1], again[1])
    assert once[2] == again[2] == fleet.upload_lines.count()


def test_last_status_is_that_of_the_newest_line(spark, data_dir):
    store = streams.run_ingest(spark, os.path.join(data_dir, "odd"))
    payloads = {(r.devid, r.seq): r.payload for r in store.lines().where("tick is not null").collect()}
    seen = store.state().where("reported").collect()
    first = lambda text: brute.items(brute.load(text))[:1] or [None]
    status = lambda item: brute.whole(item.get("status")) if isinstance(item, dict) else None
    assert seen and all(r.last_status == status(first(payloads[r.devid, r.last_seq])[0]) for r in seen)


def test_text_files_out_of_order(spark, data_dir):
    """Files picked up in any order, with all kinds of line ends, across a restart."""
    fleet = load_fleet(spark, os.path.join(data_dir, "sf0.001"))
    device = fleet.devices.join(device_settings(fleet.dev_config, fleet.cursors), "devid").orderBy("devid").first()
    path = F.regexp_extract(F.col("_metadata.file_path"), r"upload-(\d+)", 1).cast("long")
    arrived = F.timestamp_seconds(F.unix_timestamp(F.lit(device.cursor_time)) + path * device.interval_s)
    results = []
    for order in ([0, 1, 2, 3], [3, 1, 0, 2]):
        folder, root = tempfile.mkdtemp(prefix="collector-"), tempfile.mkdtemp(prefix="stream-")
        for i in order:
            # Upload lines made up for the test.
            ends = ["\n", "\r\n", "\r", "\n"]
            with open(os.path.join(folder, f"upload-{i}.txt"), "w", encoding="utf-8", newline="") as handle:
                handle.write("".join(f'{{"status":{10 * i + k}}}\t{device.devname}{ends[k]}' for k in range(4)) + "broken\n")
            store, query = SI.ingest_files(spark, fleet, folder, root, arrived)
            query.awaitTermination()
        results.append(sorted(map(str, SI.lines_with_fate(store).collect())))
        rows = SI.lines_with_fate(store).where("reject_reason is null").collect()
        first = min(r.tick for r in rows)
        assert sorted((r.tick - first, r.payload, r.kept) for r in rows) == [(i, f'{{"status":{10 * i + k}}}', k == 3) for i in range(4) for k in range(4)]
    assert results[0] == results[1] and len(results[0]) == 20


def test_lines_are_shuffled_neither_to_be_numbered_nor_to_be_read_back(nothing_small, data_dir):
    spark = nothing_small
    text = spark.createDataFrame([(None, "a", 0, 7, "x"), (None, "a", 0, 8, "y"), (None, "b", 0, 9, "z")], FILE_LINES)
    numbered = number_lines(text)
    stored = streams.run_ingest(spark, os.path.join(data_dir, "sf0.001")).lines()
    for lines in (numbered, stored):
        assert "SortMergeJoin" not in lines._jdf.queryExecution().executedPlan().toString()
    ids = {r.line: r.line_id for r in numbered.collect()}
    assert ids["y"] == ids["x"] + 1 and ids["z"] not in (ids["x"], ids["y"])
