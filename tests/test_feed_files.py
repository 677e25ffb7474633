"""Collector output files as a feed source."""

import os
import tempfile

from fleetring.sources.uploads import read_feed_files, read_uploads


def test_text_files_become_feed_rows(spark):
    folder = tempfile.mkdtemp(prefix="collector-")
    # Upload lines made up for the test, one file per upload as the collector writes them.
    for i, text in enumerate(['{"status":1}\tlab\r\n', '{"status":2}\n', '{"a":"x\\ty"}\tyard\n']):
        with open(os.path.join(folder, f"upload-{i}.txt"), "w", encoding="utf-8") as handle:
            handle.write(text)
    feed = read_feed_files(spark, folder)
    rows = sorted((r.payload, r.devname) for r in read_uploads(feed).collect())
    assert rows == [('{"a":"x\\ty"}', "yard"), ('{"status":1}', "lab"), ('{"status":2}', "default")]
    assert feed.select("line_id").distinct().count() == 3
    assert feed.where("received_at IS NULL").count() == 0
