"""DuckDB statements of what the post-ingest jobs return (see feed_sql)."""

from fleetring.plans.feed_sql import STORE_CTE, STREAM_STORE_CTE
from fleetring.plans.registry_sql import REGISTERED_CTE

DATED_CTE = (
    STORE_CTE
    + """,
dated AS (
  SELECT r.*, h.h, h.u, h.numrows, h.interval_s,
         h.u - to_microseconds(CAST((h.h - r.tick) * h.interval_s AS BIGINT) * 1000000) AS updatetime
  FROM readings r JOIN heads h ON r.devid = h.devid)
"""
)

INGEST_UPLOADS = "WITH " + STORE_CTE + "SELECT devid, tick, rrid, arrived_at, seq, datastring FROM readings"

UPSERT_LATEST = "WITH " + STORE_CTE + "SELECT devid, tick, rrid, arrived_at, seq, datastring FROM merged"

ADVANCE_CURSORS = (
    "WITH "
    + STORE_CTE
    + """
SELECT c.rrcid, c.devid,
       CASE WHEN h.reported THEN h.h ELSE c.rrid - 1 END AS head_tick,
       CAST(CASE WHEN h.reported THEN ((h.h % h.numrows) + h.numrows) % h.numrows + 1 ELSE c.rrid END AS INTEGER) AS rrid,
       CASE WHEN h.reported THEN h.u ELSE c.updatetime END AS updatetime
FROM cursors c LEFT JOIN heads h ON h.rrcid = c.rrcid AND h.devid = c.devid
"""
)

CURRENT_TIMELINE = (
    "WITH "
    + DATED_CTE
    + """
SELECT DISTINCT d.updatetime, d.datastring, v.devname
FROM dated d JOIN devices v ON v.devid = d.devid
WHERE v.devname IS NOT NULL
ORDER BY devname, updatetime
"""
)

FLEET_CAPACITY_REPORT = (
    "WITH "
    + STORE_CTE
    + """
SELECT h.devid, h.numrows, count(DISTINCT r.tick) AS retained,
       count(DISTINCT r.tick) / h.numrows AS fill_ratio,
       h.u - to_microseconds(CAST((h.h - min(r.tick)) * h.interval_s AS BIGINT) * 1000000) AS oldest,
       h.u - to_microseconds(CAST((h.h - max(r.tick)) * h.interval_s AS BIGINT) * 1000000) AS newest
FROM heads h LEFT JOIN readings r ON r.devid = h.devid
GROUP BY h.devid, h.numrows, h.u, h.h, h.interval_s
"""
)

TIMELINE_GAPS = (
    "WITH "
    + STORE_CTE
    + """,
t AS (SELECT DISTINCT devid, tick FROM readings),
p AS (SELECT devid, tick, lag(tick) OVER (PARTITION BY devid ORDER BY tick) AS prev FROM t)
SELECT p.devid, p.prev + 1 AS gap_start_tick, p.tick - 1 AS gap_end_tick, p.tick - p.prev - 1 AS missing,
       h.u - to_microseconds(CAST((h.h - p.prev - 1) * h.interval_s AS BIGINT) * 1000000) AS gap_from,
       h.u - to_microseconds(CAST((h.h - p.tick + 1) * h.interval_s AS BIGINT) * 1000000) AS gap_to
FROM p JOIN heads h ON h.devid = p.devid
WHERE p.tick - p.prev > 1
"""
)

TIMELINE_DRIFT = (
    "WITH "
    + DATED_CTE
    + """
SELECT devid, tick, arrived_at, updatetime, (epoch_us(updatetime) - epoch_us(arrived_at)) / 1e6 AS drift_s
FROM dated WHERE arrived_at IS NOT NULL
"""
)

LATEST_READING_PER_DEVICE = (
    "WITH "
    + DATED_CTE
    + """,
tl AS (SELECT DISTINCT d.updatetime, d.datastring, v.devname
       FROM dated d JOIN devices v ON v.devid = d.devid WHERE v.devname IS NOT NULL)
SELECT devname, max(updatetime) AS updatetime, arg_max(datastring, (updatetime, datastring)) AS datastring,
       count(*) AS n_readings
FROM tl GROUP BY devname
"""
)

DENSE_TIMELINE = (
    "WITH "
    + STORE_CTE
    + """,
grid AS (SELECT h.*, a.age FROM heads h, LATERAL (SELECT unnest(range(h.numrows)) AS age) a)
SELECT g.devid, g.h - g.age AS tick, CAST((((g.h - g.age) % g.numrows) + g.numrows) % g.numrows + 1 AS INTEGER) AS rrid,
       g.u - to_microseconds(CAST(g.age * g.interval_s AS BIGINT) * 1000000) AS updatetime, r.datastring
FROM grid g LEFT JOIN readings r ON r.devid = g.devid AND r.tick = g.h - g.age
"""
)

STREAM_INGEST = "WITH " + STREAM_STORE_CTE + "SELECT devid, tick, rrid, arrived_at, seq, datastring FROM readings"

REGISTER_THEN_INGEST = (
    "WITH " + REGISTERED_CTE + STORE_CTE.lstrip() + "SELECT devid, tick, rrid, arrived_at, seq, datastring FROM readings"
)

TIMELINE_AS_OF = (
    "WITH upload_lines AS (SELECT * FROM main.upload_lines WHERE received_at <= TIMESTAMPTZ '2025-06-09 00:00:00+00'),"
    + CURRENT_TIMELINE[len("WITH ") :]
)
