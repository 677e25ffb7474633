"""DuckDB statements of what the feed and ingest jobs return.

They restate the jobs in plain SQL over the source tables, registered as
views under their own names, with a straightforward window per device where
the jobs use two-level scans.  Tests compare the jobs with them.
"""

# Feed lines split into payload and name, then checked, resolved and ticked.
CHECKED_LINES_CTE = r"""
uploads AS (
  SELECT line_id AS seq, received_at AS arrived_at,
         CASE WHEN suffix(line, chr(13)) THEN line[1:length(line) - 1] ELSE line END AS rest
  FROM upload_lines),
split AS (
  SELECT seq, arrived_at,
         CASE WHEN strpos(rest, chr(9)) > 0 THEN regexp_extract(rest, '(?s)^(.*)\t', 1) ELSE rest END AS payload,
         CASE WHEN strpos(rest, chr(9)) > 0 THEN regexp_extract(rest, '(?s)^.*\t(.*)$', 1) ELSE 'default' END AS devname
  FROM uploads),
validated AS (
  SELECT *, CASE WHEN payload = '' THEN 'empty_payload'
                 WHEN octet_length(encode(payload)) > 10239 THEN 'too_large'
                 WHEN NOT json_valid(payload) THEN 'invalid_json' END AS reason0
  FROM split),
cfg AS (
  SELECT * FROM dev_config WHERE devid IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY devid ORDER BY dmid DESC) = 1),
cur AS (
  SELECT * FROM cursors WHERE devid IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY devid ORDER BY rrcid DESC) = 1),
dev AS (
  SELECT cfg.devid, cfg.numrows, cfg.interval_s, cur.rrcid, cur.rrid AS c, cur.updatetime AS t0
  FROM cfg JOIN cur ON cfg.devid = cur.devid),
names AS (
  SELECT d.devname, min(d.devid) AS devid
  FROM devices d JOIN dev ON d.devid = dev.devid
  WHERE d.devname IS NOT NULL GROUP BY d.devname),
resolved AS (
  SELECT v.seq, v.arrived_at, v.payload, v.devname, n.devid,
         coalesce(v.reason0, CASE WHEN n.devid IS NULL THEN 'unknown_device' END) AS reason1
  FROM validated v LEFT JOIN names n ON v.devname = n.devname),
timed AS (
  SELECT r.*, dev.numrows, dev.interval_s, dev.c, dev.t0,
         coalesce(r.reason1, CASE WHEN r.arrived_at < dev.t0 THEN 'late' END) AS reject_reason
  FROM resolved r LEFT JOIN dev ON r.devid = dev.devid),
stepped AS (
  SELECT *,
         (2 * (epoch_us(arrived_at) - coalesce(lag(epoch_us(arrived_at)) OVER w, epoch_us(t0)))
          + interval_s * 1000000) // (2 * interval_s * 1000000) AS step
  FROM timed WHERE reject_reason IS NULL
  WINDOW w AS (PARTITION BY devid ORDER BY arrived_at, seq)),
ticked AS (
  SELECT *, (c - 1) + sum(step) OVER (PARTITION BY devid ORDER BY arrived_at, seq
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tick
  FROM stepped)
"""

# The ring export as readings, the merged store, heads and the kept readings,
# continuing either statement of the checked lines.
STORE_TAIL = r""",
migrated AS (
  SELECT s.devid, (dev.c - 1) - (((dev.c - s.rrid) % dev.numrows) + dev.numrows) % dev.numrows AS tick,
         s.rrid, s.datastring
  FROM (SELECT DISTINCT devid, rrid, datastring FROM ring_slots
        WHERE datastring IS NOT NULL AND devid IS NOT NULL) s
  JOIN dev ON s.devid = dev.devid
  WHERE s.rrid BETWEEN 1 AND dev.numrows),
latest AS (
  SELECT devid, tick, CAST(((tick % numrows) + numrows) % numrows + 1 AS INTEGER) AS rrid, arrived_at, seq,
         payload AS datastring
  FROM ticked
  QUALIFY row_number() OVER (PARTITION BY devid, tick ORDER BY arrived_at DESC, seq DESC) = 1),
merged AS (
  SELECT m.devid, m.tick, m.rrid, CAST(NULL AS TIMESTAMPTZ) AS arrived_at, CAST(NULL AS BIGINT) AS seq, m.datastring
  FROM migrated m
  WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.devid = m.devid AND l.tick = m.tick)
  UNION ALL
  SELECT * FROM latest),
heads AS (
  SELECT dev.devid, dev.numrows, dev.interval_s, dev.rrcid,
         coalesce(a.h, dev.c - 1) AS h, coalesce(a.u, dev.t0) AS u, a.h IS NOT NULL AS reported
  FROM dev LEFT JOIN (SELECT devid, max(tick) AS h, max(arrived_at) AS u FROM ticked GROUP BY devid) a
       ON dev.devid = a.devid),
readings AS (
  SELECT m.* FROM merged m JOIN heads h ON m.devid = h.devid
  WHERE m.tick > h.h - h.numrows AND m.tick <= h.h)
"""

STORE_CTE = CHECKED_LINES_CTE + STORE_TAIL

READ_UPLOADS = "WITH " + CHECKED_LINES_CTE + "SELECT seq, arrived_at, payload, devname FROM split"

VALIDATE_PAYLOADS = (
    "WITH " + CHECKED_LINES_CTE + "SELECT seq, arrived_at, payload, devname, reason0 AS reject_reason FROM validated"
)

RESOLVE_DEVICES = (
    "WITH "
    + CHECKED_LINES_CTE
    + "SELECT seq, arrived_at, payload, devname, devid, reason1 AS reject_reason FROM resolved"
)

ASSIGN_TICKS = (
    "WITH "
    + CHECKED_LINES_CTE
    + """
SELECT seq, devid, arrived_at, step, tick, reject_reason FROM ticked
UNION ALL
SELECT seq, devid, arrived_at, NULL, NULL, reject_reason FROM timed WHERE reject_reason = 'late'
"""
)

WRAP_SLOTS = (
    "WITH "
    + CHECKED_LINES_CTE
    + "SELECT seq, devid, tick, CAST(((tick % numrows) + numrows) % numrows + 1 AS INTEGER) AS rrid FROM ticked"
)

UPLOAD_REJECTS = (
    "WITH "
    + CHECKED_LINES_CTE
    + "SELECT seq, arrived_at, payload, devname, reject_reason FROM timed WHERE reject_reason IS NOT NULL"
)

REJECT_SUMMARY = (
    "WITH "
    + CHECKED_LINES_CTE
    + """
SELECT devname, reject_reason, count(*) AS n_lines, min(arrived_at) AS first_at, max(arrived_at) AS last_at
FROM timed WHERE reject_reason IS NOT NULL GROUP BY devname, reject_reason
"""
)

LATE_UPLOADS = (
    "WITH "
    + CHECKED_LINES_CTE
    + """
SELECT devid, count(*) AS n_late, any_value(t0) AS cursor_time,
       max(epoch_us(t0) - epoch_us(arrived_at)) / 1e6 AS max_lateness_s, max(arrived_at) AS last_late_at
FROM timed WHERE reject_reason = 'late' GROUP BY devid
"""
)

UPLOAD_COUNTS_HOURLY = (
    "WITH "
    + CHECKED_LINES_CTE
    + """,
verdict AS (
  SELECT t.seq, t.arrived_at, t.payload, t.devname, t.reject_reason IS NULL AS accepted FROM timed t)
SELECT devname, date_trunc('hour', arrived_at) AS hour, count(*) AS n_lines,
       CAST(sum(CASE WHEN accepted THEN 1 ELSE 0 END) AS BIGINT) AS n_accepted,
       CAST(sum(CASE WHEN accepted THEN 0 ELSE 1 END) AS BIGINT) AS n_rejected,
       CAST(sum(octet_length(encode(payload))) AS BIGINT) AS payload_bytes
FROM verdict GROUP BY devname, date_trunc('hour', arrived_at)
"""
)

PAYLOAD_SIZE_PROFILE = (
    "WITH "
    + CHECKED_LINES_CTE
    + """
SELECT devname, count(*) AS n_lines, min(octet_length(encode(payload))) AS min_bytes,
       max(octet_length(encode(payload))) AS max_bytes, avg(octet_length(encode(payload))) AS avg_bytes,
       count(*) FILTER (WHERE payload = '') AS n_empty,
       count(*) FILTER (WHERE octet_length(encode(payload)) > 10239) AS n_over_limit
FROM split GROUP BY devname
"""
)

TOP_DEVICES_BY_UPLOADS = (
    "WITH "
    + CHECKED_LINES_CTE
    + """,
counts AS (SELECT devname, count(*) AS n_lines FROM split GROUP BY devname)
SELECT CAST(row_number() OVER (ORDER BY n_lines DESC, devname) AS INTEGER) AS rank, devname, n_lines,
       n_lines / (SELECT sum(n_lines) FROM counts) AS share
FROM counts ORDER BY n_lines DESC, devname LIMIT 10
"""
)

DUPLICATE_LINES = (
    "WITH "
    + CHECKED_LINES_CTE
    + """
SELECT devname, payload, count(*) AS n_rows, count(DISTINCT seq) AS n_line_ids,
       min(arrived_at) AS first_at, max(arrived_at) AS last_at
FROM split GROUP BY devname, payload HAVING count(*) >= 2
"""
)

TICK_COLLISIONS = (
    "WITH "
    + CHECKED_LINES_CTE
    + """
SELECT devid, count(*) AS n_accepted, count(DISTINCT tick) AS n_ticks,
       count(*) - count(DISTINCT tick) AS overwritten,
       max(n) AS max_per_tick
FROM (SELECT devid, tick, count(*) OVER (PARTITION BY devid, tick) AS n FROM ticked)
GROUP BY devid
"""
)

CONNECTIVITY_SESSIONS = (
    "WITH "
    + CHECKED_LINES_CTE
    + """,
gaps AS (
  SELECT devid, arrived_at,
         CASE WHEN lag(arrived_at) OVER w IS NULL
                OR epoch_us(arrived_at) - epoch_us(lag(arrived_at) OVER w) > 600000000 THEN 1 ELSE 0 END AS starts
  FROM ticked WINDOW w AS (PARTITION BY devid ORDER BY arrived_at, seq)),
numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY devid ORDER BY arrived_at ROWS UNBOUNDED PRECEDING) AS session
  FROM gaps)
SELECT devid, min(arrived_at) AS session_start, max(arrived_at) AS session_end, count(*) AS n_lines,
       (epoch_us(max(arrived_at)) - epoch_us(min(arrived_at))) / 1e6 AS duration_s
FROM numbered GROUP BY devid, session
"""
)

SILENT_DEVICES = (
    "WITH "
    + CHECKED_LINES_CTE
    + """,
last_seen AS (
  SELECT dev.devid, coalesce(max(t.arrived_at), any_value(dev.t0)) AS last_seen
  FROM dev LEFT JOIN ticked t ON t.devid = dev.devid GROUP BY dev.devid)
SELECT l.devid, d.devname, l.last_seen,
       ((SELECT epoch_us(max(received_at)) FROM upload_lines) - epoch_us(l.last_seen)) / 3.6e9 AS silent_hours
FROM last_seen l JOIN devices d ON d.devid = l.devid
WHERE epoch_us(l.last_seen) < (SELECT epoch_us(max(received_at)) FROM upload_lines) - 86400000000
"""
)

# Ingest in feed order, as the stream applies lines: a line is also late when
# it arrived before an earlier line (by seq) of its device.
STREAM_CHECKED_CTE = CHECKED_LINES_CTE.split("timed AS (")[0] + r"""timed0 AS (
  SELECT r.*, dev.numrows, dev.interval_s, dev.c, dev.t0
  FROM resolved r LEFT JOIN dev ON r.devid = dev.devid),
timed AS (
  SELECT *, coalesce(reason1, CASE WHEN arrived_at < greatest(t0, coalesce(
           max(arrived_at) FILTER (WHERE reason1 IS NULL) OVER (PARTITION BY devid ORDER BY seq
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), t0)) THEN 'late' END) AS reject_reason
  FROM timed0),
stepped AS (
  SELECT *,
         (2 * (epoch_us(arrived_at) - coalesce(lag(epoch_us(arrived_at)) OVER w, epoch_us(t0)))
          + interval_s * 1000000) // (2 * interval_s * 1000000) AS step
  FROM timed WHERE reject_reason IS NULL
  WINDOW w AS (PARTITION BY devid ORDER BY seq, arrived_at)),
ticked AS (
  SELECT *, (c - 1) + sum(step) OVER (PARTITION BY devid ORDER BY seq, arrived_at
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tick
  FROM stepped)
"""

STREAM_STORE_CTE = STREAM_CHECKED_CTE + STORE_TAIL
