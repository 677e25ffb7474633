"""DuckDB statements of what the registration jobs return."""

VERDICTS_CTE = """
sized AS (
  SELECT r.*, CASE WHEN interval_s IS NULL OR retention_h IS NULL OR interval_s <= 0 THEN NULL
                   ELSE CAST(trunc(retention_h * 3600 / interval_s) AS INTEGER) END AS numrows
  FROM registrations r),
faults AS (
  SELECT s.*, CASE WHEN interval_s IS NULL OR retention_h IS NULL THEN 'missing_setting'
                   WHEN interval_s <= 0 THEN 'bad_interval'
                   WHEN numrows IS NULL OR numrows < 1 THEN 'no_slots'
                   WHEN devname IN (SELECT devname FROM main.devices WHERE devname IS NOT NULL) THEN 'already_registered'
              END AS fault
  FROM sized s),
verdicts AS (
  SELECT f.*, coalesce(fault, CASE WHEN row_number() OVER (PARTITION BY devname, fault IS NULL
                                                           ORDER BY requested_at, req_id) > 1
                                   THEN 'duplicate_request' END) AS reject_reason
  FROM faults f)
"""

RING_CAPACITY = "WITH " + VERDICTS_CTE + "SELECT req_id, devname, interval_s, retention_h, numrows FROM sized"

REGISTRATION_REJECTS = (
    "WITH " + VERDICTS_CTE + "SELECT req_id, devname, reject_reason FROM verdicts WHERE reject_reason IS NOT NULL"
)

ASSIGN_KEYS = (
    "WITH "
    + VERDICTS_CTE
    + """,
names AS (SELECT devname, row_number() OVER (ORDER BY devname) AS k FROM verdicts WHERE reject_reason IS NULL)
SELECT devname,
       (SELECT coalesce(max(devid), 0) FROM main.devices) + k AS devid,
       (SELECT coalesce(max(dmid), 0) FROM main.dev_config) + k AS dmid,
       (SELECT coalesce(max(rrcid), 0) FROM main.cursors) + k AS rrcid
FROM names
"""
)

# The registry after registering the winning requests; these CTEs shadow the
# stored tables for the ingest statement that follows them.
REGISTERED_CTE = (
    VERDICTS_CTE
    + """,
new_names AS (SELECT devname, row_number() OVER (ORDER BY devname) AS k FROM verdicts WHERE reject_reason IS NULL),
winners AS (
  SELECT v.devname, v.serialnum, v.numrows, v.interval_s, v.requested_at, n.k,
         (SELECT coalesce(max(devid), 0) FROM main.devices) + n.k AS devid
  FROM verdicts v JOIN new_names n ON n.devname = v.devname WHERE v.reject_reason IS NULL),
devices AS (
  SELECT devid, serialnum, devname FROM main.devices
  UNION ALL SELECT devid, serialnum, devname FROM winners),
dev_config AS (
  SELECT dmid, devid, numrows, interval_s FROM main.dev_config
  UNION ALL SELECT (SELECT coalesce(max(dmid), 0) FROM main.dev_config) + k, devid, numrows, interval_s FROM winners),
cursors AS (
  SELECT rrcid, rrid, devid, updatetime FROM main.cursors
  UNION ALL SELECT (SELECT coalesce(max(rrcid), 0) FROM main.cursors) + k, 1, devid, requested_at FROM winners),
"""
)

REGISTER_FLEET = (
    "WITH "
    + REGISTERED_CTE
    + """cfg AS (
  SELECT * FROM dev_config WHERE devid IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY devid ORDER BY dmid DESC) = 1),
cur AS (
  SELECT * FROM cursors WHERE devid IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY devid ORDER BY rrcid DESC) = 1)
SELECT d.devid, d.serialnum, d.devname, cfg.dmid, cfg.numrows, cfg.interval_s, cur.rrcid, cur.rrid, cur.updatetime,
       d.devid IN (SELECT devid FROM winners) AS is_new
FROM devices d LEFT JOIN cfg ON cfg.devid = d.devid LEFT JOIN cur ON cur.devid = d.devid
"""
)
