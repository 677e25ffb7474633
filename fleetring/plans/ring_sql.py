"""DuckDB statements of what the ring-export and registry-audit jobs return."""

from fleetring.plans.feed_sql import CHECKED_LINES_CTE

MIGRATED_CTE = (
    CHECKED_LINES_CTE
    + """,
ring AS (
  SELECT s.devid, s.rrid, s.datastring, dev.numrows, dev.interval_s, dev.c, dev.t0,
         (((dev.c - s.rrid) % dev.numrows) + dev.numrows) % dev.numrows AS age
  FROM (SELECT DISTINCT devid, rrid, datastring FROM ring_slots
        WHERE datastring IS NOT NULL AND devid IS NOT NULL) s
  JOIN dev ON s.devid = dev.devid
  WHERE s.rrid BETWEEN 1 AND dev.numrows)
"""
)

MIGRATE_LEGACY_RING = (
    "WITH "
    + MIGRATED_CTE
    + """
SELECT devid, (c - 1) - age AS tick, rrid, datastring, t0 - to_microseconds(CAST(age * interval_s AS BIGINT) * 1000000) AS updatetime
FROM ring
"""
)

UNROLL_TIMELINE = (
    "WITH "
    + MIGRATED_CTE
    + """
SELECT DISTINCT r.t0 - to_microseconds(CAST(r.age * r.interval_s AS BIGINT) * 1000000) AS updatetime, r.datastring, d.devname
FROM ring r JOIN devices d ON d.devid = r.devid WHERE d.devname IS NOT NULL
ORDER BY devname, updatetime
"""
)

TIMELINE_FIXED_TICK = (
    "WITH "
    + MIGRATED_CTE
    + """
SELECT DISTINCT
  CASE WHEN r.rrid <= r.c THEN r.t0 - to_microseconds(CAST(r.c - r.rrid AS BIGINT) * 10000000)
       ELSE r.t0 + to_microseconds(CAST((r.rrid - r.c - r.numrows) * r.interval_s AS BIGINT) * 1000000) END AS updatetime,
  r.datastring, d.devname
FROM ring r JOIN devices d ON d.devid = r.devid WHERE d.devname IS NOT NULL
ORDER BY devname, updatetime
"""
)

SLOT_GRID = (
    "WITH "
    + CHECKED_LINES_CTE
    + """,
grid AS (SELECT cfg.devid, CAST(unnest(range(1, cfg.numrows + 1)) AS INTEGER) AS rrid FROM cfg WHERE cfg.numrows >= 1),
stored AS (SELECT DISTINCT devid, rrid, datastring FROM ring_slots WHERE datastring IS NOT NULL AND devid IS NOT NULL)
SELECT g.devid, g.rrid, s.datastring FROM grid g LEFT JOIN stored s ON s.devid = g.devid AND s.rrid = g.rrid
"""
)

DUPLICATE_DEVICE_NAMES = """
SELECT devname, count(*) AS n_devices, list_sort(list(devid)) AS devids, min(devid) AS first_devid
FROM devices WHERE devname IS NOT NULL GROUP BY devname HAVING count(*) >= 2
"""

REGISTRY_INTEGRITY = (
    "WITH "
    + CHECKED_LINES_CTE
    + """
SELECT 'device' AS entity, devid AS id, 'no_config' AS issue, CAST(1 AS BIGINT) AS n_rows FROM devices d
WHERE NOT EXISTS (SELECT 1 FROM dev_config c WHERE c.devid = d.devid)
UNION ALL
SELECT 'device', devid, 'no_cursor', 1 FROM devices d
WHERE NOT EXISTS (SELECT 1 FROM cursors c WHERE c.devid = d.devid)
UNION ALL
SELECT 'config', dmid, 'unknown_device', 1 FROM dev_config c
WHERE c.devid IS NULL OR c.devid NOT IN (SELECT devid FROM devices)
UNION ALL
SELECT 'cursor', rrcid, 'unknown_device', 1 FROM cursors c
WHERE c.devid IS NULL OR c.devid NOT IN (SELECT devid FROM devices)
UNION ALL
SELECT 'cursor', c.rrcid, 'slot_out_of_range', 1 FROM cursors c JOIN cfg ON cfg.devid = c.devid
WHERE c.rrid < 1 OR c.rrid > cfg.numrows
UNION ALL
SELECT 'ring_slot', devid, 'unknown_device', count(*) FROM ring_slots s
WHERE s.devid IS NULL OR s.devid NOT IN (SELECT devid FROM devices) GROUP BY devid
UNION ALL
SELECT 'ring_slot', s.devid, 'slot_out_of_range', count(*) FROM ring_slots s JOIN cfg ON cfg.devid = s.devid
WHERE s.rrid < 1 OR s.rrid > cfg.numrows GROUP BY s.devid
"""
)
