"""Declared schemas of every table fleetring reads or writes.

Tables are always read with these schemas; nothing is inferred.
"""

from pyspark.sql import types as T

# Raw upload feed: one row per line the collector wrote, "<json> TAB <devname>".
UPLOAD_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]
)

# Device registration requests.
REGISTRATIONS = T.StructType(
    [
        T.StructField("req_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("serialnum", T.StringType()),
        T.StructField("devname", T.StringType()),
        T.StructField("interval_s", T.LongType()),
        T.StructField("retention_h", T.LongType()),
    ]
)

# Device registry.
DEVICES = T.StructType(
    [
        T.StructField("devid", T.LongType()),
        T.StructField("serialnum", T.StringType()),
        T.StructField("devname", T.StringType()),
    ]
)

# Per-device ring settings: capacity in ticks and the tick length.
DEV_CONFIG = T.StructType(
    [
        T.StructField("dmid", T.LongType()),
        T.StructField("devid", T.LongType()),
        T.StructField("numrows", T.IntegerType()),
        T.StructField("interval_s", T.LongType()),
    ]
)

# Newest ring slot and upload time per device, as exported.
CURSORS = T.StructType(
    [
        T.StructField("rrcid", T.LongType()),
        T.StructField("rrid", T.IntegerType()),
        T.StructField("devid", T.LongType()),
        T.StructField("updatetime", T.TimestampType()),
    ]
)

# Ring store as exported: one row per slot, no time.
RING_SLOTS = T.StructType(
    [
        T.StructField("rrid", T.IntegerType()),
        T.StructField("devid", T.LongType()),
        T.StructField("datastring", T.StringType()),
    ]
)

# Readings with an absolute tick; arrival and feed order are null for readings
# that came from the ring export.
READINGS = T.StructType(
    [
        T.StructField("devid", T.LongType()),
        T.StructField("tick", T.LongType()),
        T.StructField("rrid", T.IntegerType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("seq", T.LongType()),
        T.StructField("datastring", T.StringType()),
    ]
)

# Cursors after ingest, with the absolute head tick.
HEAD_CURSORS = T.StructType(
    [
        T.StructField("rrcid", T.LongType()),
        T.StructField("devid", T.LongType()),
        T.StructField("head_tick", T.LongType()),
        T.StructField("rrid", T.IntegerType()),
        T.StructField("updatetime", T.TimestampType()),
    ]
)

# Quarantined upload lines.
UPLOAD_REJECTS = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("payload", T.StringType()),
        T.StructField("devname", T.StringType()),
        T.StructField("reject_reason", T.StringType()),
    ]
)

# Quarantined registration requests.
REGISTRATION_REJECTS = T.StructType(
    [
        T.StructField("req_id", T.LongType()),
        T.StructField("devname", T.StringType()),
        T.StructField("reject_reason", T.StringType()),
    ]
)

SOURCE_TABLES = {
    "upload_lines": UPLOAD_LINES,
    "registrations": REGISTRATIONS,
    "devices": DEVICES,
    "dev_config": DEV_CONFIG,
    "cursors": CURSORS,
    "ring_slots": RING_SLOTS,
}

# Every feed line with its verdict and, when accepted, its tick and slot.
CHECKED_LINES = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("payload", T.StringType()),
        T.StructField("devname", T.StringType()),
        T.StructField("devid", T.LongType()),
        T.StructField("reject_reason", T.StringType()),
        T.StructField("step", T.LongType()),
        T.StructField("tick", T.LongType()),
        T.StructField("rrid", T.IntegerType()),
        T.StructField("numrows", T.IntegerType()),
        T.StructField("interval_s", T.LongType()),
    ]
)

# Each device's ring settings and head after an ingest.
HEADS = T.StructType(
    [
        T.StructField("devid", T.LongType()),
        T.StructField("dmid", T.LongType()),
        T.StructField("numrows", T.IntegerType()),
        T.StructField("interval_s", T.LongType()),
        T.StructField("rrcid", T.LongType()),
        T.StructField("cursor_rrid", T.IntegerType()),
        T.StructField("cursor_time", T.TimestampType()),
        T.StructField("base_tick", T.LongType()),
        T.StructField("n_accepted", T.LongType()),
        T.StructField("head_tick", T.LongType()),
        T.StructField("head_time", T.TimestampType()),
        T.StructField("reported", T.BooleanType()),
    ]
)

# Typed measurements of a timeline.
METRICS = T.StructType(
    [
        T.StructField("devname", T.StringType()),
        T.StructField("updatetime", T.TimestampType()),
        T.StructField("sensorname", T.StringType()),
        T.StructField("metric", T.StringType()),
        T.StructField("timemillis", T.LongType()),
        T.StructField("value", T.DecimalType(38, 12)),
        T.StructField("unit", T.StringType()),
    ]
)

# Intervals in which a device was in a condition.
STATUS_EVENTS = T.StructType(
    [
        T.StructField("state", T.StringType()),
        T.StructField("start_time", T.TimestampType()),
        T.StructField("end_time", T.TimestampType()),
        T.StructField("status", T.StringType()),
        T.StructField("devname", T.StringType()),
    ]
)

# Every measurement of accepted uploads, by the day of its arrival.
HISTORY = T.StructType(
    [
        T.StructField("devid", T.LongType()),
        T.StructField("day", T.DateType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("seq", T.LongType()),
        T.StructField("sensorname", T.StringType()),
        T.StructField("metric", T.StringType()),
        T.StructField("timemillis", T.LongType()),
        T.StructField("value", T.DecimalType(38, 12)),
        T.StructField("unit", T.StringType()),
    ]
)
