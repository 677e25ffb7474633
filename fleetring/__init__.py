"""fleetring: a Spark-native store and analytics engine for sensor fleets.

Sensors upload JSON readings.  fleetring registers devices in bulk, ingests
readings in batches or as a stream, buckets them into ticks of each device's
sampling interval, keeps a bounded history per device (a ring of ``numrows``
ticks) and derives from it a dated timeline, a flat table of typed metrics and
the start and end times of every condition encoded in a device's status bits.

Everything is expressed with DataFrames, Spark SQL and Structured Streaming.
"""

__version__ = "0.1.0"
