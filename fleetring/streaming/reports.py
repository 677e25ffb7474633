"""Live upload counts in time windows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fleetring.sources.uploads import read_uploads

COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("devname", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("n_lines", T.LongType()),
    ]
)


def upload_counts_stream(
    lines: DataFrame, out_path: str, checkpoint: str, window: str = "5 minutes", delay: str = "10 minutes"
) -> StreamingQuery:
    """Count lines per device name in tumbling event-time windows; each window
    is written once, when the watermark passes its end."""
    counts = (
        read_uploads(lines)
        .withWatermark("arrived_at", delay)
        .groupBy(F.window("arrived_at", window).alias("w"), "devname")
        .agg(F.count("*").alias("n_lines"))
        .select("devname", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "n_lines")
    )
    return (
        counts.writeStream.format("parquet")
        .option("path", out_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
