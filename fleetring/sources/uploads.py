"""Split raw upload lines into payload, device name, arrival time and feed order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Name given to lines that carry no tab, as the collector does.
DEFAULT_DEVNAME = "default"


def _strip_one_cr(line: Column) -> Column:
    return F.when(line.endswith("\r"), F.expr("substr(line, 1, char_length(line) - 1)")).otherwise(line)


def read_uploads(upload_lines: DataFrame) -> DataFrame:
    """One row per feed line: ``seq, arrived_at, payload, devname``.

    One trailing carriage return is dropped.  The payload is the text before
    the last tab and the name the text after it; a line without a tab is all
    payload and is named ``default``.  Both parts are kept verbatim.
    """
    rest = _strip_one_cr(F.col("line"))
    tail = F.substring_index(F.col("rest"), "\t", -1)
    has_tab = F.instr(F.col("rest"), "\t") > 0
    return (
        upload_lines.select(F.col("line_id"), F.col("received_at"), rest.alias("rest"))
        .select(
            F.col("line_id").alias("seq"),
            F.col("received_at").alias("arrived_at"),
            F.when(has_tab, F.expr("substr(rest, 1, char_length(rest) - char_length(substring_index(rest, '\t', -1)) - 1)"))
            .otherwise(F.col("rest"))
            .alias("payload"),
            F.when(has_tab, tail).otherwise(F.lit(DEFAULT_DEVNAME)).alias("devname"),
        )
    )


def read_feed_files(spark: SparkSession, path: str) -> DataFrame:
    """Read collector output files as feed rows ``line_id, received_at, line``.

    Each text line is one upload; a file's modification time is the arrival
    time of its lines, as the collector writes one file per upload.
    ``line_id`` keeps the order of lines within a file split and is fixed for
    a fixed set of files; it is computed per partition, with no shuffle.
    """
    return spark.read.format("text").load(path).select(
        F.monotonically_increasing_id().alias("line_id"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        F.col("value").alias("line"),
    )


FILE_LINES = T.StructType(
    [
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("file", T.StringType()),
        T.StructField("block", T.LongType()),
        T.StructField("row", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)


def stream_feed_files(spark: SparkSession, path: str, arrived_at: Column | None = None, files_per_trigger: int | None = None) -> DataFrame:
    """Collector output files read as a stream, one row per text line with its place.

    Lines end with CR, LF or CRLF.  ``arrived_at`` gives the arrival of a file, by
    default the time of its last change; it may read the file's path from
    ``_metadata.file_path``.
    """
    reader = spark.readStream.format("text")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.load(path).select(
        (F.col("_metadata.file_modification_time") if arrived_at is None else arrived_at).alias("arrived_at"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("value").alias("line"),
    )


def number_lines(lines: DataFrame) -> DataFrame:
    """Feed rows ``line_id, received_at, line`` of lines read from files.

    ``lines`` is a written table of :func:`stream_feed_files` rows with a number
    ``row`` that grows down each block.  ``line_id``
    grows down each file and keeps the lines of a file together, and it is the same
    whenever and with whatever other files a file is read: 20 bits from its path,
    then the block's first byte plus the line's number in the block, which no line
    of a later block can reach.
    """
    blocks = lines.groupBy("file", "block").agg(F.min("row").alias("first"))
    place = F.col("block") + F.col("row") - F.col("first")
    line_id = F.pmod(F.xxhash64("file"), F.lit(1 << 20)) * (1 << 42) + place
    # One row per file block, so few enough to be sent to where the lines are.
    return lines.join(F.broadcast(blocks), ["file", "block"]).select(line_id.alias("line_id"), F.col("arrived_at").alias("received_at"), "line")
