"""An upload store that a stream keeps current, one micro-batch at a time.

Each device has a row of state: its head tick and time, its newest line and how
many lines it had accepted.  A micro-batch reads its own lines and that state, gives
the lines ticks from the device's head on, and merges them into the readings.  If a
line belongs before the device's newest one, as when files come out of order, the
lines of that device alone are judged anew.

Readings and the tables derived from them lie in parts, dealt out by device name.  A
micro-batch writes new folders for the parts of its devices and then, last of all, a
commit that lists the folders of every part.  So a table is right after each
micro-batch, and one that is repeated after a stop starts from the commit before it.
"""

from __future__ import annotations

import os
import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fleetring import schemas
from fleetring.functions import payload as P
from fleetring.operators.devices import copied_if_small, device_settings
from fleetring.operators.ingest import resolve_lines, tick_lines
from fleetring.operators.store import (
    accepted_lines,
    expire_readings,
    head_positions,
    migrate_legacy_ring,
    retained,
    stored_readings,
    upsert_latest,
)
from fleetring.operators.ticks import LATE, reject_overtaken
from fleetring.sources.snapshots import COMPRESSION, read_table, save
from fleetring.sources.tables import Fleet
from fleetring.sources.uploads import read_uploads

# Into how many parts the devices are dealt.
PARTS = 16
# The commit that holds the stored readings as they were before the stream.
START = -1

STATE = T.StructType(
    [
        *schemas.HEADS.fields,
        T.StructField("last_seq", T.LongType()),
        T.StructField("last_status", T.LongType()),
        T.StructField("part", T.IntegerType()),
        # The batches that last moved the device and last judged all its lines.
        T.StructField("moved_in", T.LongType()),
        T.StructField("judged_in", T.LongType()),
    ]
)
RESOLVED = T.StructType([f for f in schemas.CHECKED_LINES.fields if f.name in ("seq", "arrived_at", "payload", "devname", "devid", "reject_reason")])
LINES = T.StructType([*schemas.CHECKED_LINES.fields, T.StructField("batch_id", T.LongType())])
COMMITS = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("saved_ns", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("part", T.IntegerType()),
        T.StructField("folder", T.StringType()),
    ]
)


@dataclass(frozen=True)
class DerivedTable:
    """A table with a ``devname``, built from readings, device state and registry."""

    name: str
    schema: T.StructType
    build: Callable[[DataFrame, DataFrame, DataFrame], DataFrame]


@dataclass(frozen=True)
class StreamStore:
    """The store under ``root`` of a fleet's registry and ring export.

    Lines are taken in feed order (``seq``), where one that arrived before an
    earlier line of its device is late; or, ``by_arrival``, in the order in which
    they arrived.
    """

    spark: SparkSession
    fleet: Fleet
    root: str
    by_arrival: bool = False
    derived: tuple[DerivedTable, ...] = field(default=())
    parts: int = PARTS

    def part_of(self, devname: Column) -> Column:
        return F.pmod(F.xxhash64(devname), F.lit(self.parts)).cast("int")

    # Commits.

    def _commits(self, condition: Column) -> list:
        """The rows of the last commit of every batch that meets a condition."""
        try:
            rows = read_table(self.spark, self.root, "commits", COMMITS).where(condition).collect()
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return []
        last: dict[int, int] = {}
        for row in rows:
            last[row.batch_id] = max(row.saved_ns, last.get(row.batch_id, 0))
        return [row for row in rows if row.saved_ns == last[row.batch_id]]

    def _folders(self, before: int | None = None) -> dict[tuple[str, int | None], str]:
        """Where each part of each table is, after the last batch or the last one before another."""
        wanted = F.lit(True) if before is None else F.col("batch_id") < before
        heads = self._commits(wanted & (F.col("name") == "state"))
        newest = max((row.batch_id for row in heads), default=None)
        return {(r.name, r.part): r.folder for r in self._commits(F.col("batch_id") == newest)} if heads else {}

    def _commit(self, batch_id: int, folders: dict[tuple[str, int | None], str]) -> None:
        now = time.time_ns()
        rows = [(batch_id, now, name, part, folder) for (name, part), folder in folders.items()]
        self.spark.createDataFrame(rows, COMMITS).coalesce(1).write.mode("append").parquet(os.path.join(self.root, "commits"))

    def _read(self, folders: dict, name: str, schema: T.StructType, parts: list[int] | None = None) -> DataFrame:
        """A table as some commit lists it, or only some of its parts."""
        parted = T.StructType([*schema.fields, T.StructField("part", T.IntegerType())])
        by_folder: dict[str, list[int]] = {}
        for (table, part), folder in folders.items():
            if table == name and (parts is None or part in parts):
                by_folder.setdefault(folder, []).append(part)
        tables = [read_table(self.spark, folder, name, parted).where(F.col("part").isin(own)) for folder, own in by_folder.items()]
        return reduce(DataFrame.unionByName, tables or [self.spark.createDataFrame([], parted)]).drop("part")

    def _write(self, df: DataFrame, part: Column, folder: str, name: str, schema: T.StructType) -> None:
        columns = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
        df.select(*columns, part.alias("part")).repartition("part").write.partitionBy("part").parquet(os.path.join(folder, name), compression=COMPRESSION)

    # Readers.

    def state(self) -> DataFrame:
        """One row per configured device: ring settings, head, newest line and counts."""
        return read_table(self.spark, self._folders()["state", None], "state", STATE)

    def readings(self) -> DataFrame:
        return self._read(self._folders(), "readings", schemas.READINGS)

    def table(self, name: str) -> DataFrame:
        """A derived table as of the last micro-batch."""
        return self._read(self._folders(), name, next(t.schema for t in self.derived if t.name == name))

    def lines(self) -> DataFrame:
        """Every line once, with its tick or the reason why it was rejected."""
        return self._lines(self._folders(), None)

    def _lines(self, folders: dict, before: int | None) -> DataFrame:
        wanted = (F.col("name") == "lines") & (F.lit(True) if before is None else F.col("batch_id") < before)
        tables = [read_table(self.spark, row.folder, "lines", LINES) for row in self._commits(wanted)]
        lines = reduce(DataFrame.unionByName, tables or [self.spark.createDataFrame([], LINES)])
        judged = copied_if_small(read_table(self.spark, folders["state", None], "state", STATE)).select("devid", "judged_in")
        replaced = F.coalesce(F.col("reject_reason"), F.lit(LATE)) == LATE
        valid = ~(replaced & F.coalesce(F.col("batch_id") < F.col("judged_in"), F.lit(False)))
        return lines.join(judged, "devid", "left").where(valid).select(*LINES.names)

    # Writers.

    def _new_folder(self, batch_id: int) -> str:
        return os.path.join(self.root, "batches", f"{batch_id}-{uuid.uuid4().hex}")

    def _stored(self, settings: DataFrame) -> DataFrame:
        return stored_readings(migrate_legacy_ring(self.fleet.ring_slots, settings))

    def start(self) -> None:
        """Commit the stored readings, unless the store already exists."""
        if self._folders():
            return
        folder = self._new_folder(START)
        settings = device_settings(self.fleet.dev_config, self.fleet.cursors)
        none = self.spark.createDataFrame([], schemas.CHECKED_LINES)
        names = self.fleet.devices.groupBy("devid").agg(F.min("devname").alias("devname"))
        state = head_positions(settings, none).join(names, "devid", "left").withColumn("part", self.part_of(F.col("devname")))
        for name in ("last_seq", "last_status", "moved_in", "judged_in"):
            state = state.withColumn(name, F.lit(None).cast("long"))
        state = copied_if_small(save(self.spark, state, folder, "state", STATE))
        self._refresh(START, folder, state, self._stored(settings), list(range(self.parts)), {})

    def _refresh(self, batch_id: int, folder: str, state: DataFrame, readings: DataFrame, parts: list[int], folders: dict) -> None:
        """Write the readings of some parts and the tables derived from them, and commit."""
        placed = readings.join(state.select("devid", "part"), "devid")
        self._write(placed, F.col("part"), folder, "readings", schemas.READINGS)
        names = ["readings", *[table.name for table in self.derived]]
        folders = folders | {("state", None): folder} | {(name, part): folder for name in names for part in parts}
        own = self._read(folders, "readings", schemas.READINGS, parts)
        for table in self.derived:
            self._write(table.build(own, state, self.fleet.devices), self.part_of(F.col("devname")), folder, table.name, table.schema)
        self._commit(batch_id, folders)

    def apply(self, uploads: DataFrame, batch_id: int) -> None:
        """Ingest the uploads of a micro-batch.  Repeating a batch replaces it."""
        folder, folders = self._new_folder(batch_id), self._folders(before=batch_id)
        state = copied_if_small(read_table(self.spark, folders["state", None], "state", STATE))
        settings = device_settings(self.fleet.dev_config, self.fleet.cursors)
        resolved = resolve_lines(uploads, self.fleet.devices, settings)
        resolved = save(self.spark, resolved, folder, "resolved", RESOLVED)

        newest = F.struct("head_time", "last_seq") if self.by_arrival else F.struct("last_seq")
        own = F.struct("arrived_at", "seq") if self.by_arrival else F.struct("seq")
        overtaken = F.col("last_seq").isNotNull() & (F.col("arrived_at") >= F.col("cursor_time")) & (own < newest)
        behind = resolved.where("reject_reason is null").join(state, "devid").where(overtaken).select("devid").distinct()
        behind = copied_if_small(save(self.spark, behind, folder, "behind", T.StructType([STATE["devid"]])))
        again = not behind.isEmpty()
        readable = resolved.where("reject_reason is null")
        if again:
            earlier = self._lines(folders, batch_id).join(behind, "devid", "left_semi")
            earlier = earlier.where(F.coalesce("reject_reason", F.lit(LATE)) == LATE).withColumn("reject_reason", F.lit(None).cast("string"))
            readable = readable.unionByName(earlier.select(*RESOLVED.names))

        # Devices judged anew start from their stored cursor, the others from their head.
        settled = state
        state = state.join(behind.withColumn("anew", F.lit(True)), "devid", "left").withColumn("anew", F.col("anew").isNotNull())
        carried = lambda name, first: F.when(F.col("anew"), first).otherwise(F.col(name)).alias(name)
        state = state.select(
            *[c for c in state.columns if c not in ("head_tick", "head_time", "n_accepted", "last_seq", "last_status")],
            carried("head_tick", F.col("base_tick")),
            carried("head_time", F.col("cursor_time")),
            carried("n_accepted", F.lit(0)),
            carried("last_seq", F.lit(None)),
            carried("last_status", F.lit(None)),
        )
        heads = state.select("devid", "numrows", "interval_s", F.col("head_tick").alias("base_tick"), F.col("head_time").alias("cursor_time"))
        readable = readable.join(copied_if_small(heads, settled), "devid")
        ticked = tick_lines(readable if self.by_arrival else reject_overtaken(readable))
        lines = ticked.unionByName(resolved.where("reject_reason is not null"), allowMissingColumns=True)
        lines = save(self.spark, lines.withColumn("batch_id", F.lit(batch_id)), folder, "lines", LINES)
        accepted = accepted_lines(lines)
        state = copied_if_small(save(self.spark, self._moved(state, accepted, batch_id), folder, "state", STATE))

        parts = [row.part for row in state.where(F.col("moved_in") == batch_id).select("part").distinct().collect()]
        readings = self._read(folders, "readings", schemas.READINGS, parts)
        if again:
            readings = readings.join(behind, "devid", "left_anti").unionByName(self._stored(settings).join(behind, "devid", "left_semi"))
        readings = upsert_latest(expire_readings(readings, state), retained(accepted, state))
        folders = {key: value for key, value in folders.items() if key[0] != "lines"} | {("lines", None): folder}
        self._refresh(batch_id, folder, state, readings, parts, folders)

    def _moved(self, state: DataFrame, accepted: DataFrame, batch_id: int) -> DataFrame:
        """The devices' state after some more accepted lines."""
        last = F.max_by(F.struct("seq", "payload"), F.struct("arrived_at", "seq"))
        news = accepted.groupBy("devid").agg(
            F.max("tick").alias("_tick"), F.max("arrived_at").alias("_time"), F.count("*").alias("_n"), last.alias("_last")
        )
        moved = F.col("_n").isNotNull() | F.col("anew")
        status = P.whole_number(F.get(P.lax_items(P.parse(F.col("_last.payload"))), 0), "status")
        return (
            state.join(news, "devid", "left")
            .withColumn("head_tick", F.coalesce("_tick", "head_tick"))
            .withColumn("head_time", F.coalesce("_time", "head_time"))
            .withColumn("n_accepted", F.col("n_accepted") + F.coalesce("_n", F.lit(0)))
            .withColumn("reported", F.col("n_accepted") > 0)
            .withColumn("last_status", F.when(F.col("_n").isNull(), F.col("last_status")).otherwise(status))
            .withColumn("last_seq", F.coalesce("_last.seq", "last_seq"))
            .withColumn("moved_in", F.when(moved, F.lit(batch_id)).otherwise(F.col("moved_in")))
            .withColumn("judged_in", F.when(F.col("anew"), F.lit(batch_id)).otherwise(F.col("judged_in")))
        )


def keep_current(
    store: StreamStore,
    feed: DataFrame,
    checkpoint: str,
    prepare: Callable[[DataFrame, str], DataFrame] = lambda batch, folder: read_uploads(batch),
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start a stream that applies every micro-batch of a feed to the store.

    It ends when the feed is drained, or goes on at every ``processing_time``.
    ``prepare`` turns a micro-batch into uploads and may write to the new folder
    that it is given.
    """
    store.start()

    def apply(batch: DataFrame, batch_id: int) -> None:
        store.apply(prepare(batch, store._new_folder(batch_id)), batch_id)

    trigger = {"processingTime": processing_time} if processing_time else {"availableNow": True}
    return feed.writeStream.option("checkpointLocation", checkpoint).foreachBatch(apply).trigger(**trigger).start()
