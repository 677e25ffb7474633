"""Remove long byte strings that occur earlier in the corpus.

The index is a family of suffix arrays over sampled places.  Every window of 100
bytes has an anchor, its lowest-hashed gram, which depends on the window's bytes
alone, so equal windows have equal anchors.  Neighbouring windows with the same
anchor form a stretch.  A level of the index holds the stretches of some batches
sorted by anchor.  A new batch is sorted too and merge-scanned against the levels;
levels of equal rank are merged, so a corpus of n batches has about log n levels.

A stretch that equals an earlier one is a repeat as a whole.  Different stretches
with one anchor may still share windows; only those are compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetring.llm.hash_index import mixed
from fleetring.llm.tables import scratch_folder, without, written

WINDOW = 100
GRAM = 40
# Bytes of a long text that are hashed at once.
SEGMENT = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_BYTES = mixed(np.arange(1, 257, dtype="u8"))


class RollingHash:
    """Hashes of any part of a byte string from its prefix sums."""

    powers = inverses = np.ones(1, "u8")

    def __init__(self, data: np.ndarray) -> None:
        if len(self.powers) <= len(data):
            steps = 2 * len(data)
            for name, base in (("powers", _BASE), ("inverses", pow(_BASE, -1, 1 << 64))):
                setattr(RollingHash, name, np.cumprod(np.r_[np.uint64(1), np.full(steps, base, "u8")], dtype="u8"))
        self.sums = np.zeros(len(data) + 1, "u8")
        np.cumsum(_BYTES[data] * self.powers[: len(data)], out=self.sums[1:])

    def all(self, size: int) -> np.ndarray:
        """The hash of every part of ``size`` bytes."""
        return mixed((self.sums[size:] - self.sums[:-size]) * self.inverses[: len(self.sums) - size])

    def parts(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * self.inverses[start] + (end - start).astype("u8"))


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbouring values."""
    rows = -(-len(values) // width)
    padded = np.full(rows * width, np.iinfo("u8").max, "u8")
    padded[: len(values)] = values
    padded = padded.reshape(rows, width)
    before = np.minimum.accumulate(padded, 1).ravel()
    after = np.minimum.accumulate(padded[:, ::-1], 1)[:, ::-1].ravel()
    count = len(values) - width + 1
    return np.minimum(after[:count], before[width - 1 : width - 1 + count])


def stretches(data: bytes) -> Iterator[np.ndarray]:
    """Rows of anchor hash, stretch hash, first window and number of windows."""
    for begin in range(0, len(data) - WINDOW + 1, SEGMENT):
        part = np.frombuffer(data, "u1", min(SEGMENT + WINDOW - 1, len(data) - begin), begin)
        rolling = RollingHash(part)
        grams = rolling.all(GRAM)
        place = np.arange(len(grams), dtype="u8")
        anchor = _lowest(grams >> np.uint64(32) << np.uint64(32) | place, WINDOW - GRAM + 1) & np.uint64(0xFFFFFFFF)
        first = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]])
        count = np.diff(np.r_[first, len(anchor)])
        whole = rolling.parts(first, first + count + WINDOW - 1)
        # 48 bits of the anchor suffice: a chance match only makes windows be compared.
        yield np.stack([(grams[anchor[first].astype("i8")] >> np.uint64(16)).view("i8"), whole.view("i8"), first + begin, count], 1)


def _repeated(keys: list[np.ndarray], doc: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Which rows have the keys of another one that is earlier by document and place."""
    order = np.lexsort((at, doc, *keys))
    again = np.zeros(len(order), bool)
    again[order[1:]] = np.logical_and.reduce([k[order[1:]] == k[order[:-1]] for k in keys])
    return again


def _batch_stretches(docs: DataFrame) -> DataFrame:
    """``anchor, whole, doc_id, at, count, local``.

    ``local`` marks a stretch that repeats one of the same Arrow batch and needs
    no comparison any more; it gets an anchor of its own, so the repeats of a
    frequent stretch do not meet in one task."""
    names = ["anchor", "whole", "doc_id", "at", "count", "local"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, docs = [np.zeros((0, 4), "i8")], [np.zeros(0, "i8")]
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                for rows in stretches((text.as_py() or "").encode()):
                    found.append(rows)
                    docs.append(np.full(len(rows), key))
            (anchor, whole, at, count), doc = np.concatenate(found).T, np.concatenate(docs)
            again = _repeated([whole, anchor], doc, at)
            own = mixed((doc ^ at << 40).astype("u8")).view("i8")
            # In the order of the texts, neighbouring rows are alike and take less room in a shuffle.
            columns = [np.where(again, own, anchor), whole, doc, at, count, again]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=names)

    return docs.mapInArrow(cut, "anchor long, whole long, doc_id long, at long, count long, local boolean")


def _scan(new: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """Merge-scan a batch with the levels: its rows and theirs with ``again``, for
    stretches that equal an earlier one, and ``mixed``, for first ones whose
    anchor has different stretches."""
    rows = new.withColumn("new", F.lit(True))
    for level in levels:
        rows = rows.union(level.withColumn("new", F.lit(False)))
    same = Window.partitionBy("anchor", "whole").orderBy("doc_id", "at")
    alike = Window.partitionBy("anchor")
    scanned = rows.repartition("anchor").withColumn("again", F.col("local") | (F.row_number().over(same) > 1))
    return scanned.withColumn("mixed", ~F.col("again") & (F.min("whole").over(alike) != F.max("whole").over(alike)))


def _marks(docs: DataFrame, batches: int, folder: str) -> DataFrame:
    """``doc_id, at, count, mixed`` of the stretches that repeat or may share windows.

    The index is written to ``folder``; the marks do not need it any more."""
    bounds = docs.agg(F.percentile_approx("doc_id", [i / batches for i in range(1, batches)])).first()[0] if batches > 1 else []
    levels: list[tuple[int, DataFrame]] = []
    marks = None
    for low, high in zip([None, *(bounds or [])], [*(bounds or []), None]):
        batch = docs if low is None else docs.where(F.col("doc_id") > low)
        new = _batch_stretches(batch if high is None else batch.where(F.col("doc_id") <= high))
        scanned = _scan(new, [level for _, level in levels])
        marked = F.col("mixed") | F.col("again") & F.col("new")
        if high is None:  # no later batch will ask for this level
            found = scanned.where(marked)
        else:
            found = written(scanned.where(marked | F.col("new")), "scanned-batch", folder)
            levels.append((0, found.where("new and not again").select(new.columns)))
            while len(levels) > 1 and levels[-1][0] == levels[-2][0]:
                (rank, one), (_, other) = levels.pop(), levels.pop()
                levels.append((rank + 1, written(one.union(other).repartition("anchor").sortWithinPartitions("anchor"), "index-level", folder)))
            found = found.where(marked)
        found = found.select("doc_id", "at", "count", "mixed")
        marks = found if marks is None else marks.union(found).distinct()
    return written(marks, "repeat-marks")


def _shared_windows(docs: DataFrame, marks: DataFrame) -> DataFrame:
    """``doc_id, at, count`` of runs of windows that equal an earlier window of
    another stretch with the same anchor."""
    asked = marks.where("mixed").groupBy(F.col("doc_id").alias("_doc")).agg(F.collect_list("at").alias("at"), F.collect_list("count").alias("count"))
    names = ["hash", "doc_id", "at", "local"]

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, docs, places = [np.zeros(0, "u8")], [np.zeros(0, "i8")], [np.zeros(0, "i8")]
            for key, text, at, count in zip(*(batch.column(c) for c in ("doc_id", "text", "at", "count"))):
                data, key = np.frombuffer(text.as_py().encode(), "u1"), key.as_py()
                at, count = at.values.to_numpy(), count.values.to_numpy()
                order = np.argsort(at)
                at = np.repeat(at[order] - np.cumsum(count[order]) + count[order], count[order]) + np.arange(count.sum())
                for begin in range(0, len(data), SEGMENT):
                    own = at[np.searchsorted(at, begin) : np.searchsorted(at, begin + SEGMENT)]
                    if len(own):
                        found.append(RollingHash(data[begin : begin + SEGMENT + WINDOW]).parts(own - begin, own - begin + WINDOW))
                        docs.append(np.full(len(own), key))
                        places.append(own)
            hash_, doc, at = np.concatenate(found).view("i8"), np.concatenate(docs), np.concatenate(places)
            again = _repeated([hash_], doc, at)
            own = mixed((doc ^ at << 40).astype("u8")).view("i8")
            columns = [np.where(again, own, hash_), doc, at, again]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=names)

    windows = docs.join(asked, F.col("doc_id") == F.col("_doc")).select("doc_id", "text", "at", "count")
    windows = windows.mapInArrow(hashes, "hash long, doc_id long, at long, local boolean")
    earlier = Window.partitionBy("hash").orderBy("local", "doc_id", "at")
    later = windows.withColumn("nth", F.row_number().over(earlier)).where("local or nth > 1")
    return later.select("doc_id", "at", F.lit(1).cast("long").alias("count"))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", batches: int = 2) -> DataFrame:
    """Remove every byte covered by a 100-byte string that also starts earlier.

    Earlier means in a document with a smaller id, or further ahead in the same
    one.  Strings may overlap, never cross documents and are judged on the texts
    as given.  Returns ``docs`` with ``kept``, the remaining UTF-8 bytes, and
    ``n_bytes, n_removed, n_spans``; columns with these names are replaced.

    Null counts as an empty text.  Rows without an id stay whole and repeat
    nothing.  Rows that share an id are one document and must hold one text.
    """
    new = ["kept", "n_bytes", "n_removed", "n_spans"]
    docs = without(docs, *new)
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    texts = texts.where(F.col("doc_id").isNotNull() & (F.octet_length("text") >= WINDOW))
    with scratch_folder(docs.sparkSession, "repeat-index") as folder:
        marks = _marks(texts, batches, folder)
    shared = written(_shared_windows(texts, marks), "shared-windows")
    covered = marks.where("not mixed").select("doc_id", "at", "count").union(shared)
    covered = covered.groupBy(F.col("doc_id").alias("_doc")).agg(F.collect_list("at").alias("_at"), F.collect_list("count").alias("_count"))
    joined = docs.join(covered, F.col(id_col).cast("long") == F.col("_doc"), "left").drop("_doc")
    kept_columns = docs.columns

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, at, count in zip(batch.column(text_col).cast(pa.string()), batch.column("_at"), batch.column("_count")):
                data = (text.as_py() or "").encode()
                if not at.is_valid:
                    rows.append((data, len(data), 0, 0))
                    continue
                depth, at = np.zeros(len(data) + 1, "i4"), at.values.to_numpy()
                np.add.at(depth, at, 1)
                np.add.at(depth, at + count.values.to_numpy() + WINDOW - 1, -1)
                gone = np.cumsum(depth[:-1]) > 0
                spans = int(gone[0]) + int((gone[1:] > gone[:-1]).sum())
                rows.append((np.frombuffer(data, "u1")[~gone].tobytes(), len(data), int(gone.sum()), spans))
            added = [pa.array(c, t) for c, t in zip(zip(*rows), [pa.binary(), pa.int64(), pa.int64(), pa.int64()])] if rows else []
            if rows:
                yield pa.RecordBatch.from_arrays([*[batch.column(n) for n in kept_columns], *added], names=[*kept_columns, *new])

    types = [T.BinaryType(), T.LongType(), T.LongType(), T.LongType()]
    return joined.mapInArrow(clean, T.StructType([*docs.schema.fields, *map(T.StructField, new, types)]))
