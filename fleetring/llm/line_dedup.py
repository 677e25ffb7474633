"""Drop lines that many documents repeat, keeping each in one document.

The hashes of repeated lines go into sharded minimal perfect hashes, which index
arrays of fingerprints, document counts and the document that keeps the line.
Documents' line hashes are sent to the shard that would hold them and probe its
arrays as a stream.  The few most frequent lines, whose number is bounded, have
an index of their own that every task holds, so they are never sent anywhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetring.llm.hash_index import HashIndex
from fleetring.llm.tables import without, written

MIN_CHARS = 40
MIN_DOCS = 5

# Keys in a shard of the index.
SHARD_KEYS = 50_000
# A line is frequent when it makes up more than this share of all repeated
# lines' occurrences, so at most 1 / share lines are.
FREQUENT_SHARE = 1e-5


def _digest(line: bytes, min_chars: int) -> bytes | None:
    """The 128-bit hash of a line's key, or None if the key is too short.

    The key is the line without ASCII white space at its ends, with A-Z in lower case.
    """
    key = line.strip().lower()
    if len(key) < min_chars or not key.isascii() and len(key.decode()) < min_chars:
        return None
    return xxhash.xxh3_128_digest(key)


def _halves(digests: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2)


def _line_hashes(docs: DataFrame, min_chars: int) -> DataFrame:
    """``high, low, doc_id``: each distinct long line of each document."""
    schema = pa.schema([("high", pa.int64()), ("low", pa.int64()), ("doc_id", pa.int64())])

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, keys = [], []
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                own = {_digest(line, min_chars) for line in (text.as_py() or "").encode().split(b"\n")} - {None}
                digests += own
                keys += [key] * len(own)
            both = _halves(digests)
            yield pa.RecordBatch.from_arrays([pa.array(both[:, 0]), pa.array(both[:, 1]), pa.array(keys, pa.int64())], schema=schema)

    return docs.mapInArrow(hashes, "high long, low long, doc_id long")


def _build(shard: pd.DataFrame) -> pd.DataFrame:
    index = HashIndex(shard["high"].to_numpy(), shard["low"].to_numpy(), docs=shard["docs"].to_numpy(), keep=shard["keep"].to_numpy())
    return pd.DataFrame({"shard": shard["shard"].iloc[:1], "arrays": [index.to_bytes()]})


def _probe_shards(lines: DataFrame, index: DataFrame, shards: int, frequent: HashIndex) -> DataFrame:
    """``doc_id, high, low`` of the lines that the sharded index tells to drop."""

    def rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            here, _ = frequent.find(*(batch.column(c).to_numpy() for c in ("high", "low")))
            yield batch.filter(pa.array(~here))

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, arrays = None, None
        for batch in batches:
            of = batch.column("shard").to_numpy()
            starts = np.flatnonzero(np.r_[True, of[1:] != of[:-1]]) if len(of) else []
            for start, end in zip(starts, [*starts[1:], len(of)]):
                part = batch.slice(start, end - start)
                if of[start] != shard:
                    shard, arrays = of[start], None
                if part.column("arrays")[0].is_valid:  # sorted first
                    arrays, part = HashIndex.from_bytes(part.column("arrays")[0].as_py()), part.slice(1)
                if arrays is not None and len(part):
                    here, found = arrays.find(*(part.column(c).to_numpy() for c in ("high", "low")))
                    part = part.filter(pa.array(here)).select(["doc_id", "high", "low"])
                    yield part.filter(pa.array(_dropped(part.column("doc_id"), found["keep"])))

    rows = lines.mapInArrow(rare, lines.schema).select(F.pmod("high", F.lit(shards)).alias("shard"), "high", "low", "doc_id", F.lit(None).cast("binary").alias("arrays"))
    none = F.lit(None).cast("long")
    rows = rows.union(index.select("shard", F.lit(0).cast("long"), F.lit(0).cast("long"), none, "arrays"))
    dealt = rows.repartition("shard").sortWithinPartitions("shard", F.col("arrays").isNull())
    return dealt.mapInArrow(probe, "doc_id long, high long, low long")


def _dropped(doc_ids: pa.Array, keep: np.ndarray) -> np.ndarray:
    """Whether a document is not the one that keeps the line; a missing id never is."""
    return doc_ids.is_null().to_numpy(zero_copy_only=False) | (doc_ids.fill_null(0).to_numpy() != keep)


def drop_repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS
) -> DataFrame:
    """Remove lines found in at least ``min_docs`` documents from all but one.

    Lines end at a newline and are compared without white space at their ends and
    without regard to the case of A-Z; lines whose compared form has fewer than
    ``min_chars`` characters always stay.  The document with the largest id that
    holds a repeated line keeps all its copies.  The other lines stay in order.

    Returns ``docs`` with the new text and ``n_lines`` (before), ``n_dropped``.
    A null or empty text has one empty line and becomes or stays empty.  Rows
    without an id never keep a repeated line unless no holder has an id.  Rows
    that share an id count as documents of their own and keep or lose a line
    together.  Columns named like the new ones are replaced.
    """
    docs = without(docs, "n_lines", "n_dropped")
    lines = written(_line_hashes(docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")), min_chars), "line-hashes")
    repeated = lines.groupBy("high", "low").agg(F.count("*").alias("docs"), F.max("doc_id").alias("keep"))
    repeated = written(repeated.where((F.col("docs") >= min_docs) & F.col("keep").isNotNull()), "repeated-lines")
    keys, occurrences = repeated.agg(F.count("*"), F.coalesce(F.sum("docs"), F.lit(0))).first()
    often = F.col("docs") > F.lit(FREQUENT_SHARE * occurrences)
    most = repeated.where(often).toPandas()  # 1 / FREQUENT_SHARE rows at most
    frequent = HashIndex(*(most[c].to_numpy("i8") for c in ("high", "low")), docs=most["docs"].to_numpy("i8"), keep=most["keep"].to_numpy("i8"))
    shards = keys // SHARD_KEYS + 1
    sharded = repeated.where(~often).withColumn("shard", F.pmod("high", F.lit(shards)))
    index = sharded.groupBy("shard").applyInPandas(_build, "shard long, arrays binary")
    drops = _probe_shards(lines, index, shards, frequent).groupBy("doc_id").agg(F.collect_set(F.struct("high", "low")).alias("_drops"))
    joined = docs.join(drops.withColumnRenamed("doc_id", "_doc"), F.col(id_col).cast("long").eqNullSafe(F.col("_doc")), "left")
    joined = joined.select(*docs.columns, F.transform("_drops.high", lambda x: x).alias("_high"), F.col("_drops.low").alias("_low"))
    out = T.StructType([*docs.schema.fields, T.StructField("n_lines", T.LongType()), T.StructField("n_dropped", T.LongType())])

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts, dropped = [], [], []
            rows = zip(batch.column(id_col).cast(pa.int64()), batch.column(text_col).cast(pa.string()), batch.column("_high"), batch.column("_low"))
            for key, text, high, low in rows:
                split = (text.as_py() or "").encode().split(b"\n")
                digests = [_digest(line, min_chars) for line in split]
                drop = set(np.array([high.as_py(), low.as_py()], "<i8").T.tobytes()[i : i + 16] for i in range(0, 16 * len(high.as_py()), 16)) if high.is_valid else set()
                if asked := list(set(digests) - {None}):
                    here, found = frequent.find(*_halves(asked).T)
                    gone = found["keep"] != key.as_py() if key.is_valid else np.ones(here.sum(), bool)
                    drop.update(np.array(asked, object)[here][gone])
                kept = [line for line, digest in zip(split, digests) if digest not in drop]
                texts.append(b"\n".join(kept).decode())
                counts.append(len(split))
                dropped.append(len(split) - len(kept))
            new = {text_col: pa.array(texts, pa.string()), "n_lines": pa.array(counts, pa.int64()), "n_dropped": pa.array(dropped, pa.int64())}
            names = [f.name for f in out]
            yield pa.RecordBatch.from_arrays([new.get(n, None) if n in new else batch.column(n) for n in names], names=names)

    return joined.mapInArrow(clean, out)
