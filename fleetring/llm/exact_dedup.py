"""Exact deduplication by composable polynomial fingerprints.

A text's bytes are the digits of a number in base 256; its remainder modulo a
large prime is the fingerprint.  Fingerprints of neighbouring chunks combine to
that of the whole, so the chunks of a huge document are hashed by many tasks.
Documents with equal fingerprints are then compared chunk by chunk with the one
that stays, as a stream that holds one chunk at a time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetring.llm.tables import written

# A random safe prime of 126 bits, so the powers of 256 have no short cycle.
MODULUS = 76123164171894100377088575426831800867
# Bytes of a chunk; longer texts are hashed in parallel.
CHUNK_BYTES = 1 << 16
# Copies that one task compares with the document that stays.
SLICE_COPIES = 1000

SPACE = b" \t\n\x0b\x0c\r"


def fingerprint(data: bytes, modulus: int = MODULUS) -> int:
    """The remainder of the bytes, read as a number in base 256."""
    return int.from_bytes(data, "big") % modulus


def combine(left: int, right: int, right_bytes: int, modulus: int = MODULUS) -> int:
    """The fingerprint of two joined texts from their own and the second's length."""
    return (left * pow(256, right_bytes, modulus) + right) % modulus


def _dense(text: str | None) -> bytes:
    """The compared form of a text: its UTF-8 bytes without ASCII white space."""
    return (text or "").encode().translate(None, SPACE)


def _digests(docs: DataFrame, modulus: int, chunk_bytes: int) -> DataFrame:
    """Per row its length, the size, SHA-256 and fingerprint of the dense text.

    Texts of more than ``chunk_bytes`` are dealt out in chunks to be hashed.
    """
    columns = "doc_id long, n_chars long, n_bytes long, sha256 string, fingerprint binary"
    names = [c.split()[0] for c in columns.split(", ")]

    def small(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
        for batch in batches:
            rows = []
            for key, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = value.as_py() or ""
                data = _dense(text)
                own = None if len(data) > chunk_bytes else fingerprint(data, modulus).to_bytes(16, "big")
                rows.append((key, len(text), len(data), hashlib.sha256(data).hexdigest(), own))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data = [v.as_py() for v in batch.column("data")]
            columns = [*(batch.column(c) for c in ("doc_id", "sha256", "chunk")), pa.array(map(len, data), pa.int64())]
            own = pa.array([fingerprint(d, modulus).to_bytes(16, "big") for d in data], pa.binary())
            yield pa.RecordBatch.from_arrays([*columns, own], names=["doc_id", "sha256", "chunk", "size", "own"])

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for chunks in batch.column("chunks").to_pylist():
                total = 0
                for chunk in chunks:
                    total = combine(total, int.from_bytes(chunk["own"], "big"), chunk["size"], modulus)
                out.append(total.to_bytes(16, "big"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("sha256"), pa.array(out, pa.binary())], names=["_doc", "_sha256", "_whole"])

    digests = written(docs.mapInArrow(small, columns), "text-digests")
    huge = _chunks(docs.where(F.octet_length("text") > chunk_bytes), chunk_bytes, chunk_bytes).repartition("doc_id", "chunk")
    parts = huge.mapInArrow(hashed, "doc_id long, sha256 string, chunk long, size long, own binary")
    lists = parts.groupBy("doc_id", "sha256").agg(F.sort_array(F.collect_set(F.struct("chunk", "size", "own"))).alias("chunks"))
    wholes = lists.mapInArrow(whole, "_doc long, _sha256 string, _whole binary")
    joined = digests.join(wholes, F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("sha256") == F.col("_sha256")), "left")
    return joined.select(*names[:-1], F.coalesce("fingerprint", "_whole").alias("fingerprint"))


def _chunks(docs: DataFrame, chunk_bytes: int, over: int = -1) -> DataFrame:
    """``doc_id, sha256, chunk, data``: the dense text of each document of more
    than ``over`` bytes in chunks; an empty one has one empty chunk."""
    names = ["doc_id", "sha256", "chunk", "data"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, value in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                data = _dense(value.as_py())
                if len(data) > over:
                    pieces = [data[i : i + chunk_bytes] for i in range(0, max(1, len(data)), chunk_bytes)]
                    columns = [[key] * len(pieces), [hashlib.sha256(data).hexdigest()] * len(pieces), range(len(pieces)), pieces]
                    types = [pa.int64(), pa.string(), pa.int64(), pa.binary()]
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    return docs.mapInArrow(cut, "doc_id long, sha256 string, chunk long, data binary")


def _groups(digests: DataFrame, *keys: str) -> DataFrame:
    """Per group its size and the row that stays."""
    order = F.struct((-F.col("n_chars")).alias("chars"), F.col("doc_id").isNull().alias("unnamed"), "doc_id", "sha256")
    return digests.groupBy(*keys).agg(F.count("*").alias("group_size"), F.min(order).alias("keep"))


def _different(docs: DataFrame, digests: DataFrame, chunk_bytes: int) -> DataFrame:
    """``_doc, _sha256`` of rows whose text differs from the one that stays in
    their group of equal fingerprints.

    A group is compared in slices of about ``SLICE_COPIES`` rows, each with its
    own copy of the text that stays, so a group of any size spreads over tasks.
    """
    keys = ["n_bytes", "fingerprint"]
    groups = _groups(digests, *keys).where("group_size > 1")
    slices = F.ceil(F.col("group_size") / SLICE_COPIES)
    stays = F.col("doc_id").eqNullSafe(F.col("keep.doc_id")) & (F.col("sha256") == F.col("keep.sha256"))
    own = F.array(F.pmod(F.xxhash64("doc_id", "sha256"), slices))
    members = digests.join(groups, keys).select(
        F.col("doc_id").alias("_doc"), F.col("sha256").alias("_sha256"), *keys, (~stays).alias("member"), F.when(stays, F.sequence(F.lit(0).cast("long"), slices - 1)).otherwise(own).alias("slices")
    )
    texts = docs.join(members.select("_doc").distinct(), F.col("doc_id").eqNullSafe(F.col("_doc")), "left_semi")
    chunks = _chunks(texts, chunk_bytes).join(members.distinct(), F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("sha256") == F.col("_sha256")))
    group = [*keys, "slice", "chunk"]
    dealt = chunks.withColumn("slice", F.explode("slices")).select(*group, "member", "doc_id", "sha256", "data")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of, staying = None, None
        for batch in batches:
            differ = []
            for key, member, data in zip(zip(*(batch.column(c).to_pylist() for c in group)), batch.column("member").to_pylist(), batch.column("data")):
                if key != of:
                    of, staying = key, None
                if not member:
                    staying = data.as_py()
                differ.append(data.as_py() != staying)
            yield batch.select(["doc_id", "sha256"]).filter(pa.array(differ, pa.bool_())).rename_columns(["_doc", "_sha256"])

    streamed = dealt.repartition(*group).sortWithinPartitions(*group, "member")
    return streamed.mapInArrow(compare, "_doc long, _sha256 string").distinct()


def find_exact_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", modulus: int = MODULUS, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Group documents whose texts are equal apart from ASCII white space.

    Of each group the text with the most characters stays, then the smallest id;
    a missing id comes last.  Null counts as an empty text.  Returns one row per
    row of ``docs``: ``doc_id, keep_id, group_size, kept, text_sha256`` (of the
    text without white space).  Repeated rows with the same id and text count
    each in ``group_size`` and are kept together.

    Texts whose fingerprints agree by chance are told apart by the comparison
    and then grouped by their SHA-256.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    digests = written(_digests(docs, modulus, chunk_bytes), "fingerprints")
    same = F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("sha256") == F.col("_sha256"))
    checked = digests.join(_different(docs, digests, chunk_bytes).withColumn("_other", F.lit(True)), same, "left")
    checked = written(checked.select(*digests.columns, F.when(F.col("_other"), F.col("sha256")).otherwise("").alias("other")), "checked-fingerprints")
    keys = ["n_bytes", "fingerprint", "other"]
    kept = F.col("doc_id").eqNullSafe(F.col("keep.doc_id")) & (F.col("n_chars") == -F.col("keep.chars"))
    return checked.join(_groups(checked, *keys), keys).select(
        "doc_id", F.col("keep.doc_id").alias("keep_id"), "group_size", kept.alias("kept"), F.col("sha256").alias("text_sha256")
    )
