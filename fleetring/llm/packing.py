"""Best-fit packing of tokenised documents into fixed-length training sequences.

The packing is planned on the histogram of piece lengths, whose size is bounded
by the sequence length and not by the corpus: best-fit decreasing places whole
runs of equally long pieces at once.  Each piece then takes the planned slot
that belongs to its length and its rank among the pieces of that length.

Documents that come in an order, such as one that mixes their sources, are packed
stretch by stretch, so the training sequences follow that order.
"""

from __future__ import annotations

import bisect
import hashlib
import math
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetring.llm.tables import running_total, written

MAX_TOKENS = 4096
END_ID = 1
# Stretches that ordered documents are packed in, at most, and the sequences that
# each fills at least, about: short stretches leave more room unused.
STRETCHES = 50
STRETCH_SEQUENCES = 64

# Words whose ids a worker keeps at most, and the longest word that it keeps.
CACHED_WORDS = 1_000_000
CACHED_WORD_BYTES = 64
# Words that are encoded in one run, and signs that may follow a word.
RUN_WORDS = 500
SIGNS = b".,!*$%&#|;:?"
# Text that is split into words at once.
BLOCK_BYTES = 4 << 20

PIECES = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("piece", T.IntegerType()),
        T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()),
        T.StructField("ids_crc32", T.LongType()),
        T.StructField("ids", T.BinaryType()),
    ]
)


class WordEncoder:
    """Token ids of texts as little-endian unsigned 32-bit bytes.

    For tokenizers that split at white space and drop it, a text's ids are its
    words' ids one after another, so each word is encoded once and remembered.
    Where the tokenizer also ignores case and splits signs from letters, words
    that differ only in that share the work.
    """

    def __init__(self, definition: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.known: dict[bytes, bytes] = {}
        self.marks = {t.content.encode(): i for i, t in self.tokenizer.get_added_tokens_decoder().items() if t.special}
        probes = [(b"aB", s * n) for s in map(bytes, zip(SIGNS)) for n in (1, 2, 3)]
        whole = self._encoded([core + tail for core, tail in probes])
        apart = self._encoded([x for core, tail in probes for x in (core.lower(), tail)])
        self.splits = whole == [a + b for a, b in zip(apart[::2], apart[1::2])]

    def _encoded(self, words: list[bytes]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast([w.decode() for w in words], add_special_tokens=False)
        return [np.asarray(e.ids, "<u4").tobytes() for e in found]

    def _many(self, words: list[bytes]) -> dict[bytes, bytes]:
        """Encode words in long runs, which costs less, with a special token between them."""
        if not self.marks:
            return dict(zip(words, self._encoded(words)))
        mark, number = next(iter(self.marks.items()))
        ids = {}
        for at in range(0, len(words), RUN_WORDS):
            run = words[at : at + RUN_WORDS]
            own = self._encoded([mark.join(run)])[0]
            ends = [*(4 * np.flatnonzero(np.frombuffer(own, "<u4") == number)).tolist(), len(own)]
            ids.update(zip(run, [own[a:b] for a, b in zip([0, *[e + 4 for e in ends]], ends)]))
        return ids

    def _cut(self, word: bytes) -> tuple[bytes, bytes]:
        """A word's letters in lower case and the signs after them, if they are encoded apart."""
        core = word.rstrip(SIGNS)
        if core[-1:].isalpha() or core.decode().lower()[-1:].isalpha():
            return core.lower(), word[len(core) :]
        return word, b""

    def encode(self, texts: Iterable[str]) -> list[bytes]:
        data = [text.encode() for text in texts]
        marked = [any(mark in d for mark in self.marks) for d in data]  # these are encoded as they are
        split = [[] if m else d.split() for m, d in zip(marked, data)]
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        new = set().union(*split).difference(self.known)
        cut = {w: self._cut(w) for w in new} if self.splits else {w: (w, b"") for w in new}
        self.known[b""] = b""
        self.known.update(self._many(list(set().union(*cut.values()).difference(self.known))))
        self.known.update([(w, self.known[core] + self.known[tail]) for w, (core, tail) in cut.items()])
        out = [self._encoded([d])[0] if m else b"".join(map(self.known.__getitem__, words)) for m, d, words in zip(marked, data, split)]
        for part in {part for w in new if len(w) > CACHED_WORD_BYTES for part in (w, *cut[w]) if part}:
            del self.known[part]
        return out


_encoders: dict[str, WordEncoder] = {}


def _encoder(definition: str) -> WordEncoder:
    """This worker's encoder, kept from task to task."""
    key = hashlib.sha256(definition.encode()).hexdigest()
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = WordEncoder(definition)
    return _encoders[key]


def blocks(texts: list[str | None], limit: int = BLOCK_BYTES) -> Iterator[tuple[int, list[str]]]:
    """Runs of texts of about ``limit`` characters with the index of the first; null is empty."""
    first, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size >= limit or i + 1 == len(texts):
            yield first, [t or "" for t in texts[first : i + 1]]
            first, size = i + 1, 0


def token_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_tokens: int = MAX_TOKENS,
    end_id: int = END_ID,
    keep_ids: bool = True,
    turn_col: str | None = None,
) -> DataFrame:
    """Tokenise each document, end it with ``end_id`` and cut it into pieces.

    Only documents of more than ``max_tokens`` ids are cut; their last piece may
    be shorter.  A null text counts as empty and gives one piece with the end id.
    Returns ``doc_id, piece, start, length, ids_crc32, ids``; ``ids`` holds
    little-endian unsigned 32-bit ids and is null without ``keep_ids``.  With
    ``turn_col``, each piece also has its document's ``turn``.
    The tokenizer's file is read on Spark's driver and sent to the tasks.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    schema = pa.schema(
        [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()), ("ids", pa.binary())]
    )
    turns = [] if turn_col is None else [F.col(turn_col).cast("long").alias("turn")]
    if turns:
        schema = schema.append(pa.field("turn", pa.int64()))
    end, step = np.asarray([end_id], "<u4").tobytes(), 4 * max_tokens

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition)
        for batch in batches:
            keys, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            more = list(zip(*[c.to_pylist() for c in batch.columns[2:]])) or [()] * len(keys)
            for first, block in blocks(texts):
                rows = []
                for key, turn, ids in zip(keys[first:], more[first:], encoder.encode(block)):
                    ids += end
                    for k, at in enumerate(range(0, len(ids), step)):
                        part = ids[at : at + step]
                        rows.append((key, k, at // 4, len(part) // 4, zlib.crc32(part), part if keep_ids else None, *turn))
                yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*rows), schema)], schema=schema)

    out_type = T.StructType([*PIECES.fields, *[T.StructField("turn", T.LongType()) for _ in turns]])
    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string"), *turns).mapInArrow(cut, out_type)


class Slot(NamedTuple):
    """Places for pieces ``first_rank ..`` of one length: ``each`` in every
    sequence from ``sequence`` on, the first of them at ``offset``."""

    length: int
    first_rank: int
    each: int
    sequence: int
    offset: int


def plan_slots(histogram: dict[int, int], capacity: int = MAX_TOKENS) -> list[Slot]:
    """Best-fit decreasing over counts of equal lengths.

    Sequences with the same free space are handled as one range, so the work and
    the plan depend on the number of lengths and not on the number of pieces.
    """
    slots: list[Slot] = []
    free: dict[int, list[tuple[int, int]]] = {}
    spaces: list[int] = []
    opened = 0

    def put(space: int, sequence: int, count: int) -> None:
        if space and count:
            if space not in free:
                bisect.insort(spaces, space)
            free.setdefault(space, []).append((sequence, count))

    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            at = bisect.bisect_left(spaces, length)
            if at < len(spaces):
                space = spaces[at]
                sequence, count = free[space].pop()
                if not free[space]:
                    del free[space], spaces[at]
            else:
                space, sequence = capacity, opened
                count = -(-left // (capacity // length))
                opened += count
            each = space // length
            full = min(count, left // each)
            if full:
                slots.append(Slot(length, rank, each, sequence, capacity - space))
                put(space - each * length, sequence, full)
                rank, left = rank + full * each, left - full * each
            if left and full < count:
                slots.append(Slot(length, rank, left, sequence + full, capacity - space))
                put(space - left * length, sequence + full, 1)
                full, left = full + 1, 0
            put(space, sequence + full, count - full)
    return slots


def _stretch(pieces: DataFrame, max_tokens: int) -> Column:
    """The stretch of neighbouring turns that a piece is packed in."""
    whole = pieces.agg(F.sum("length").alias("tokens"), F.max("turn").alias("last")).first()
    count = max(1, min(STRETCHES, (whole["tokens"] or 0) // (STRETCH_SEQUENCES * max_tokens)))
    return F.floor(F.col("turn") * count / ((whole["last"] or 0) + 1))


def _stride(count: int) -> int:
    """A step that visits each of ``count`` places once and spreads neighbours evenly."""
    step = max(1, round(count * (math.sqrt(5) - 1) / 2))
    while math.gcd(step, count) > 1:
        step += 1
    return step


def pack(pieces: DataFrame, max_tokens: int = MAX_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with ``doc_id, piece, length``.

    Every piece gets a place; the pieces of a sequence lie gapless from offset 0
    and fill at most ``max_tokens``.  Repeated rows are packed once each.  The
    input is read several times: pass a written table.

    If pieces have a ``turn``, the sequences follow it: neighbouring turns are
    packed together, and their sequences are numbered so that long and short
    pieces alternate instead of coming by length.
    """
    ordered = "turn" in pieces.columns
    grouped = pieces.withColumn("_group", (_stretch(pieces, max_tokens) if ordered else F.lit(0)) * (max_tokens + 1) + F.col("length"))
    histograms: dict[int, dict[int, int]] = {}
    for r in grouped.groupBy("_group").count().collect():  # max_tokens rows for each stretch at most
        stretch, length = divmod(r["_group"], max_tokens + 1)
        histograms.setdefault(stretch, {})[length] = r["count"]
    plans, opened = [np.zeros((0, 7), "i8")], 0
    for stretch, histogram in sorted(histograms.items()):
        plan = np.array(sorted(plan_slots(histogram, max_tokens)), "i8")
        length, rank, each, sequence, _ = plan.T
        ends = np.where(np.r_[length[1:] == length[:-1], False], np.r_[rank[1:], 0], [histogram[n] for n in length.tolist()])
        count = int((sequence + (ends - rank - 1) // each).max()) + 1
        plan[:, 0] += stretch * (max_tokens + 1)
        plans.append(np.c_[plan, np.full(len(plan), opened), np.full(len(plan), count)])
        opened += count
    slots = np.concatenate(plans)
    strides = {count: _stride(count) if ordered else 1 for count in np.unique(slots[:, 6]).tolist()}
    slots = np.c_[slots, np.array([strides[count] for count in slots[:, 6].tolist()], "i8")]
    ranked = running_total(grouped, "_group", ["doc_id", "piece"], F.lit(1), "_rank")
    keys = (slots[:, 0] << 40) + slots[:, 1]
    out_type = T.StructType([*pieces.schema.fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, group, rank = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("length", "_group", "_rank"))
            _, first, each, sequence, offset, opened, count, stride = slots[np.searchsorted(keys, (group << 40) + rank, "right") - 1].T
            nth = rank - first
            more = {"sequence_id": opened + (sequence + nth // each) * stride % count, "offset": offset + nth % each * length}
            kept = [n for n in batch.schema.names if n not in ("_group", "_rank")]
            yield pa.RecordBatch.from_arrays([*[batch.column(n) for n in kept], *map(pa.array, more.values())], names=[*kept, *more])

    return ranked.select(*pieces.columns, "_group", "_rank").mapInArrow(place, out_type)


def pack_documents(docs: DataFrame, tokenizer_file: str, keep_ids: bool = True, **columns: str) -> DataFrame:
    """Tokenise documents and pack them, in order of ``turn_col`` if given: one row per piece with its ids and place."""
    return pack(written(token_pieces(docs, tokenizer_file, keep_ids=keep_ids, **columns), "pieces"))


def sequences(packed: DataFrame) -> DataFrame:
    """The packed training sequences: ``sequence_id, ids`` with the pieces' ids in order."""
    parts = F.sort_array(F.collect_list(F.struct("offset", F.hex("ids").alias("ids"))))
    return packed.groupBy("sequence_id").agg(F.unhex(F.array_join(parts["ids"], "")).alias("ids"))
