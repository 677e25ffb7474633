"""Link documents whose sets of word n-grams have a high Jaccard similarity.

Similar sets differ in few elements.  If a set is dealt into one part more than
that, two similar sets agree in a whole part, so documents that share no part
are never compared.  Nor are those whose parity sketches, a few bits for each
element, differ in more places than similar sets have different elements.
Documents that may still be similar then meet, in blocks of bounded size, in a
prefix tree that finds the links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetring.llm.components import connected_components
from fleetring.llm.hash_index import mixed
from fleetring.llm.prefix_tree import PrefixTree
from fleetring.llm.tables import written

WORDS = 5
PERCENT = 80

# Elements of the sets that one task compares at once, and as how many a small set counts.
BLOCK_SHINGLES = 1_000_000
SMALL_SET = 128
# Ways to deal a set into parts that are tried while too many parts are empty.
DEALS = 4
CACHED_WORDS = 200_000
# Sets that share parts with one set are told apart by their sketches up to this many together.
GROUP_SETS, GROUP_BYTES = 10_000, 16_000_000
# Hash values that tell which texts a join needs at all.
SLOTS = 1 << 19

_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB], "u8")


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        self[word] = own = xxhash.xxh3_64_intdigest(word)
        return own


_hashes = _WordHashes()


def shingles(text: str | None, words: int) -> np.ndarray:
    """The sorted distinct hashes of all runs of ``words`` words, A-Z in lower case.

    Shorter texts have one run with all their words; texts without words none.
    """
    found = (text or "").encode().lower().split()
    if not found:
        return np.zeros(0, "u8")
    if len(_hashes) > CACHED_WORDS:
        _hashes.clear()
    own = np.fromiter(map(_hashes.__getitem__, found), "u8", len(found))
    width = min(words, len(own))
    total = np.full(len(own) - width + 1, width, "u8")
    for k in range(width):
        total = mixed(total * _FACTORS[k % len(_FACTORS)] + own[k : len(own) - width + k + 1])
    return np.unique(total)


def _most_apart(sizes: int, percent: int) -> int:
    """In how many elements two similar sets of together ``sizes`` can differ."""
    return sizes * (100 - percent) // (100 + percent)


def _bands(size: int, percent: int) -> list[int]:
    """The upper ends of the size bands in which a similar set at least as large can lie."""
    high, bands = 1, []
    while True:
        if high >= size:
            bands.append(high)
        if high >= size * 100 // percent:
            return bands
        high = high + high // 2 + 1


def part_keys(own: np.ndarray, percent: int) -> np.ndarray:
    """Keys of a set's parts; any two similar sets have one in common.

    Sets are compared in the size band of the larger one.  There they are dealt
    into one part more than they can differ in, so one part is the same in both.
    That part is only useless if it is empty; where a set has so many empty parts
    that this can happen, it is dealt again by another hash, and in the end gives
    every element.  Both sets of a pair that an earlier deal misses do so.
    """
    keys = []
    for high in _bands(len(own), percent):
        parts = _most_apart(2 * high, percent) + 1
        spare = parts - _most_apart(len(own) + min(high, len(own) * 100 // percent), percent)
        for deal in range(DEALS + 1):
            tag = mixed(np.array([high << 8 | deal], "u8"))
            if deal == DEALS:
                keys.append(mixed(own ^ tag))
                break
            scrambled = mixed(own + tag)
            at = (scrambled % np.uint64(parts)).astype("i8")
            sums = np.zeros(parts, "u8")
            np.add.at(sums, at, mixed(scrambled))
            full = np.bincount(at, minlength=parts) > 0
            keys.append(mixed(sums + mixed(np.arange(parts, dtype="u8") ^ tag))[full])
            if parts - full.sum() < spare:
                break
    return np.concatenate(keys)


def parity_sketch(own: np.ndarray) -> np.ndarray:
    """Whether an odd number of a set's elements fall on each of its bits.

    Two sets' sketches differ in no more bits than the sets have different
    elements.  There are at least two bits for each element, and a power of two.
    """
    bits = 1 << max(6, int(2 * len(own) - 1).bit_length())
    at = (mixed(own + np.uint64(1)) & np.uint64(bits - 1)).astype("i8")
    return np.packbits((np.bincount(at, minlength=bits) & 1).astype(bool), bitorder="little").view("u8")


def may_link(sizes: np.ndarray, sketches: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first one that a chain of possible links connects it with."""
    width = min(map(len, sketches))
    # Halves of a sketch add up to the sketch with half as many bits.
    bits = np.stack([np.bitwise_xor.reduce(s.reshape(-1, width), 0) for s in sketches])
    first, left = np.arange(len(sizes)), np.arange(len(sizes))
    while len(left):
        start, left = left[0], left[1:]
        reached = [start]
        while reached and len(left):
            i = reached.pop()
            apart = np.bitwise_count(bits[left] ^ bits[i]).sum(1, dtype="i8")
            near = (100 + percent) * apart <= (100 - percent) * (sizes[left] + sizes[i])
            first[left[near]] = start
            reached += left[near].tolist()
            left = left[~near]
    return first


def _signatures(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Two kinds of rows ``kind, a, b, c, n, sketch``.

    ``set``: document a with n elements, the 128-bit hash b, c of its set and the
    set's sketch.  ``key``: part key a, held by a set whose hash begins with b.
    Equal sets of a batch give their keys once.
    """
    schema = pa.schema([("kind", pa.string()), *[(c, pa.int64()) for c in "abcn"], ("sketch", pa.binary())])

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets, keys, of, seen = [], [np.zeros(0, "u8")], [np.zeros(0, "i8")], set()
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                own = shingles(text.as_py(), words)
                high, low = np.frombuffer(xxhash.xxh3_128_digest(own), "<i8").tolist()
                new = len(own) and key is not None
                sets.append(("set", key, high, low, len(own), parity_sketch(own).tobytes() if new else None))
                if new and (high, low) not in seen:
                    seen.add((high, low))
                    keys.append(np.unique(part_keys(own, percent)))
                    of.append(np.full(len(keys[-1]), high))
            if sets:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*sets), schema.types)], schema=schema)
            key, holder = np.concatenate(keys).view("i8"), np.concatenate(of)
            none = [pa.nulls(len(key), t) for t in schema.types[3:]]
            yield pa.RecordBatch.from_arrays([pa.array(["key"] * len(key), pa.string()), pa.array(key), pa.array(holder), *none], schema=schema)

    return docs.mapInArrow(sign, "kind string, a long, b long, c long, n long, sketch binary")


def _possible_links(shared: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Links ``a, b`` that connect all documents which may be similar.

    ``shared`` has ``first, high``: each set that shares a part with the set
    ``first``, itself included.  Similar sets stand together with one ``first``.
    Where very many do, all count as possibly similar.
    """
    members = written(shared.join(classes, "high").select("first", "stands", "n", "sketch"), "shared-parts")
    sizes = members.groupBy("first").agg(F.count("*").alias("sets"), F.sum(F.octet_length("sketch")).alias("bytes"), F.min("stands").alias("b"))
    large = written(sizes.where((F.col("sets") > GROUP_SETS) | (F.col("bytes") > GROUP_BYTES)).select("first", "b"), "large-groups")

    def judge(group: pa.Table) -> pa.Table:
        docs = group["stands"].to_numpy()
        first = may_link(group["n"].to_numpy(), [np.frombuffer(s, "u8") for s in group["sketch"].to_pylist()], percent)
        linked = first != np.arange(len(first))
        return pa.table({"a": docs[linked], "b": docs[first[linked]]})

    judged = members.join(large, "first", "left_anti").groupBy("first").applyInArrow(judge, "a long, b long")
    return judged.union(members.join(large, "first").select(F.col("stands").alias("a"), "b"))


def _with_texts(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """``rows`` with the text of their ``doc_id``; few other texts are shuffled."""
    rows = written(rows, "asked-texts")
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(SLOTS))
    asked = rows.select(slot.alias("slot")).distinct()  # SLOTS rows at most
    return docs.withColumn("slot", slot).join(F.broadcast(asked), "slot", "left_semi").drop("slot").join(rows, "doc_id")


def _compare(texts: DataFrame, group: list[str], words: int, percent: int) -> DataFrame:
    """The components that links between the texts of each group make.

    Gives ``a, b`` for each document a and the smallest one b of its component
    there.  ``texts`` has the group's columns and ``doc_id, label, asked, text``.
    Texts with one label are known to be connected.  Each ``asked`` text is
    compared with all others.  A group's sets are held in memory together.
    """

    def links(rows: dict[tuple, list]) -> pa.RecordBatch:
        ids = [doc for doc, _ in rows]
        tree = PrefixTree([shingles(text, words) for _, text in rows], [label for label, _ in rows.values()], percent)
        tree.link([i for i, (_, asked) in enumerate(rows.values()) if asked])
        least: dict[int, int] = {}
        for doc, label in zip(ids, tree.labels):
            least[label] = min(doc, least.get(label, doc))
        pairs = np.array([(doc, least[label]) for doc, label in zip(ids, tree.labels) if doc != least[label]], "i8").reshape(-1, 2)
        return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of, rows = None, {}
        for batch in batches:
            for key, row in zip(zip(*(batch.column(c).to_pylist() for c in group)), zip(*(batch.column(c) for c in ("doc_id", "label", "asked", "text")))):
                if key != of and rows:
                    yield links(rows)
                    rows = {}
                of = key
                doc, label, asked, text = (v.as_py() for v in row)
                # A text that is both asked and stored is one set, or its elements would count as common.
                known = rows.setdefault((doc, text), [label, False])
                known[1] |= asked
        if rows:
            yield links(rows)

    dealt = texts.select(*group, "doc_id", "label", "asked", "text").repartition(*group).sortWithinPartitions(*group, "doc_id")
    return dealt.mapInArrow(compare, "a long, b long")


def _blocks(size: str) -> F.Column:
    return F.ceil(F.col(size) / BLOCK_SHINGLES).cast("long")


def link_similar(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Group documents connected by links between similar sets of word n-grams.

    Words are what stands between ASCII white space, with A-Z in lower case.  Two
    documents link when their sets of distinct ``words``-word runs have at least
    ``percent`` hundredths of their union in common.  A text with fewer words has
    one run; null, empty and blank texts have none and link with nothing.

    Returns one row per row of ``docs``: ``doc_id, n_shingles, component_id``, the
    smallest id that links lead to.  Rows with the same id are one node.  Rows
    without an id link with nothing and have no component.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    signed = written(_signatures(docs, words, percent), "set-signatures")
    sets = signed.where("kind = 'set'").select(F.col("a").alias("doc_id"), F.col("b").alias("high"), F.col("c").alias("low"), "n", "sketch")
    # One document stands for all with the same set.
    classes = sets.where("n > 0 and doc_id is not null").groupBy("high", "low")
    classes = written(classes.agg(F.min("doc_id").alias("stands"), F.max("n").alias("n"), F.first("sketch").alias("sketch")), "distinct-sets")
    sets = sets.drop("sketch")
    holders = signed.where("kind = 'key'").select("a", F.col("b").alias("high"), F.min("b").over(Window.partitionBy("a")).alias("first"))
    shared = holders.where("high <> first").select("first", F.explode(F.array("high", "first")).alias("high")).distinct()
    star = written(_possible_links(shared, classes, percent).distinct(), "possible-links")
    near = connected_components(star)

    members = classes.join(near, F.col("stands") == F.col("node")).select(F.col("stands").alias("doc_id"), "n", F.col("component").alias("cluster"))
    members = written(members, "candidates")
    # Large clusters are split into blocks that share the document with most possible links.
    popular = star.groupBy(F.col("b").alias("doc_id")).count().join(members, "doc_id").groupBy("cluster").agg(F.max_by("doc_id", "count").alias("pivot"))
    clusters = members.groupBy("cluster").agg(F.count("*").alias("size"), F.sum(F.greatest("n", F.lit(SMALL_SET))).alias("total")).where("size > 1")
    clusters = clusters.join(popular, "cluster", "left").select("cluster", "pivot", _blocks("total").alias("blocks"))
    own = F.pmod(F.xxhash64("doc_id"), "blocks")
    placed = members.join(clusters, "cluster").select("cluster", "doc_id", "n", "blocks", own.alias("block"), (F.col("doc_id") == F.col("pivot")).alias("shared"))
    placed = written(placed, "blocks")
    everywhere = F.when(F.coalesce("shared", F.lit(False)), F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).otherwise(F.array("block"))
    inside = placed.select("cluster", F.explode(everywhere).alias("block"), "doc_id", F.col("doc_id").alias("label"), F.lit(True).alias("asked"))
    found = written(_compare(_with_texts(docs, inside), ["cluster", "block"], words, percent), "similar")
    large = placed.where("blocks > 1")
    if not large.isEmpty():
        linked = found.join(large, F.col("a") == F.col("doc_id"), "left_semi")
        rest = connected_components(linked.union(_across(docs, large, linked, words, percent)))
        found = found.join(large, F.col("a") == F.col("doc_id"), "left_anti").union(rest.where("node <> component"))

    joined = sets.join(classes.drop("n", "sketch"), ["high", "low"], "left").join(found, F.col("stands") == F.col("a"), "left")
    least = F.when(F.col("doc_id").isNotNull(), F.coalesce("b", "stands", "doc_id"))
    return joined.select("doc_id", F.col("n").alias("n_shingles"), least.alias("component_id"))


def _across(docs: DataFrame, placed: DataFrame, links: DataFrame, words: int, percent: int) -> DataFrame:
    """The links between blocks of large clusters that the blocks themselves miss.

    Most of a large cluster is connected by now.  Only the documents outside its
    largest component still have to be compared with every block.
    """
    found = connected_components(links)
    labelled = placed.join(found, F.col("doc_id") == F.col("node"), "left").withColumn("label", F.coalesce("component", "doc_id")).drop("node", "component")
    largest = labelled.groupBy("cluster", "label").count().groupBy("cluster").agg(F.max_by("label", F.struct("count", "label")).alias("main"))
    labelled = written(labelled.join(largest, "cluster").withColumn("outside", F.col("label") != F.col("main")), "labelled")
    rest = labelled.where("outside").groupBy("cluster").agg(F.sum(F.greatest("n", F.lit(SMALL_SET))).alias("left")).select("cluster", _blocks("left").alias("rounds"))
    both = labelled.join(rest, "cluster")
    count = lambda n: F.sequence(F.lit(0).cast("long"), F.col(n) - 1)
    asked = both.where("outside").select("cluster", F.pmod(F.xxhash64("doc_id"), "rounds").alias("round"), F.explode(count("blocks")).alias("block"), "doc_id", "label", F.lit(True).alias("asked"))
    stored = both.select("cluster", F.explode(count("rounds")).alias("round"), "block", "doc_id", "label", F.lit(False).alias("asked"))
    return written(_compare(_with_texts(docs, asked.union(stored)), ["cluster", "round", "block"], words, percent), "similar")
