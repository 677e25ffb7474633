"""Find phrases whose words stand together more often than by chance.

Frequent phrases are mined as Toivonen proposed.  A sample proposes phrases.  All
texts are read to count them exactly, and then their negative border: each phrase
that was not proposed though both phrases it has without its last or first word
were.  If none of the border is frequent, nothing was missed.  If some is, a further
round counts the phrases that this brings into reach, until none is left.

The border is never listed beforehand.  A round knows the proposed phrases by a bit
array of bounded size and counts what it meets in the texts: proposed phrases by
their words, the border, which is far larger, by lists of short hashes.  A frequent
one of the border joins the proposed ones, so the further round counts it by its
words too.  A chance match, in the array or of two hashes, adds a phrase to count
and loses none.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetring.llm.hash_index import mixed
from fleetring.llm.tables import split_count, written

LONGEST = 5
MIN_COUNT = 100
TOP = 2000

# One piece of text in this many is in the sample.  It proposes the phrases that have
# this part of the count that a frequent phrase has there on average.
SAMPLED = 4
LENIENT = 0.3
# Bits for each phrase that could be frequent, of which few are, and the most bits of a set.
BITS_PER_PHRASE = 1
MAX_BITS = 1 << 27
# Border phrases are shuffled in lists, one for each value of their hashes' first bits.
# A list has the 32 bits that follow; the rest of a hash is not needed.
LIST_BITS = 10
# Bytes of text in which a task counts phrases at once.
SEGMENT = 1 << 20

_ENDS = b".,;:!?\n\x0b\x0c\r"
_TABLE = bytes.maketrans(_ENDS + b"\t", b"\n" * len(_ENDS) + b" ").lower()


@dataclass(frozen=True)
class PhraseSet:
    """A set of phrases as a bit array over their hashes."""

    bits: np.ndarray

    @classmethod
    def for_phrases(cls, most: float) -> PhraseSet:
        """An empty set with room for a number of phrases, within ``MAX_BITS``."""
        size = 1 << 16
        while size < min(BITS_PER_PHRASE * most, MAX_BITS):
            size *= 2
        return cls(np.zeros(size // 64, "u8"))

    def _shift(self) -> int:
        return 65 - (64 * len(self.bits)).bit_length()

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        at = hashes >> np.uint64(self._shift())
        return self.bits[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1) == 1

    def with_phrases(self, phrases: DataFrame) -> PhraseSet:
        """The set with a table's phrases too.  One row for each 64 bits is collected at most."""
        places = phrases.select(F.shiftrightunsigned("hash", self._shift()).alias("at"))
        word = F.expr("bit_or(shiftleft(1L, cast(at % 64 as int)))").alias("word")
        rows = places.groupBy(F.expr("at div 64").alias("place")).agg(word).toArrow()
        bits = self.bits.copy()
        bits[rows["place"].to_numpy()] |= rows["word"].to_numpy().view("u8")
        return PhraseSet(bits)


def _segments(texts: pa.Array) -> Iterator[bytes]:
    """The texts in lower case, each piece on a line, in parts of about ``SEGMENT`` bytes.

    Texts are joined and cut at the end of a piece only."""
    parts, size = [], 0
    for text in texts:
        data, begin = (text.as_py() or "").encode().translate(_TABLE), 0
        while len(data) - begin > SEGMENT and (end := data.find(b"\n", begin + SEGMENT)) >= 0:
            yield data[begin:end]
            begin = end
        parts.append(data[begin:])
        size += len(data) - begin
        if size > SEGMENT:
            yield b"\n".join(parts)
            parts, size = [], 0
    yield b"\n".join(parts)


def _segments_by_lang(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    for batch in batches:
        langs = batch.column("lang")
        for lang in langs.unique().to_pylist():
            for data in _segments(batch.column("text").filter(pc.equal(langs, lang))):
                yield lang, data


def _count_phrases(
    data: bytes, lang: bytes, longest: int, new: PhraseSet, old: PhraseSet | None, named: bool, pieces: list | None = None
) -> Iterator[tuple]:
    """The number of words, the phrases and their counts of what a round counts, by length.

    A word is always in reach of a set; a longer phrase is if the two phrases it has
    without its last and first word are in the set and in reach.  If ``named``, the
    phrases of ``new`` that are not in ``old``, the set of the round before, are
    counted by their words; else, by their hashes, those outside ``new`` but in its
    reach and not in that of ``old``.  The named phrase without words counts all words.
    ``pieces`` receives the numbers of the pieces that hold named phrases.
    """
    words = pc.split_pattern(data.replace(b"\n", b" \n ").decode(), " ").values
    words = words.filter(pc.not_equal(words, "")).dictionary_encode()
    own, spelled = words.indices.to_numpy().astype("i8"), words.dictionary
    hashes = np.fromiter((xxhash.xxh3_64_intdigest(w) for w in spelled.to_pylist()), "u8", len(spelled))
    own[np.isin(own, pc.index(spelled, "\n").as_py())] = -1
    if named and old is None:
        yield 0, pa.array([""]), np.array([(own >= 0).sum()])
    # ``phrase`` numbers the phrase that starts at each place, -1 where none is in reach.
    phrase, own_hash = own, mixed(hashes ^ np.uint64(xxhash.xxh3_64_intdigest(lang)))
    reached = np.full(len(own), old is not None)
    for size in range(1, longest + 1):
        here = np.flatnonzero(phrase >= 0)
        if not len(here):
            return
        count, first = np.bincount(phrase[here], minlength=len(own_hash)), np.zeros(len(own_hash), "i8")
        first[phrase[here]] = here
        known, before = new.holds(own_hash), reached[first]
        if not named:
            border = np.flatnonzero(~known & ~before)
            yield size, own_hash[border], count[border]
        if old:
            before &= old.holds(own_hash)
        if named:
            found = np.flatnonzero(known & ~before)
            texts = pc.binary_join_element_wise(*[spelled.take(pa.array(own[first[found] + k])) for k in range(size)], " ")
            yield size, texts, count[found]
            if pieces is not None:
                pieces.append(np.cumsum(own < 0)[here[np.isin(phrase[here], found)]])
        inside, reached = np.zeros((2, len(own) + 1), bool)
        inside[here], reached[here] = known[phrase[here]], before[phrase[here]]
        reached = reached[:-1] & reached[1:]
        at = np.flatnonzero(inside[:-1] & inside[1:]) if size < longest else here[:0]
        pairs, number = np.unique(phrase[at] << 32 | own[at + size] if len(at) else at, return_inverse=True)
        own_hash = mixed(own_hash[pairs >> 32] * np.uint64(0x9E3779B97F4A7C15) + hashes[pairs & 0xFFFFFFFF])
        phrase = np.full(len(own), -1)
        phrase[at] = number


def _count_named(texts: DataFrame, longest: int, new: PhraseSet, old: PhraseSet | None, min_count: int) -> DataFrame:
    """``lang, words, phrase, count`` of the frequent phrases of ``new`` that are not in ``old``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, data in _segments_by_lang(batches):
            for size, phrases, counts in _count_phrases(data, lang.encode(), longest, new, old, named=True):
                columns = [pa.array([lang] * len(counts), pa.string()), pa.array(np.full(len(counts), size, "i4")), phrases, pa.array(counts)]
                yield pa.RecordBatch.from_arrays(columns, names=["lang", "words", "phrase", "count"])

    counts = texts.mapInArrow(count, "lang string, words int, phrase string, count long")
    counts = counts.groupBy("lang", "words", "phrase").agg(F.sum("count").alias("count"))
    return written(counts.where((F.col("words") == 0) | (F.col("count") >= min_count)), "phrase-counts")


def _frequent_border(texts: DataFrame, longest: int, new: PhraseSet, old: PhraseSet | None, min_count: float) -> DataFrame:
    """``words, hash`` of the frequent phrases in reach of ``new`` that are neither in it nor in reach of ``old``."""
    enough, rest = math.ceil(min_count), 32 - LIST_BITS

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, data in _segments_by_lang(batches):
            for size, hashes, counts in _count_phrases(data, lang.encode(), longest, new, old, named=False):
                # A phrase is listed as often as it occurs, as far as that matters.
                listed = np.sort(np.repeat(hashes >> np.uint64(rest), np.minimum(counts, enough)))
                part = (listed >> np.uint64(32)).astype("i4")
                first = np.flatnonzero(np.diff(part, prepend=-1))
                lists = pa.ListArray.from_arrays(np.r_[first, len(part)].astype("i4"), pa.array(listed.astype("u4").view("i4")))
                columns = [pa.array(np.full(len(first), size, "i4")), pa.array(part[first]), lists]
                yield pa.RecordBatch.from_arrays(columns, names=["words", "part", "hashes"])

    lists = texts.mapInArrow(collect, "words int, part int, hashes array<int>")
    lists = lists.repartition(split_count(texts.sparkSession), "words", "part")
    counts = lists.select("words", "part", F.explode("hashes").alias("low")).groupBy("words", "part", "low").count()
    hash_ = F.expr(f"shiftleft(cast(part as long), {32 + rest}) | shiftleft(low & 4294967295L, {rest})")
    return written(counts.where(F.col("count") >= enough).select("words", hash_.alias("hash")), "phrase-border")


def _pieces_with(texts: DataFrame, longest: int, new: PhraseSet, old: PhraseSet) -> DataFrame:
    """``lang, text`` with the pieces of the texts that hold a phrase of ``new`` not in ``old``."""

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, data in _segments_by_lang(batches):
            pieces = [np.zeros(0, "i8")]
            for _ in _count_phrases(data, lang.encode(), longest, new, old, True, pieces):
                pass
            if len(chosen := np.unique(np.concatenate(pieces))):
                text = b"\n".join(np.array(data.split(b"\n"), object)[chosen]).decode()
                yield pa.RecordBatch.from_arrays([pa.array([lang]), pa.array([text])], names=["lang", "text"])

    return written(texts.select("lang", "text").mapInArrow(choose, "lang string, text string"), "phrase-pieces")


def _sample(texts: DataFrame) -> DataFrame:
    """``lang, text, size`` with one in ``SAMPLED`` pieces of the texts and their number of
    words.  So a phrase one long text repeats is met like one that many texts share."""

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, sizes = [], []
            for text, seed in zip(batch.column("text"), batch.column("seed").to_numpy().view("u8")):
                pieces = np.array((text.as_py() or "").encode().translate(_TABLE).split(b"\n"), object)
                drawn = b"\n".join(pieces[mixed(seed + np.arange(len(pieces), dtype="u8")) % np.uint64(SAMPLED) == 0])
                kept.append(drawn.decode())
                sizes.append(len(drawn.split()))
            columns = [batch.column("lang"), pa.array(kept, pa.string()), pa.array(sizes, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["lang", "text", "size"])

    return written(texts.withColumn("seed", F.xxhash64("id", "text")).mapInArrow(draw, "lang string, text string, size long"), "phrase-sample")


def _propose(texts: DataFrame, longest: int, min_count: int) -> PhraseSet:
    """The phrases that are frequent in a sample, found by length."""
    sample, enough = _sample(texts), max(2.0, LENIENT * min_count / SAMPLED)
    words = sample.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    old, new = None, PhraseSet.for_phrases(longest * words / enough)
    while True:
        found = _frequent_border(sample.select("lang", "text"), longest, new, old, enough)
        old, new = new, new.with_phrases(found)
        if found.where(F.col("words") < longest).isEmpty():
            return new


def frequent_phrases(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", min_count: int = MIN_COUNT, longest: int = LONGEST
) -> DataFrame:
    """``lang, words, phrase, count`` of every phrase of up to ``longest`` words that
    occurs at least ``min_count`` times in the texts of its language.

    ``words`` is the phrase's number of words; the phrase without words has the
    number of all words as its count.  A-Z count as lower case.  Spaces and tabs
    separate words, and no phrase reaches over any of ``.,;:!?`` or a line's end.
    Null counts as an empty text and as language ``und``.  Every row counts,
    repeated ones too.
    """
    lang, text = F.coalesce(F.col(lang_col).cast("string"), F.lit("und")), F.col(text_col).cast("string")
    texts = docs.select(F.col(id_col).alias("id"), lang.alias("lang"), text.alias("text"))
    counts, old, new = None, None, _propose(texts, longest, min_count)
    while True:
        found = _count_named(texts, longest, new, old, min_count)
        counts = found if counts is None else counts.union(found)
        missed = _frequent_border(texts, longest, new, old, min_count)
        if missed.isEmpty():
            return counts
        old, new = new, new.with_phrases(missed)
        # What is still to be counted holds a missed phrase, and so do the pieces that it is in.
        texts = _pieces_with(texts, longest, new, old)


def _part(first: int | str, size: str) -> Column:
    return F.expr(f"array_join(slice(split(phrase, ' '), {first}, {size}), ' ')")


def score_phrases(phrases: DataFrame) -> DataFrame:
    """``lang, phrase, a, l, r, n, score`` of frequent phrases of two words or more.

    A phrase that occurs ``a`` times among ``n`` words is cut in two; ``l`` and
    ``r`` are the counts of the parts and ``score`` is ``1000 a n / (l r)``, rounded
    down.  The cut with the lowest score counts, the first of equal ones.  A phrase
    is left out if it only ever occurs inside a longer frequent one.
    """
    counts = phrases.where("words > 0").select("lang", "phrase", "count")
    words = phrases.where("words = 0").select("lang", F.col("count").alias("n"))
    longer = phrases.where("words > 2")
    # A phrase as frequent as a longer one around it is also as frequent as one a word longer.
    inner = longer.select("lang", F.explode(F.array(_part(1, "words - 1"), _part(2, "words - 1"))).alias("phrase"), "count")
    inner = inner.groupBy("lang", "phrase").agg(F.max("count").alias("around"))
    own = phrases.where("words > 1").join(inner, ["lang", "phrase"], "left").where("around is null or around < count")
    cuts = own.select("lang", "phrase", F.col("count").alias("a"), "words", F.explode(F.expr("sequence(1, words - 1)")).alias("k"))
    cuts = cuts.withColumn("first", _part(1, "k")).withColumn("rest", _part("k + 1", "words - k"))
    cuts = cuts.join(counts.select("lang", F.col("phrase").alias("first"), F.col("count").alias("l")), ["lang", "first"])
    cuts = cuts.join(counts.select("lang", F.col("phrase").alias("rest"), F.col("count").alias("r")), ["lang", "rest"])
    exact = lambda name: F.col(name).cast("decimal(19,0)")
    cuts = cuts.join(words, "lang").withColumn("top", exact("a") * exact("n") * F.lit(1000)).withColumn("bottom", exact("l") * exact("r"))
    cuts = cuts.withColumn("score", F.expr("top div bottom"))
    lowest = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    return lowest.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def top_collocations(scored: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language with their ``rank`` from 1, by score,
    count and then the phrase itself.

    Each language is ranked in parts first, so no task sorts all its phrases."""
    order = F.desc("score"), F.desc("a"), F.asc("phrase")
    part = F.pmod(F.xxhash64("phrase"), F.lit(split_count(scored.sparkSession))).alias("part")
    rank = lambda *keys: F.row_number().over(Window.partitionBy(*keys).orderBy(*order)).cast("long")
    first = scored.select("*", part).withColumn("rank", rank("lang", "part")).where(F.col("rank") <= top)
    return first.withColumn("rank", rank("lang")).where(F.col("rank") <= top).drop("part")
