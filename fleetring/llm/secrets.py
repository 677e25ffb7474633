"""Find credentials with patterns, behind an index of trigrams.

A text can match ``AKIA[A-Z0-9]+`` only if it holds the trigrams ``aki`` and
``kia``.  Each pattern gives such a Boolean query.  The trigrams that occur in
any query are indexed, block by block, as postings of the texts that hold them;
a query combines postings, and only the texts it finds are searched with the
pattern.  Patterns without a trigram that all their matches share search every text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from itertools import product
from re import _constants as syntax
from re import _parser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from fleetring.llm.secret_rules import RULES, Rule
from fleetring.llm.tables import without

# Spellings of a pattern's part that are told apart; beyond that it asks for nothing.
SPELLINGS = 64
# Bytes of a block's texts whose trigrams are looked up at once.
SEGMENT = 1 << 20

SPANS = T.ArrayType(T.StructType().add("kind", "string").add("start", "long").add("end", "long"))

# A query is a trigram, ("and", queries) or ("or", queries); ("and", ()) holds for every text.
EVERYTHING = ("and", ())


def _all(queries: Sequence) -> tuple:
    kept = list(dict.fromkeys(q for q in queries if q != EVERYTHING))
    return kept[0] if len(kept) == 1 else ("and", tuple(kept))


def _any(queries: Sequence) -> tuple:
    kept = list(dict.fromkeys(queries))
    return EVERYTHING if EVERYTHING in kept else kept[0] if len(kept) == 1 else ("or", tuple(kept))


def _holding(spellings: set[str]) -> tuple:
    """The query for texts that hold one of some strings."""
    coded = [s.lower().encode() for s in spellings]
    return _any([_all([c[i : i + 3] for i in range(len(c) - 2)]) for c in coded])


def _spellings(part: tuple) -> set[str] | None:
    """All strings that a part of a pattern matches, or None if there are many."""
    kind, value = part
    if kind is syntax.LITERAL:
        return {chr(value)}
    if kind is syntax.AT:
        return {""}
    if kind is syntax.IN and all(k in (syntax.LITERAL, syntax.RANGE) for k, _ in value):
        ranges = [range(v, v + 1) if k is syntax.LITERAL else range(v[0], v[1] + 1) for k, v in value]
        return {chr(c) for r in ranges for c in r} if sum(map(len, ranges)) <= SPELLINGS else None
    if kind is syntax.SUBPATTERN:
        return _joined(value[-1])
    if kind is syntax.BRANCH:
        found = [_joined(branch) for branch in value[1]]
        return None if None in found else set().union(*found)
    if kind in (syntax.MAX_REPEAT, syntax.MIN_REPEAT) and value[1] <= 3:
        found = [_joined(list(value[2]) * n) for n in range(value[0], value[1] + 1)]
        return None if None in found else set().union(*found)
    return None


def _joined(parts: Sequence) -> set[str] | None:
    found = {""}
    for part in parts:
        more = _spellings(part)
        if more is None or len(found) * len(more) > SPELLINGS:
            return None
        found = {a + b for a, b in product(found, more)}
    return found


def _required(parts: Sequence) -> tuple:
    """The query that every text matching these parts in a row satisfies."""
    needs, run = [], {""}
    for part in parts:
        more = _spellings(part)
        if more is not None and len(run) * len(more) <= SPELLINGS:
            run = {a + b for a, b in product(run, more)}
            continue
        needs.append(_holding(run))
        run = more if more is not None else {""}
        kind, value = part
        if more is None and kind is syntax.SUBPATTERN:
            needs.append(_required(value[-1]))
        elif more is None and kind is syntax.BRANCH:
            needs.append(_any([_required(branch) for branch in value[1]]))
        elif more is None and kind in (syntax.MAX_REPEAT, syntax.MIN_REPEAT) and value[0]:
            needs.append(_required(value[2]))
    return _all([*needs, _holding(run)])


def trigram_query(pattern: str) -> tuple | bytes:
    """The Boolean query of lower-case trigrams that a pattern's matches satisfy."""
    return _required(_parser.parse(pattern, re.ASCII))


def _terms(query: tuple | bytes) -> set[bytes]:
    return {query} if isinstance(query, bytes) else set().union(*map(_terms, query[1]))


class TrigramIndex:
    """Which texts of a block hold each of a set of trigrams, A-Z in lower case."""

    _lower = np.frombuffer(bytes(range(256)).lower(), "u1").astype("u4")

    def __init__(self, terms: Sequence[bytes]) -> None:
        self.terms = {term: i for i, term in enumerate(terms)}
        self.slots = np.full(1 << 24, -1, "i2")
        self.slots[[int.from_bytes(term) for term in terms]] = range(len(terms))

    def build(self, texts: pa.StringArray) -> None:
        """Replace the index's postings by those of new texts without nulls."""
        ends = np.frombuffer(texts.buffers()[1], "i4")[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", "u1")
        self.postings = np.zeros((len(self.terms), len(texts)), bool)
        for begin in range(ends[0], ends[-1] - 2, SEGMENT):
            part = self._lower[data[begin : min(begin + SEGMENT + 2, ends[-1])]]
            slot = self.slots[part[:-2] << 16 | part[1:-1] << 8 | part[2:]]
            at = np.flatnonzero(slot >= 0)
            text = np.searchsorted(ends, at + begin, "right") - 1
            own = at + begin + 3 <= ends[text + 1]
            self.postings[slot[at[own]], text[own]] = True

    def find(self, query: tuple | bytes) -> np.ndarray:
        """Whether each text satisfies a query."""
        if isinstance(query, bytes):
            return self.postings[self.terms[query]]
        combine = np.logical_and if query[0] == "and" else np.logical_or
        return combine.reduce([self.find(q) for q in query[1]]) if query[1] else np.ones(self.postings.shape[1], bool)


def find_secrets(docs: DataFrame, text_col: str = "text", rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add ``secrets``: the kind, start and end of every secret in the text.

    Positions count characters and the end is exclusive.  Matches of one kind do
    not overlap; those of different kinds may.  They come by start, then in the
    order of the rules.  Null counts as an empty text, which has no secrets.  A
    column named ``secrets`` is replaced.
    """
    docs = without(docs, "secrets")
    patterns = [(rule, trigram_query(rule.pattern)) for rule in rules]
    terms = sorted(set().union(*[_terms(query) for _, query in patterns]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, compiled = TrigramIndex(terms), [(rule, rule.compiled(), query) for rule, query in patterns]
        for batch in batches:
            texts = batch.column(text_col).cast(pa.string()).fill_null("")
            index.build(texts)
            found: list[list[tuple]] = [[] for _ in range(len(texts))]
            for order, (rule, pattern, query) in enumerate(compiled):
                for i in np.flatnonzero(index.find(query)):
                    for match in pattern.finditer(texts[i].as_py()):
                        if match.end(rule.group) - match.start(rule.group) >= rule.shortest:
                            found[i].append((match.start(), order, match.end()))
            spans = [[{"kind": rules[order].kind, "start": start, "end": end} for start, order, end in sorted(f)] for f in found]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(spans, to_arrow_type(SPANS))], names=[*batch.schema.names, "secrets"])

    return docs.mapInArrow(search, T.StructType([*docs.schema.fields, T.StructField("secrets", SPANS)]))


def redact_secrets(docs: DataFrame, text_col: str = "text", rules: Sequence[Rule] = RULES) -> DataFrame:
    """``docs`` with every secret in the text replaced by its kind in angle brackets.

    Of overlapping secrets, the first is named and all their characters go."""
    found = find_secrets(docs, text_col, rules)
    text = F.coalesce(F.col(text_col), F.lit(""))
    start = F.struct(F.lit("").alias("text"), F.lit(0).cast("long").alias("end"))

    def add(done, span):
        between = F.substring(text, (done["end"] + 1).cast("int"), (span["start"] - done["end"]).cast("int"))
        named = F.concat(done["text"], between, F.lit("<"), span["kind"], F.lit(">"))
        return F.struct(
            F.when(span["start"] >= done["end"], named).otherwise(done["text"]).alias("text"), F.greatest(done["end"], span["end"]).alias("end")
        )

    done = F.aggregate("secrets", start, add)
    rest = F.substring(text, (done["end"] + 1).cast("int"), F.char_length(text))
    return found.withColumn(text_col, F.when(F.size("secrets") > 0, F.concat(done["text"], rest)).otherwise(F.col(text_col))).drop("secrets")
