"""Document fingerprints by one-permutation MinHash, in Spark's own functions.

Each shingle is hashed once; the top bits choose its bin and the smallest hash
of a bin represents it.  An empty bin copies the bin that a hash of the pair
ranks first, which picks uniformly and alike for all documents.  Of every bin
the low four bits are kept, as one hexadecimal digit.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
BIN_BITS = 7
BINS = 1 << BIN_BITS
DIGITS = "0123456789abcdef"

SPACE = " \t\n\x0b\f\r"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _shingles(text: Column, words: int) -> Column:
    """The hashes of all runs of ``words`` words; of the whole text if it has fewer."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACE))

    def hashes(split: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.greatest(F.size(split) - (words - 1), F.lit(1))), lambda i: F.xxhash64(F.slice(split, i, words)))

    return F.when(trimmed == "", F.array().cast("array<bigint>")).otherwise(_let(F.split(trimmed, r"[\x20\x09-\x0D]+"), hashes))


def _bin(value: Column) -> Column:
    return F.shiftrightunsigned(value, 64 - BIN_BITS)


def _lowest(hashes: Column) -> Column:
    """The smallest hash of every bin that has one."""
    first = lambda s: F.filter(s, lambda h, i: (i == 0) | (_bin(h) != _bin(F.get(s, i - 1))))
    return _let(F.sort_array(hashes), first)


def _digits(lowest: Column) -> Column:
    """Each bin's digit; empty bins take that of the bin that ranks first for them."""

    def borrowed(of: Column) -> Column:
        ranked = lambda h: F.xxhash64(of, _bin(h)).bitwiseAND(F.lit(~15)).bitwiseOR(h.bitwiseAND(F.lit(15)))
        return F.array_min(F.transform(lowest, ranked))

    def digit(bins: Column) -> Column:
        own = lambda of: _let(F.array_position(bins, of), lambda at: F.when(at > 0, F.get(lowest, (at - 1).cast("int"))).otherwise(borrowed(of)))
        text = lambda of: F.substring(F.lit(DIGITS), own(of).bitwiseAND(F.lit(15)).cast("int") + 1, F.lit(1))
        return F.array_join(F.transform(F.sequence(F.lit(0).cast("long"), F.lit(BINS - 1).cast("long")), text), "")

    return _let(F.transform(lowest, _bin), digit)


def fingerprint(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """A text's fingerprint: a string of ``BINS`` hexadecimal digits.

    It depends only on the sequence of words between ASCII white space.  Null,
    empty and blank texts have a fingerprint of dashes, which is like no other.
    """
    return _let(_lowest(_shingles(text, words)), lambda low: F.when(F.size(low) == 0, F.lit("-" * BINS)).otherwise(_digits(low)))


def likeness(left: Column, right: Column) -> Column:
    """The estimated share of common shingles of two fingerprinted texts, 0 to 1.

    One in sixteen digits agrees by chance; the estimate is corrected for that.
    """
    same = F.size(F.filter(F.sequence(F.lit(1), F.lit(BINS)), lambda i: F.substring(left, i, F.lit(1)) == F.substring(right, i, F.lit(1))))
    return F.greatest(F.lit(0.0), (same / BINS - 1 / 16) / (1 - 1 / 16))
