"""Column expressions over JSON payloads, evaluated inside the JVM.

Payloads are parsed into Spark's VARIANT type.  Paths are lax, as dashboards
expect: a value that is not an array stands for a one-element array, a missing
key gives no elements and a JSON null element is one element whose fields are
all null.  Repeated object keys resolve to the last value (the session sets
``spark.sql.variant.allowDuplicateKeys``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Largest payload the collector accepts: its 10,240-byte line buffer less the
# string terminator.
MAX_PAYLOAD_BYTES = 10239

# VARIANT types that hold a whole number.
_INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def parse(text: Column) -> Column:
    """Parse JSON text into a VARIANT; null when it is not JSON."""
    return F.try_parse_json(text)


def is_one_json_value(text: Column) -> Column:
    """True when the text is exactly one well-formed JSON value (RFC 8259).

    Spark's parser stops after the first value and ignores what follows, so
    the text is parsed wrapped twice: as ``[text]`` it must hold one element
    and as ``[text,0]`` two.  Trailing content after the value makes one of
    the two fail, because its first character cannot be both the closing
    bracket and the comma.
    """
    one = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    two = F.try_parse_json(F.concat(F.lit("["), text, F.lit(",0]")))
    size_one = F.array_size(F.try_variant_get(one, "$", "array<variant>"))
    size_two = F.array_size(F.try_variant_get(two, "$", "array<variant>"))
    return F.coalesce((size_one == 1) & (size_two == 2), F.lit(False))


def lax_items(v: Column) -> Column:
    """The elements of an array VARIANT, or the value itself as one element.

    SQL NULL (a missing key) gives an empty array.
    """
    return F.when(v.isNull(), F.array().cast("array<variant>")).otherwise(
        F.coalesce(F.try_variant_get(v, "$", "array<variant>"), F.array(v))
    )


def field(v: Column, key: str) -> Column:
    """The member ``key`` of an object VARIANT; SQL NULL when absent."""
    return F.try_variant_get(v, _path(key), "variant")


def text(v: Column, key: str) -> Column:
    """A member as text: a string's content, a number as written, else null."""
    return F.try_variant_get(v, _path(key), "string")


def whole_number(v: Column, key: str) -> Column:
    """A member as a signed 64-bit integer.

    JSON integers and numeric text qualify; fractions, exponents, other types
    and values beyond 64 bits give null.
    """
    return whole_number_of(field(v, key))


def whole_number_of(member: Column) -> Column:
    """A VARIANT value as a signed 64-bit integer, as :func:`whole_number`."""
    kind = F.schema_of_variant(member)
    return (
        F.when(kind.isin(*_INTEGER_TYPES), F.try_variant_get(member, "$", "bigint"))
        .when(kind == "STRING", F.try_variant_get(member, "$", "string").try_cast("bigint"))
        .otherwise(F.lit(None).cast("bigint"))
    )


def decimal_value(v: Column, key: str) -> Column:
    """A member as decimal(38,12): a number or numeric text in range, else null."""
    return F.try_variant_get(v, _path(key), "string").try_cast("decimal(38,12)")


def variant_map(v: Column, key: str) -> Column:
    """An object member as map<string,variant>; null when missing or not an object."""
    return F.try_variant_get(v, _path(key), "map<string,variant>")


def hex_word(word: Column) -> Column:
    """'0x' and lower-case hex of a 64-bit word, two's complement when negative."""
    return F.when(word.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat(F.lit("0x"), F.lower(F.hex(word)))
    )


def _path(key: str) -> str:
    if key.replace("_", "").isalnum():
        return f"$.{key}"
    return '$["' + key.replace('"', '\\"') + '"]'
