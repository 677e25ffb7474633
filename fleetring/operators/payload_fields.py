"""Catalog the fields that JSON payloads contain, at every depth."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetring.operators.history import single_lines

_TYPES = {dict: "object", list: "array", str: "string", float: "number", bool: "boolean", type(None): "null"}
# Only a number's type counts, so no literal is too long or too large.
_READER = json.JSONDecoder(strict=False, parse_int=lambda _: 0.0, parse_float=lambda _: 0.0)


def fields(payload: str) -> Counter:
    """How often each path and JSON type occurs in a payload."""
    found, left = Counter(), [("$", _READER.decode(payload))]
    while left:
        path, value = left.pop()
        found[path, _TYPES[type(value)]] += 1
        if isinstance(value, dict):
            left += [(f"{path}.{key}", member) for key, member in value.items()]
        elif isinstance(value, list):
            left += [(f"{path}[*]", element) for element in value]
    return found


def payload_schema_catalog(lines: DataFrame) -> DataFrame:
    """One row per path and type of the values in valid payloads.

    ``lines`` has ``seq, arrived_at, payload, devname``; rows that share a ``seq``
    count once.  Every task first adds up its own lines, so the shuffle carries a
    row for each field and device name rather than for each value.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals: dict[tuple, list] = {}
            arrivals = batch.column("arrived_at").cast(pa.int64()).to_pylist()
            for at, payload, name in zip(arrivals, batch.column("payload").to_pylist(), batch.column("devname").to_pylist()):
                for (path, kind), n in fields(payload).items():
                    total = totals.setdefault((path, kind, name), [0, 0, at, at])
                    total[:] = total[0] + n, total[1] + 1, min(total[2], at), max(total[3], at)
            rows = [(path.encode("utf-8", "replace").decode(), kind, name, *total) for (path, kind, name), total in totals.items()]
            if rows:
                types = [pa.string()] * 3 + [pa.int64()] * 4
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    names = ["path", "json_type", "devname", "n_values", "n_lines", "first", "last"]
    once = single_lines(lines.select("seq", "arrived_at", "payload", "devname")).drop("seq")
    counted = once.mapInArrow(count, "path string, json_type string, devname string, n_values long, n_lines long, first long, last long")
    totals = F.sum("n_values").alias("n_values"), F.sum("n_lines").alias("n_lines"), F.min("first").alias("first"), F.max("last").alias("last")
    by_name = counted.groupBy("path", "json_type", "devname").agg(*totals)
    return by_name.groupBy("path", "json_type").agg(*totals, F.count("devname").alias("n_devnames")).select(
        "path",
        "json_type",
        "n_values",
        "n_lines",
        "n_devnames",
        F.timestamp_micros("first").alias("first_seen"),
        F.timestamp_micros("last").alias("last_seen"),
    )
