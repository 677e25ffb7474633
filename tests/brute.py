"""Plain-Python restatements of the payload rules, for small inputs."""

from __future__ import annotations

import json
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

_INT = re.compile(r"^\s*[+-]?\d+\s*$")
_LIMIT = Decimal(10) ** 26


def load(text: str):
    """Parse JSON keeping number literals; a repeated key keeps its last value."""
    return json.loads(text, object_pairs_hook=dict, parse_float=Decimal)


def items(value):
    return value if isinstance(value, list) else [value]


def lax(container, key):
    """Elements of ``container[key]``: none when absent, a non-array as one."""
    if not isinstance(container, dict) or key not in container:
        return []
    return items(container[key])


def text(container, key):
    if not isinstance(container, dict):
        return None
    value = container.get(key)
    if value is None:
        return None
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, str):
        return value
    if isinstance(value, (dict, list)):
        return json.dumps(value, separators=(",", ":"))
    return str(value)


def whole(value):
    if isinstance(value, bool) or value is None:
        return None
    if isinstance(value, int):
        return value if -(2**63) <= value < 2**63 else None
    if isinstance(value, str) and _INT.match(value):
        number = int(value)
        return number if -(2**63) <= number < 2**63 else None
    return None


def decimal(value):
    if isinstance(value, bool) or value is None or isinstance(value, (dict, list)):
        return None
    try:
        number = Decimal(value.strip()) if isinstance(value, str) else Decimal(value)
    except InvalidOperation:
        return None
    if not number.is_finite():
        return None
    number = number.quantize(Decimal("1e-12"), rounding=ROUND_HALF_UP)
    return number if abs(number) < _LIMIT else None


def measurements(datastring):
    for item in items(load(datastring)):
        for block in lax(item, "output"):
            for m in lax(block, "data"):
                yield text(block, "sensor"), m


def metric_rows(timeline_rows):
    out = []
    for updatetime, datastring, devname in timeline_rows:
        for sensor, m in measurements(datastring):
            tm = m.get("timemillis") if isinstance(m, dict) else None
            value = m.get("value") if isinstance(m, dict) else None
            out.append((devname, updatetime, sensor, text(m, "name"), whole(tm), decimal(value), text(m, "unit")))
    return out


def mask_rows(timeline_rows):
    out = []
    for updatetime, datastring, devname in timeline_rows:
        for item in items(load(datastring)):
            if not isinstance(item, dict) or not isinstance(item.get("status masks"), dict):
                continue
            status = whole(item.get("status"))
            for state, mask in item["status masks"].items():
                out.append((updatetime, devname, state, whole(mask), status))
    return out


def active(mask, status):
    if mask is None or status is None:
        return None
    word = mask & status
    if word >= 2**63:
        word -= 2**64
    return 1 if word > 0 else 0


def _nulls_first(value):
    return (value is not None, value if value is not None else 0)


def event_rows(timeline_rows, per_device=True):
    """Condition intervals; ``per_device=False`` compares samples across the
    devices of a state, ordered by time and then device name (bytewise).
    Either way a rise ends at the earliest later fall of its device and state."""
    groups = {}
    for updatetime, devname, state, mask, status in mask_rows(timeline_rows):
        key = (devname, state) if per_device else state
        groups.setdefault(key, []).append((updatetime, devname, state, active(mask, status), status))
    rises, falls = [], {}
    for samples in groups.values():
        samples.sort(key=lambda s: (s[0], s[1].encode("utf-8"), _nulls_first(s[3]), _nulls_first(s[4])))
        for prev, cur in zip(samples, samples[1:]):
            if prev[3] == 0 and cur[3] == 1:
                rises.append(cur)
            if prev[3] == 1 and cur[3] == 0:
                falls.setdefault((cur[1], cur[2]), []).append(cur[0])
    out = []
    for start, devname, state, _, status in rises:
        later = [t for t in falls.get((devname, state), []) if t > start]
        hexword = "0x" + format(status & (2**64 - 1), "x")
        out.append((state, start, min(later) if later else None, hexword, devname))
    return out
