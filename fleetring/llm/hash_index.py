"""A minimal perfect hash over 128-bit keys with compact value arrays."""

from __future__ import annotations

import io

import numpy as np

SPREAD = 1.5  # bits of a level for each key that it has to place


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers (the splitmix64 finalizer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class HashIndex:
    """Maps each of n distinct keys to its own slot of n and keeps values there.

    A key is a pair of 64-bit halves.  Every level has a bit for each position
    that exactly one remaining key hashes to; the others go on to the next
    level.  A key's slot is the number of bits before its own.  The slot also
    holds one half as a fingerprint, which tells keys that are not in the index.
    """

    def __init__(self, high: np.ndarray, low: np.ndarray, **values: np.ndarray) -> None:
        high, low = high.astype("u8"), low.astype("u8")
        self.sizes, bits, left = [], [], np.arange(len(low))
        while len(left):
            size = int(SPREAD * len(left)) // 64 * 64 + 64
            at = self._position(high[left], low[left], len(self.sizes), size)
            alone = np.bincount(at, minlength=size) == 1
            self.sizes.append(size)
            bits.append(np.packbits(alone, bitorder="little").view("u8"))
            left = left[~alone[at]]
        self.words = np.concatenate(bits) if bits else np.zeros(0, "u8")
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype="i8")]).astype("u4")
        slot = self._slots(high, low)
        self.fingerprint = np.empty(len(low), "u8")
        self.fingerprint[slot] = high
        self.values = {}
        for name, value in values.items():
            self.values[name] = np.empty(len(low), value.dtype)
            self.values[name][slot] = value

    @staticmethod
    def _position(high: np.ndarray, low: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mixed(low ^ mixed(high + np.uint64(level))) % np.uint64(size)).astype("i8")

    def _slots(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """Each key's slot, or -1 where no level has a bit for it."""
        slot, left, start = np.full(len(low), -1), np.arange(len(low)), 0
        for level, size in enumerate(self.sizes):
            at = start + self._position(high[left], low[left], level, size)
            word, bit = self.words[at >> 6], (at & 63).astype("u8")
            found = (word >> bit) & np.uint64(1) == 1
            below = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            slot[left[found]] = (self.before[at >> 6] + below)[found]
            left, start = left[~found], start + size
        return slot

    def find(self, high: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        """Which keys are in the index, and the values of those that are."""
        high, low = high.astype("u8"), low.astype("u8")
        slot = self._slots(high, low)
        here = slot >= 0
        here[here] = self.fingerprint[slot[here]] == high[here]
        return here, {name: value[slot[here]] for name, value in self.values.items()}

    def to_bytes(self) -> bytes:
        out = io.BytesIO()
        named = {f"value_{k}": v for k, v in self.values.items()}
        np.savez(out, sizes=np.array(self.sizes, "i8"), words=self.words, before=self.before, fingerprint=self.fingerprint, **named)
        return out.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> HashIndex:
        index, stored = cls.__new__(cls), np.load(io.BytesIO(data))
        index.sizes = stored["sizes"].tolist()
        index.words, index.before, index.fingerprint = stored["words"], stored["before"], stored["fingerprint"]
        index.values = {k.removeprefix("value_"): stored[k] for k in stored.files if k.startswith("value_")}
        return index
