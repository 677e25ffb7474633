"""A prefix tree over ordered sets that finds similar sets in one walk."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

# Bytes of the table that tells which of the walking sets have an element.
TABLE_BYTES = 16_000_000


@dataclass
class Node:
    """A run of elements that all sets below have.

    The smallest of them has ``least`` elements; the one with most elements that
    occur elsewhere has ``most`` of these.
    """

    run: np.ndarray
    least: int
    most: int
    ends: list[int] = field(default_factory=list)
    next: dict[int, Node] = field(default_factory=dict)


class PrefixTree:
    """Sets as sorted arrays of element numbers, with the components found so far.

    Sets with one label are in one component; ``labels`` follows the links found.
    Only elements that several sets have are stored, since no others can overlap.
    Sets with too few of them to be similar to any other are left out.
    """

    def __init__(self, sets: list[np.ndarray], labels: list[int], percent: int) -> None:
        values, number, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        place = np.empty(len(values), "i4")
        place[np.argsort(-count, kind="stable")] = np.arange(len(values))  # common elements first, so more is shared
        self.elements = int((count > 1).sum())
        self.sizes = np.array([len(s) for s in sets])
        parts = np.split(place[number], np.cumsum(self.sizes)[:-1])
        self.sets = [np.sort(part[part < self.elements]) for part in parts]
        self.labels, self.percent = np.array(labels), percent
        self.top = Node(np.zeros(0, "i4"), 1 << 60, 0)
        for i in range(len(sets)):
            if not self._alone(i):
                self._add(i)

    def _add(self, i: int) -> None:
        """Store set ``i``, splitting a run where it differs."""
        node, left, size = self.top, self.sets[i], int(self.sizes[i])
        shared = len(left)
        while True:
            same = min(len(left), len(node.run))
            apart = np.flatnonzero(node.run[:same] != left[:same])
            same = int(apart[0]) if len(apart) else same
            if same < len(node.run):
                rest = Node(node.run[same:], node.least, node.most, node.ends, node.next)
                node.run, node.ends, node.next = node.run[:same], [], {int(rest.run[0]): rest}
            node.least, node.most = min(node.least, size), max(node.most, shared)
            left = left[same:]
            if not len(left):
                node.ends.append(i)
                return
            if int(left[0]) not in node.next:
                node.next[int(left[0])] = Node(left, size, shared, ends=[i])
                return
            node = node.next[int(left[0])]

    def link(self, asked: list[int]) -> None:
        """Join the components of each ``asked`` set and all stored sets similar to it."""
        asked = [i for i in asked if not self._alone(i)]
        width = max(1, TABLE_BYTES // max(1, self.elements))
        for start in range(0, len(asked), width):
            self._walk(np.array(asked[start : start + width]))

    def _walk(self, asked: np.ndarray) -> None:
        """Take all ``asked`` sets through the tree together.

        Overlaps are counted once per shared run.  A set leaves a branch when even
        all elements that remain could not make the smallest set there similar.
        """
        own = np.zeros((self.elements, len(asked)), bool)
        for k, i in enumerate(asked):
            own[self.sets[i], k] = True
        sizes, shared = self.sizes[asked], np.array([len(self.sets[i]) for i in asked])
        walk = [(self.top, np.arange(len(asked)), np.zeros(len(asked), "i8"), 0)]
        while walk:
            node, here, common, depth = walk.pop()
            if len(node.run):
                common, depth = common + own[np.ix_(node.run, here)].sum(0), depth + len(node.run)
            for j in node.ends:
                self._join(j, asked[here[self._similar(common, sizes[here] + self.sizes[j])]])
            for child in node.next.values():
                most = np.minimum(shared[here], common + child.most - depth)
                stay = self._similar(most, sizes[here] + child.least)
                if stay.any():
                    walk.append((child, here[stay], common[stay], depth))

    def _join(self, j: int, similar: np.ndarray) -> None:
        """Give the components of the ``similar`` sets the label of set ``j``."""
        other = self.labels[similar]
        other = np.unique(other[other != self.labels[j]])
        if len(other):
            self.labels[np.isin(self.labels, other)] = self.labels[j]

    def _alone(self, i: int) -> bool:
        """Whether too few elements of set ``i`` occur in other sets."""
        return 100 * len(self.sets[i]) < self.percent * self.sizes[i] or not self.sizes[i]

    def _similar(self, common: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """100 * intersection >= percent * union, from the intersection and both sizes."""
        return (100 + self.percent) * common >= self.percent * sizes
