"""A cuckoo filter: a compact set of 64-bit hashes that can forget what it was given."""

from __future__ import annotations

import numpy as np

from orcaspark.llm.words import mixed

SLOTS = 4  # fingerprints in a bucket
MAX_LOAD = 0.8
MAX_ROUNDS = 500


class FilterFull(Exception):
    """The filter has no room for a hash; build a larger one."""


class CuckooFilter:
    """Each hash leaves a 16-bit fingerprint in one of two buckets.

    A hash that was inserted and not deleted is always found. Another is found by chance, once in
    about 8,000 times. Delete only what was inserted.
    """

    def __init__(self, buckets: np.ndarray):
        self.buckets = buckets
        self.mask = np.uint64(len(buckets) - 1)

    @classmethod
    def sized(cls, hashes: int) -> CuckooFilter:
        """An empty filter with room for twice as many hashes."""
        needed = max(1, 2 * hashes / MAX_LOAD / SLOTS)
        return cls(np.zeros((1 << int(np.ceil(np.log2(needed))), SLOTS), np.uint16))

    @classmethod
    def from_bytes(cls, data: bytes) -> CuckooFilter:
        return cls(np.frombuffer(data, np.uint16).reshape(-1, SLOTS).copy())

    def to_bytes(self) -> bytes:
        return self.buckets.tobytes()

    def _marks(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        marks = np.maximum(hashes >> np.uint64(48), np.uint64(1)).astype(np.uint16)
        return marks, (hashes & self.mask).astype(np.int64)

    def _other(self, marks: np.ndarray, at: np.ndarray) -> np.ndarray:
        return at ^ (mixed(marks.astype(np.uint64)) & self.mask).astype(np.int64)

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        marks, at = self._marks(hashes)
        found = (self.buckets[at] == marks[:, None]).any(axis=1)
        return found | (self.buckets[self._other(marks, at)] == marks[:, None]).any(axis=1)

    def insert(self, hashes: np.ndarray) -> None:
        """Add distinct hashes; each round places one per bucket, moving a fingerprint where a bucket is full."""
        if np.count_nonzero(self.buckets) + len(hashes) > MAX_LOAD * self.buckets.size:
            raise FilterFull
        marks, at = self._marks(hashes)
        for turn in range(MAX_ROUNDS):
            if not len(marks):
                return
            other = self._other(marks, at)
            at = np.where(self.buckets[at].all(axis=1) & ~self.buckets[other].all(axis=1), other, at)
            _, first = np.unique(at, return_index=True)
            rows = self.buckets[at[first]]
            empty = rows == 0
            slot = np.where(empty.any(axis=1), empty.argmax(axis=1), turn % SLOTS)
            moved = rows[np.arange(len(first)), slot]
            self.buckets[at[first], slot] = marks[first]
            later = np.ones(len(marks), bool)
            later[first] = False
            pushed = moved > 0
            left = self._other(moved[pushed], at[first][pushed])
            marks, at = np.append(marks[later], moved[pushed]), np.append(at[later], left)
        raise FilterFull

    def delete(self, hashes: np.ndarray) -> None:
        """Take out distinct hashes that are in the filter."""
        marks, at = self._marks(hashes)
        while len(marks):
            here = (self.buckets[at] == marks[:, None]).any(axis=1)
            at = np.where(here, at, self._other(marks, at))
            _, first = np.unique(at, return_index=True)
            held = self.buckets[at[first]] == marks[first][:, None]
            gone = held.any(axis=1)
            self.buckets[at[first][gone], held.argmax(axis=1)[gone]] = 0
            later = np.ones(len(marks), bool)
            later[first] = False
            marks, at = marks[later], at[later]
