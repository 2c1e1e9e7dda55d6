"""Words, hashes and shingles of whole Arrow batches, computed with numpy on the text bytes.

Words are runs of bytes other than ASCII white space.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True

SPAN = 1 << 18  # bytes hashed together; a longer word is hashed on its own
_ODD = np.uint64(0x9E3779B97F4A7C15)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly: a bijection whose every output bit depends on every input bit."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_FOLDED = np.arange(256)
_FOLDED[65:91] += 32
FOLDED_CODES = mixed((_FOLDED.astype(np.uint64) + np.uint64(1)) * _ODD)
EXACT_CODES = mixed((np.arange(256, dtype=np.uint64) + np.uint64(1)) * _ODD)
_BASE = 0x5851F42D4C957F2D


def _powers(base: int) -> np.ndarray:
    factors = np.full(SPAN + 1, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


POWERS, INVERSES = _powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))
POSITION_CODES = mixed(np.arange(1, 65, dtype=np.uint64) * _ODD) | np.uint64(1)


@dataclass
class Texts:
    """The bytes of a column of texts: text ``i`` is ``data[offsets[i]:offsets[i + 1]]``; nulls are empty."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Texts:
        column = pc.fill_null(column, "")
        wide = pa.types.is_large_string(column.type)
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
        offsets = offsets.astype(np.int64)
        data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.zeros(0, np.uint8)
        return cls(data, offsets - offsets[0])


@dataclass
class Words:
    """Words of a batch: byte ranges, and the number of the first word of each text (one more at the end)."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray


def words_of(texts: Texts, fold: bool = True, separators: np.ndarray = WHITE_SPACE) -> Words:
    """Find and hash all words of a batch; ``fold`` makes hashes ignore the case of A-Z."""
    space = separators[texts.data]
    edge = np.zeros(len(space) + 1, bool)
    edge[texts.offsets] = True
    before, after = edge[:-1].copy(), edge[1:].copy()
    before[1:] |= space[:-1]
    after[:-1] |= space[1:]
    starts, ends = np.flatnonzero(before & ~space), np.flatnonzero(after & ~space) + 1
    return Words(starts, ends, np.searchsorted(starts, texts.offsets), range_hashes(texts.data, starts, ends, fold))


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold: bool) -> np.ndarray:
    """A 64-bit hash of each byte range (sorted, apart): a difference of running polynomial sums, freed of its position."""
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        low = starts[i]
        j = int(np.searchsorted(ends, low + SPAN, "right"))
        if j <= i:
            word = data[low : ends[i]].tobytes()
            digest = hashlib.blake2b(word.lower() if fold else word, digest_size=8).digest()
            out[i] = int.from_bytes(digest, "little")
            i += 1
            continue
        codes = (FOLDED_CODES if fold else EXACT_CODES)[data[low : ends[j - 1]]]
        sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * POWERS[: len(codes)], out=sums[1:])
        a, b = starts[i:j] - low, ends[i:j] - low
        out[i:j] = (sums[b] - sums[a]) * INVERSES[a]
        i = j
    return mixed(out)


def windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every ``width`` consecutive words, wherever they lie; callers drop those that cross texts."""
    count = len(hashes) - width + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for j in range(width):
        total += hashes[j : j + count] * POSITION_CODES[j]
    return mixed(total)


def shingle_sets(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text, sorted, one text after the other, and their number per text.

    A text of fewer words than ``width`` has its whole sequence as one shingle; one without words has none.
    """
    grams = windows(words.hashes, width)
    sets, sizes = [], np.zeros(len(words.first) - 1, np.int64)
    for i, (a, b) in enumerate(zip(words.first[:-1].tolist(), words.first[1:].tolist())):
        if a == b:
            continue
        if b - a < width:
            own = windows(words.hashes[a:b], b - a) ^ POSITION_CODES[b - a]
        else:
            own = np.sort(grams[a : b - width + 1])
            own = own[np.concatenate([[True], own[1:] != own[:-1]])]
        sets.append(own)
        sizes[i] = len(own)
    return (np.concatenate(sets) if sets else np.zeros(0, np.uint64)), sizes


def column_of(batch: pa.RecordBatch, column: str) -> pa.Array:
    """A column of a batch, or with ``row.text`` a field of a struct column."""
    outer, _, inner = column.partition(".")
    return pc.struct_field(batch[outer], [inner]) if inner else batch[outer]


def slices(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = 1 << 23) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``max_bytes`` of text in ``column``, or one longer text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(pc.fill_null(pc.binary_length(column_of(batch, column)), 0).to_numpy(zero_copy_only=False))
        at = 0
        while at < batch.num_rows:
            done = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, done + max_bytes, "right")))
            yield batch.slice(at, to - at)
            at = to
