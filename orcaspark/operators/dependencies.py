"""Which columns determine others, apart from a few exceptions.

Sets of no, one and two columns are tried in turn; a set is left out for a column that part of it determines
already. Two columns of which one decides the other without exception are worth no more than the one, and columns
that decide each other stand for one another, so most pairs need no try. Each try needs to know how often every
combination of values occurs. Exceptions within blocks of rows add up to no more than those of the whole table, so
tasks first count them block by block, and only their sums travel. That rules out most sets. Combinations are
shuffled for the others alone; one pass serves a whole level.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations, permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orcaspark.session import stored

MAX_EXCEPTIONS_PERCENT = 1
MAX_DETERMINANTS = 2
BLOCK_ROWS = 1 << 18
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)

Check = tuple[tuple[int, ...], int]  # determining columns and the determined one, by position


def _mixed(values: np.ndarray, columns: Sequence[int]) -> np.ndarray:
    return (values[:, columns].view(np.uint64) * _FACTORS[: len(columns)]).sum(axis=1, dtype=np.uint64)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """The rows of several batches at a time."""
    block, rows = [], 0
    for batch in batches:
        block.append(np.stack([c.to_numpy() for c in batch.columns], axis=1))
        rows += batch.num_rows
        if rows >= BLOCK_ROWS:
            yield np.concatenate(block)
            block, rows = [], 0
    if rows:
        yield np.concatenate(block)


def _by_set(checks: Sequence[Check]) -> dict[tuple[int, ...], list[Check]]:
    """The checks that need the same combinations, by the columns of these."""
    sets: dict[tuple[int, ...], list[Check]] = {}
    for determinants, dependent in checks:
        sets.setdefault(tuple(sorted((*determinants, dependent))), []).append((determinants, dependent))
    return sets


def possible(codes: DataFrame, checks: Sequence[Check], most: float) -> list[Check]:
    """The checks that blocks of rows, each on its own, leave no more than ``most`` exceptions of."""
    number = {check: i for i, check in enumerate(checks)}
    sets = _by_set(checks)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        removed = np.zeros(len(number), np.int64)
        for values in _blocks(batches):
            for columns, own in sets.items():
                _, first, n = np.unique(_mixed(values, columns), return_index=True, return_counts=True)
                for determinants, dependent in own:
                    keys = _mixed(values[first], determinants)
                    order = np.argsort(keys)
                    keys = keys[order]
                    begins = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
                    removed[number[determinants, dependent]] += len(values) - np.maximum.reduceat(n[order], begins).sum()
        yield pa.record_batch({"check": pa.array(range(len(removed)), pa.int32()), "removed": pa.array(removed)})

    if not checks:
        return []
    sums = codes.mapInArrow(scan, "check int, removed long").groupBy("check").agg(F.sum("removed").alias("removed"))
    return sorted(checks[r["check"]] for r in sums.collect() if r["removed"] <= most)  # one row per check


def exceptions(codes: DataFrame, checks: Sequence[Check]) -> dict[Check, int]:
    """For each check, the fewest rows to remove so that the determining columns decide the other one."""
    if not checks:
        return {}

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Occurrences of each combination of hashed values, one check after the other."""
        for values in _blocks(batches):
            for number, (determinants, dependent) in enumerate(checks):
                _, first, n = np.unique(_mixed(values, (*determinants, dependent)), return_index=True, return_counts=True)
                keys = _mixed(values[first], determinants).view(np.int64)
                columns = (np.full(len(first), number, np.int32), keys, values[first, dependent], n)
                yield pa.record_batch([pa.array(c) for c in columns], names=["check", "key", "value", "n"])

    counts = codes.mapInArrow(scan, "check int, key long, value long, n long")
    # Dealt out by key, all values of a key meet at once, and both sums need no other shuffle.
    counts = counts.repartition("check", "key").groupBy("check", "key", "value").agg(F.sum("n").alias("n"))
    groups = counts.groupBy("check", "key").agg((F.sum("n") - F.max("n")).alias("removed"))
    sums = groups.groupBy("check").agg(F.sum("removed").alias("removed"))
    return {checks[r["check"]]: r["removed"] for r in sums.collect()}  # one row per check


def undecided(codes: DataFrame, checks: set[Check], most: float) -> set[int]:
    """Columns of which all their determinants in ``checks`` together leave more than ``most`` exceptions; so does each pair.

    Exceptions are counted in blocks of rows.
    """
    width = len(codes.columns)
    together = {d: sorted({c for determinants, other in checks if other == d for c in determinants}) for _, d in checks}
    unions = [F.xxhash64(*[codes.columns[c] for c in own]).alias(f"_all{d}") for d, own in together.items()]
    tried = {((width + i,), d): d for i, d in enumerate(together)}
    return {tried[check] for check in tried.keys() - set(possible(codes.select("*", *unions), list(tried), most))}


def dependent_columns(rows: DataFrame, columns: Sequence[str], max_percent: float = MAX_EXCEPTIONS_PERCENT) -> DataFrame:
    """(determinants, dependent, exceptions) for all smallest sets of up to two ``columns`` that determine another.

    The empty set determines a column that has one value throughout. Nulls equal each other; values are compared by
    64-bit hashes. Up to ``max_percent`` of the rows may be exceptions. An empty table has none.
    """
    codes = rows.select(*[F.xxhash64(c, F.col(c).isNull()).alias(c) for c in columns])
    # Each row is counted hundreds of times, which outweighs dealing out the codes of a table in few pieces first.
    tasks = rows.sparkSession.sparkContext.defaultParallelism
    if codes.rdd.getNumPartitions() < tasks:
        codes = codes.repartition(tasks)
    codes = stored(codes, "column-codes")
    total = codes.count()
    most = max_percent * total / 100
    places, found, decides = range(len(columns)), {}, set()
    for size in range(MAX_DETERMINANTS + 1) if total else ():
        alike = {c: min(d for d in places if c == d or {(c, d), (d, c)} <= decides) for c in places}
        stand_in = {
            (determinants, dependent): (tuple(sorted(alike[c] for c in determinants)), alike[dependent])
            for determinants in combinations(places, size)
            if not any(pair in decides for pair in permutations(determinants, 2))
            for dependent in places
            if dependent not in determinants
            and not any((part, dependent) in found for n in range(size) for part in combinations(determinants, n))
        }
        if size == MAX_DETERMINANTS:
            hopeless = undecided(codes, set(stand_in.values()), most)
            stand_in = {check: other for check, other in stand_in.items() if other[1] not in hopeless}
        removed = exceptions(codes, possible(codes, sorted(set(stand_in.values())), most))
        removed = {check: removed[other] for check, other in stand_in.items() if other in removed}
        found |= {check: n for check, n in removed.items() if 100 * n <= max_percent * total}
        decides |= {(*determinants, dependent) for (determinants, dependent), n in removed.items() if size == 1 and n == 0}
    result = [(",".join(columns[c] for c in determinants), columns[dependent], n) for (determinants, dependent), n in found.items()]
    return rows.sparkSession.createDataFrame(result, "determinants string, dependent string, exceptions long")
