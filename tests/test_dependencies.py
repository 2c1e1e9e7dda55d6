"""Columns that determine others, against trying every set on small tables made up for these tests."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

from orcaspark.operators import dependencies


def expected(rows: list[tuple], columns: str, percent: float) -> set:
    found: dict = {}
    for size in range(3):
        for chosen in combinations(range(len(columns)), size):
            for other in set(range(len(columns))) - set(chosen):
                if any((part, other) in found for n in range(size) for part in combinations(chosen, n)):
                    continue
                best: Counter = Counter()
                for (key, _), n in Counter((tuple(r[c] for c in chosen), r[other]) for r in rows).items():
                    best[key] = max(best[key], n)
                if 100 * (len(rows) - sum(best.values())) <= percent * len(rows):
                    found[chosen, other] = len(rows) - sum(best.values())
    return {(",".join(columns[c] for c in chosen), columns[other], n) for (chosen, other), n in found.items()}


def test_dependencies_equal_brute_force(spark, monkeypatch):
    rng = random.Random(11)
    rows = []
    for _ in range(900):
        a, b, d = rng.randrange(12), rng.choice(["x", "y", None]), rng.choice(["", None, "0"])
        rows.append((str(a), b, a % 4 if rng.random() > 0.004 else 9, d, f"{a % 3}{b}", "same" if rng.random() > 0.005 else None))
    rows += rows[:50]
    frame = spark.createDataFrame(rows, "a string, b string, c int, d string, e string, f string").repartition(3)
    for percent in (0, 1, 30):
        assert set(map(tuple, dependencies.dependent_columns(frame, "abcdef", percent).collect())) == expected(rows, "abcdef", percent)
    twice = dependencies.dependent_columns(frame.unionByName(frame), "abcdef").collect()
    assert {(r[0], r[1], r[2] // 2) for r in twice} == expected(rows, "abcdef", 1)
    monkeypatch.setattr(dependencies, "BLOCK_ROWS", 100)
    assert set(map(tuple, dependencies.dependent_columns(frame, "abcdef").collect())) == expected(rows, "abcdef", 1)
    assert dependencies.dependent_columns(frame.limit(0), "abcdef").count() == 0


def test_only_likely_sets_have_their_combinations_shuffled(spark, monkeypatch):
    rng = random.Random(4)
    rows = [(a, a % 7, rng.randrange(9), rng.randrange(9)) for a in (rng.randrange(40) for _ in range(4000))]
    frame = spark.createDataFrame(rows, "a int, b int, c int, d int").repartition(3)
    counted, exceptions = [], dependencies.exceptions
    monkeypatch.setattr(dependencies, "exceptions", lambda codes, checks: counted.extend(checks) or exceptions(codes, checks))
    assert set(map(tuple, dependencies.dependent_columns(frame, "abcd").collect())) == {("a", "b", 0)}
    assert counted == [((0,), 1)]
