"""Dropping repeated lines, against plain Python on small rows made up for these tests."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from orcaspark.llm import line_dedup
from orcaspark.llm.cuckoo import CuckooFilter, FilterFull

SPACE = " \t\n\v\f\r"


def test_filter_finds_what_it_holds_and_forgets_what_is_deleted():
    hashes = np.random.default_rng(3).integers(1, 1 << 63, 60_000).astype(np.uint64)
    known = CuckooFilter.sized(20_000)
    known.insert(hashes[:30_000])
    assert known.contains(hashes[:30_000]).all()
    assert known.contains(hashes[30_000:]).mean() < 0.001
    known.delete(hashes[:10_000])
    assert CuckooFilter.from_bytes(known.to_bytes()).contains(hashes[10_000:30_000]).all()
    assert known.contains(hashes[:10_000]).mean() < 0.001
    known.delete(hashes[10_000:30_000])
    assert not known.buckets.any()
    with pytest.raises(FilterFull):
        CuckooFilter.sized(100).insert(hashes)


def key(line: str) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(SPACE))


def expected(texts: list, least: int) -> list:
    held = Counter(k for t in texts for k in {key(line) for line in (t or "").split("\n")} if k)
    out = []
    for t in texts:
        lines = (t or "").split("\n")
        kept = [line for line in lines if held[key(line)] < least]
        out.append((len(lines), len(lines) - len(kept), "\n".join(kept)))
    return out


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(9)
    common = ["Share this page", "© São Paulo", "x", "  All rights reserved.\r", "É", "é"]
    made = ["\n".join(rng.choice([*common, f"line {rng.randrange(40)}", "", " \t"]) for _ in range(rng.randrange(1, 12))) for _ in range(150)]
    long = "\n".join(f"row {i}" for i in range(50_000)) + "\nSHARE THIS PAGE "
    return [*made, None, "", "\n", "\n\n", long, "share this page", *made[:5]]


def frame(spark, texts):
    rows = [(i % 140, t, i, "old") for i, t in enumerate(texts)]  # some ids repeat
    return spark.createDataFrame(rows, "doc_id long, text string, place int, n_lines string").repartition(5)


def kept(found):
    return [(r.n_lines, r.n_dropped, r.kept_text) for r in sorted(found.collect(), key=lambda r: r.place)]


def test_repeated_lines_equal_brute_force(spark, texts):
    assert kept(line_dedup.without_repeated_lines(frame(spark, texts), 10)) == expected(texts, 10)


def test_documents_taken_out_leave_no_trace(spark, texts):
    own, more = line_dedup.document_lines(frame(spark, texts)), line_dedup.document_lines(frame(spark, texts * 3))
    first = line_dedup.with_documents(line_dedup.new_index(spark, 10), own)
    grown = line_dedup.with_documents(first, more)
    assert sum(r.documents >= 10 for r in grown.counts.collect()) > sum(r.documents >= 10 for r in first.counts.collect())
    back = line_dedup.with_documents(grown, more, removed=True)
    assert sorted(back.counts.collect()) == sorted(first.counts.collect())
    docs = frame(spark, texts)
    assert kept(line_dedup.without_lines(docs, line_dedup.repeated_lines(back, own))) == expected(texts, 10)
    assert kept(line_dedup.without_lines(docs, line_dedup.repeated_lines(grown, own))) == [
        e for e in expected(texts * 4, 10)[: len(texts)]
    ]


def test_full_filters_are_rebuilt(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "SHARDS", 1)
    few, many = (spark.createDataFrame([(i, f"line {i // 2}") for i in range(n)], "doc_id long, text string") for n in (4, 400))
    index = line_dedup.with_documents(line_dedup.new_index(spark, 2), line_dedup.document_lines(few))
    lines = line_dedup.document_lines(many)
    index = line_dedup.with_documents(index, lines)
    assert line_dedup.repeated_lines(index, lines).count() == 400


def test_no_documents(spark):
    assert line_dedup.without_repeated_lines(frame(spark, [None]).limit(0)).count() == 0
