"""Spelling variants, against all pairs of a small vocabulary made up for these tests."""

from __future__ import annotations

import random
import re
from collections import Counter

from orcaspark.llm import spelling


def near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def expected(counts: dict[str, int]) -> dict:
    found = {}
    for word, n in counts.items():
        others = [(-counts[o], o) for o in counts if near(word, o)]
        best = min(others, default=None)
        form = best[1] if best and -best[0] >= 2 * n else None
        found[word] = (form, n, len(others), counts[form] if form else None)
    roots = {}
    for word in counts:
        roots[word] = word
        while found[roots[word]][0]:
            roots[word] = found[roots[word]][0]
    return {w: (f[0], roots[w], *f[1:]) for w, f in found.items()}


def variants(words) -> dict:
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling.variants(words).collect()}


def test_variants_equal_all_pairs(spark):
    rng = random.Random(2)
    made = {"".join(rng.choice("aabé") for _ in range(rng.randrange(3, 8))): rng.choice([3, 5, 9, 20, 90, 400]) for _ in range(500)}
    made |= {"aaaaa": 7, "aaaa": 3, "zzzzz": 5, "ÿaaaa": 7}
    assert variants(spark.createDataFrame(list(made.items()), "word string, n long")) == expected(made)


def test_words_of_texts(spark):
    texts = ["Hello hello-HELLO wörld WÖRLD wörld wÖrld", None, "", "12 $$ tiny tiny tiny", "one long text " * 200_000, "Hello hello"]
    frame = spark.createDataFrame([(t, "x") for t in texts], "text string, word string").repartition(3)
    lower = lambda w: "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in w)
    counts = Counter(lower(w) for t in texts if t for w in re.findall("[A-Za-zÀ-ÿ]+", t))
    got = {r.word: r.n for r in spelling.word_counts(frame, 4, 2).collect()}
    assert got == {w: n for w, n in counts.items() if len(w) >= 4 and n >= 2}


def test_no_words(spark):
    assert variants(spelling.word_counts(spark.createDataFrame([(None,)], "text string"))) == {}
