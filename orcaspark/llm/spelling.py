"""Group spelling variants: words that differ by one character, each led to its most frequent form.

A word is marked at its end and rotated so that each of its characters comes last in turn. Without that
last character, the rotations of all words that differ in just this place are equal, and so is a whole
rotation of the word that lacks it. Sorting rotations by this common part brings neighbours together.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orcaspark.llm.words import slices
from orcaspark.session import stored

LETTERS = "A-Za-zÀ-ÿ"
WORD, GAP = re.compile(f"[{LETTERS}]+"), re.compile(f"[^{LETTERS}]")
LOWERED = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}
PIECE = 1 << 20  # characters searched together
END = "$"  # marks the end of a word; not a letter

MIN_LENGTH = 5
MIN_COUNT = 3
MIN_RATIO = 2  # how many times as frequent as a word its form must be


def word_counts(docs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """(word, n): runs of Latin letters in all texts, A-Z lowered, of a least length and a least number of occurrences."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = Counter()
            for text in batch["text"].drop_null().to_pylist():
                start = 0
                while start < len(text):
                    gap = GAP.search(text, start + PIECE)
                    end = gap.start() if gap else len(text)
                    found.update(WORD.findall(text, start, end))
                    start = end
            yield pa.record_batch({"word": pa.array(found.keys(), pa.string()), "n": pa.array(found.values(), pa.int64())})

    counts = docs.select("text").mapInArrow(count, "word string, n long")
    lowered = F.translate("word", "".join(map(chr, LOWERED)), "".join(map(chr, LOWERED.values())))
    counts = counts.filter(F.char_length("word") >= min_length).groupBy(lowered.alias("word")).agg(F.sum("n").alias("n"))
    return counts.filter(F.col("n") >= min_count)


def rotations(words: DataFrame) -> DataFrame:
    """(rest, edited, word, n): each word's rotations, cut into the last character and the rest.

    Those that end with the mark are not cut; their ``edited`` is empty.
    """
    at = F.explode(F.expr("sequence(0, char_length(word))"))
    rest = "substring(word, at + 1) || '{0}' || substring(word, 1, at - {1})"
    turned = words.select("word", "n", at.alias("at"))
    whole = turned.selectExpr(f"{rest.format(END, 0)} rest", "'' edited", "word", "n")
    cut = turned.filter("at > 0").selectExpr(f"{rest.format(END, 1)} rest", "substring(word, at, 1) edited", "word", "n")
    return whole.unionByName(cut)


def near_words(words: DataFrame) -> DataFrame:
    """``words(word, n)`` with n_near, the number of words one inserted, deleted or replaced character away, and the
    most frequent of them as ``best(n, word)``, ties by code point.

    Rows that share a rest differ in one letter, so there are no more of them than letters. A doubled
    letter can be left out in two places: only the first one counts.
    """
    together = rotations(words).groupBy("rest").agg(F.collect_list(F.struct("edited", "word", "n")).alias("near"))
    own = together.filter(F.size("near") > 1).select("rest", "near", F.explode("near").alias("own"))
    others = F.expr(
        "filter(near, o -> o.word <> own.word and not ((o.edited = '' or own.edited = '') and o.edited || own.edited = right(rest, 1)))"
    )
    found = own.select("own.word", "own.n", others.alias("others")).filter(F.size("others") > 0)
    best = F.array_min(F.transform("others", lambda o: F.struct((-o["n"]).alias("n"), o["word"].alias("word"))))
    found = found.select("word", "n", F.size("others").cast("long").alias("near"), best.alias("best"))
    alone = words.select("word", "n", F.lit(0).cast("long").alias("near"), F.lit(None).cast(found.schema["best"].dataType).alias("best"))
    both = found.unionByName(alone).groupBy("word").agg(F.first("n").alias("n"), F.sum("near").alias("n_near"), F.min("best").alias("best"))
    return both.withColumn("best", F.struct((-F.col("best.n")).alias("n"), "best.word"))


def variants(words: DataFrame, min_ratio: int = MIN_RATIO) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for the distinct ``words(word, n)``.

    A word's form is its most frequent near word, if that is ``min_ratio`` times as frequent or more; else
    null. Its root is the last of the forms that follow one another, or the word itself. An empty table
    gives no rows.
    """
    form = F.when(F.col("best.n") >= min_ratio * F.col("n"), F.col("best"))
    found = stored(near_words(words).select("word", "n", "n_near", form["word"].alias("form"), form["n"].alias("form_n")), "word-forms")
    # Counts at least double from form to form, so doubling the steps ends after a few rounds.
    roots = stored(found.filter("form is not null").select("word", F.col("form").alias("root")), "word-roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = stored(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "word-roots")
        roots = step.drop("next")
        if step.filter("next is not null").isEmpty():
            break
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
