"""Quality rules for documents and for the hosts (sources) they come from."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orcaspark.llm.words import WHITE_SPACE, Texts, column_of, slices, windows, words_of
from orcaspark.session import checkpointed, stored

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
WINDOW = 5
SLICE_BYTES = 1 << 21  # text measured together
SYMBOLS = np.zeros(256, bool)
SYMBOLS[[ord(c) for c in "#*$%&|<>"]] = True
WORD_CHARS = ~WHITE_SPACE
WORD_CHARS[0x80:0xC0] = False  # later bytes of a UTF-8 character

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
# A host loses all its documents if most of them fail: its shrunk failure rate must exceed a half by two
# standard deviations, so that a host of few documents is not judged by chance.
MAX_HOST_RATE = 0.5
SURE_DEVIATIONS = 2


def _repeated_words(grams: np.ndarray) -> int:
    """Words that lie in a window found twice or more, of the hashes of a text's windows."""
    ordered = np.sort(grams)
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(again):
        return 0
    at = np.flatnonzero(np.isin(grams, again))
    return int(np.minimum(np.diff(at), WINDOW).sum()) + WINDOW


def _repeated_lines(text: str | None) -> int:
    lines = (text or "").split("\n")
    if len(set(lines)) == len(lines):
        return 0
    seen: set[str] = set()
    repeated = 0
    for line in lines:
        if line in seen:
            repeated += bool(line.strip(" \t\n\v\f\r"))
        seen.add(line)
    return repeated


def measured(docs: DataFrame, keep: list[str], text: str = "_text") -> DataFrame:
    """The columns ``keep`` of ``docs`` and the five measures of its ``text``; null texts have no words.

    ``text`` names the field of a kept struct that holds the text, so that it is sent to Python once.

    n_words: runs of characters other than ASCII white space; word_chars: their code points; n_symbols:
    characters of ``#*$%&|<>``; n_dup_lines: lines with a word that equal an earlier line;
    n_repeat_words: words in five-word windows that the text holds twice or more.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text, SLICE_BYTES):
            column = column_of(batch, text)
            texts = Texts.of(column)
            words = words_of(texts, fold=False)
            grams = windows(words.hashes, WINDOW)
            total = lambda table: np.diff(np.append(0, np.cumsum(table[texts.data]))[texts.offsets])
            bounds = list(zip(words.first[:-1].tolist(), words.first[1:].tolist()))
            repeats = [_repeated_words(grams[a : b - WINDOW + 1]) if b - a > WINDOW else 0 for a, b in bounds]
            lines = [_repeated_lines(x.as_py()) for x in column]
            columns = [np.diff(words.first), total(WORD_CHARS), total(SYMBOLS), lines, repeats]
            names = [n for n in batch.schema.names if n != "_text"]
            yield pa.record_batch(
                [batch[n] for n in names] + [pa.array(c, pa.int64()) for c in columns], names=[*names, *MEASURES]
            )

    rows = docs.select(*keep, *([F.col("text").alias("_text")] if text == "_text" else []))
    schema = rows.drop("_text").schema
    for name in MEASURES:
        schema = schema.add(name, "long")
    return rows.mapInArrow(measure, schema)


BASE_FAILED = f"n_words < {MIN_WORDS} or 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"


def host_verdicts(failures: DataFrame, max_rate: float = MAX_HOST_RATE) -> DataFrame:
    """(source, host_rate, host_failed) from ``failures(source, base_failed)``.

    The hosts give a beta prior: the mean of their failure rates, and how much more often than by chance
    two documents of one host both fail. However many documents a host has, it counts once. The prior pulls the rate of a host with few documents towards the mean. A host fails if its rate is surely above ``max_rate``.
    Rows without a source belong to no host.
    """
    hosts = failures.filter("source is not null").groupBy("source")
    hosts = hosts.agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("base_failed").cast("long")).alias("failed"))
    several = F.col("n") > 1
    both_fail = F.col("failed") * (F.col("failed") - 1) / (F.col("n") * (F.col("n") - 1))
    share = F.col("failed") / F.col("n")
    mean, own, pairs = hosts.agg(F.avg(share), F.avg(F.when(several, share)), F.avg(F.when(several, both_fail))).first()
    mean = min(max(mean or 0.0, 1e-6), 1 - 1e-6)
    likeness = (pairs - own**2) / (own * (1 - own)) if own and own < 1 else 0.0
    strength = min(max(1 / likeness - 1, 1.0), 1000.0) if likeness > 0 else 1000.0
    rate = (F.col("failed") + mean * strength) / (F.col("n") + strength)
    deviation = F.sqrt(rate * (1 - rate) / (F.col("n") + strength + 1))
    failed = rate - SURE_DEVIATIONS * deviation > max_rate
    return hosts.select("source", rate.alias("host_rate"), failed.alias("host_failed"))


def judged(docs: DataFrame) -> DataFrame:
    """One row per document row: doc_id, source, the measures, base_failed, host_rate and kept."""
    found = checkpointed(measured(docs, ["doc_id", "source"]).withColumn("base_failed", F.expr(BASE_FAILED)))
    found = found.join(stored(host_verdicts(found), "hosts"), "source", "left")
    return found.withColumn("kept", ~F.col("base_failed") & ~F.coalesce("host_failed", F.lit(False))).drop("host_failed")


def kept_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass the rules and whose host passes."""
    rows = docs.select(F.struct(*docs.columns).alias("row"), "source")
    found = measured(rows, ["row", "source"], "row.text").select("row", "source", F.expr(BASE_FAILED).alias("base_failed"))
    found = stored(found, "measured-documents")
    rejected = stored(host_verdicts(found).filter("host_failed").select("source"), "rejected-hosts")
    return found.filter("not base_failed").join(rejected, "source", "left_anti").select("row.*")
