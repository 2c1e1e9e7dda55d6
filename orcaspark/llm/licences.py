"""Find licence texts and notices in documents by the Dice coefficient over word bigrams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from orcaspark.llm.licence_texts import TEMPLATES
from orcaspark.llm.words import Texts, Words, slices, windows, words_of

MIN_DICE = 0.8

# Anything but letters, digits and characters beyond ASCII separates words.
SEPARATORS = np.ones(256, bool)
SEPARATORS[128:] = False
for _first, _last in ("09", "AZ", "az"):
    SEPARATORS[ord(_first) : ord(_last) + 1] = False


def passages(texts: Texts) -> np.ndarray:
    """Byte ranges (text, start, end) to compare: each line, each paragraph of several lines, and each whole text."""
    lines = np.flatnonzero(texts.data == 10)
    blank = lines[1:][np.diff(lines) == 1]
    found = []
    for breaks in (lines, blank, lines[:0]):
        cuts = np.union1d(breaks, texts.offsets)
        starts, ends = cuts[:-1], cuts[1:]
        found.append(np.stack([np.searchsorted(texts.offsets, starts, "right") - 1, starts, ends]))
    return np.unique(np.concatenate(found, axis=1), axis=1)


def window_scores(grams: np.ndarray, known: np.ndarray, length: int) -> np.ndarray:
    """The Dice coefficient of ``known`` with the set of every ``length`` consecutive bigrams."""
    place = np.arange(len(grams))
    order = np.argsort(grams, kind="stable")
    again = grams[order[1:]] == grams[order[:-1]]
    before = np.full(len(grams), -1)
    before[order[1:][again]] = order[:-1][again]
    enters = np.maximum(before, place - length) + 1  # the first window in which this occurrence is the first

    def distinct(chosen: np.ndarray) -> np.ndarray:
        count = lambda at: np.bincount(at[chosen], minlength=len(grams) + 1)
        return np.cumsum(count(enters) - count(place + 1))[: len(grams) - length + 1]

    return 2 * distinct(np.isin(grams, known)) / (distinct(place) + len(known))


def close_hits(hits: np.ndarray, need: int, length: int) -> Iterator[tuple[int, int]]:
    """Stretches (first, last) of window starts that hold every window of ``length`` with ``need`` of the sorted ``hits``."""
    if not 0 < need <= len(hits):
        return
    low, high = hits[need - 1 :] - length + 1, hits[: len(hits) - need + 1]
    low, high = low[low <= high], high[low <= high]
    cuts = np.flatnonzero(low[1:] > high[:-1] + length) + 1
    if len(low):
        yield from zip(low[np.append(0, cuts)].tolist(), high[np.append(cuts - 1, -1)].tolist())


def best_places(places: list[tuple[float, int, int, int]]) -> dict[int, tuple[float, int, int]]:
    """The best (-dice, start, end) of each licence number, of ``places`` (-dice, start, end, licence number from 1).

    Where places of several licences overlap, the best one names the licence.
    """
    taken = np.zeros(max(end for _, _, end, _ in places), np.uint16)
    best: dict[int, tuple[float, int, int]] = {}
    for dice, start, end, licence in sorted(places):
        own = taken[start:end]
        if ((own == 0) | (own == licence)).all():
            own[:] = licence
            best.setdefault(licence, (dice, start, end))
    return best


def scanned(docs: DataFrame, templates: tuple[tuple[str, str], ...] = TEMPLATES, min_dice: float = MIN_DICE) -> DataFrame:
    """(doc_id, licence, dice, start_byte, end_byte) for each licence that a document of ``docs`` holds.

    Lines, paragraphs, whole texts, and word windows of each template's own length are compared with the
    templates as sets of bigrams of lower-case words, so a licence is found across paragraphs and inside
    lines. Sizes alone rule out most pairs: a Dice coefficient of d needs set sizes within d / (2 - d) of
    each other, and a window needs that share of the template's bigrams. Where licences overlap, the best
    match counts; of several places of a licence, the best, then the earliest and shortest. Null and empty
    texts hold none; repeated rows and rows without an id are scanned like others.
    """
    names = sorted({name for name, _ in templates})

    def grams(column: pa.Array) -> tuple[Texts, Words, np.ndarray]:
        texts = Texts.of(column)
        words = words_of(texts, separators=SEPARATORS)
        return texts, words, windows(words.hashes, 2)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole = [grams(pa.array([text]))[2] for _, text in templates]
        known = [np.unique(w) for w in whole]
        vocabulary = np.unique(np.concatenate(known))
        member = [np.isin(vocabulary, k) for k in known]
        sizes = np.array([len(k) for k in known])
        number = [names.index(name) + 1 for name, _ in templates]
        for batch in slices(batches, "text"):
            texts, words, own = grams(batch["text"])
            starts = words.starts
            of_template = np.isin(own, vocabulary)
            shared = np.append(0, np.cumsum(of_template))
            doc, low, high = passages(texts)
            first, last = np.searchsorted(starts, low), np.maximum(np.searchsorted(starts, high) - 1, 0)
            last = np.maximum(last, first)
            most = shared[last] - shared[first]  # bigrams of any template, repeats included
            found: dict[int, list[tuple[float, int, int, int]]] = {}

            def add(d: int, dice: float, start: int, end: int, k: int) -> None:
                at = int(texts.offsets[d])
                found.setdefault(d, []).append((-dice, start - at, end - at, number[k]))

            # A repeated bigram counts once in the set, so a passage may only be smaller than its length says.
            likely = most[:, None] * (2 - min_dice) >= min_dice * sizes
            for i in np.flatnonzero(likely.any(axis=1)).tolist():
                mine = np.unique(own[first[i] : last[i]])
                fits = (len(mine) * (2 - min_dice) >= min_dice * sizes) & (sizes * (2 - min_dice) >= min_dice * len(mine))
                for k in np.flatnonzero(fits).tolist():
                    dice = 2 * len(np.intersect1d(mine, known[k], assume_unique=True)) / (len(mine) + sizes[k])
                    if dice >= min_dice:
                        add(int(doc[i]), dice, int(low[i]), int(high[i]), k)

            hits = np.flatnonzero(of_template)
            terms = np.searchsorted(vocabulary, own[hits])
            for k, length in enumerate(map(len, whole)):
                need = int(np.ceil(min_dice * sizes[k] / (2 - min_dice) - 1e-9))
                for a, b in close_hits(hits[member[k][terms]], need, length):
                    a, b = max(a, 0), min(b, len(own) - length)
                    if a > b:
                        continue
                    scores = window_scores(own[a : b + length], known[k], length)
                    at = np.arange(a, b + 1)
                    inside = np.searchsorted(words.first, at, "right") == np.searchsorted(words.first, at + length, "right")
                    scores[~inside] = 0
                    for i in np.argsort(-scores, kind="stable")[: np.count_nonzero(scores >= min_dice)].tolist():
                        if scores[i] > 0:  # windows that overlap a better one are passed over
                            d = int(np.searchsorted(words.first, a + i, "right")) - 1
                            add(d, float(scores[i]), int(starts[a + i]), int(words.ends[a + i + length]), k)
                            scores[max(0, i - length) : i + length + 1] = 0

            rows = [
                (batch["doc_id"][d].as_py(), names[n - 1], -dice, start, end)
                for d, places in sorted(found.items())
                for n, (dice, start, end) in sorted(best_places(places).items())
            ]
            if rows:
                columns = ["doc_id", "licence", "dice", "start_byte", "end_byte"]
                kinds = [batch["doc_id"].type, pa.string(), pa.float64(), pa.int64(), pa.int64()]
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names=columns)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {kind}, licence string, dice double, start_byte long, end_byte long"
    )
