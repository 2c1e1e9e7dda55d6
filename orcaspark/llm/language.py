"""Language identification: sparse multinomial logistic regression on character n-grams."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orcaspark.llm.words import column_of, slices

UNKNOWN = "und"
BITS = 16
ORDERS = (1, 2, 3)
SAMPLE_PER_LANGUAGE = 800  # expected number of labelled documents that each language trains on
MIN_SCORE = 0.5
SCALE = 30.0
PIECE = 1 << 20  # characters of a long text that are scored together


def ngrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hash slots of all n-grams of lower-cased code points, text by text, and where each text begins."""
    lowered = [f"\n{t.lower()}\n\n" for t in texts]
    points = np.frombuffer("".join(lowered).encode("utf-32-le", "replace"), np.uint32)
    starts = np.cumsum([0, *map(len, lowered)])[:-1]
    slots = np.zeros((len(points), len(ORDERS)), np.uint32)
    code = np.zeros(len(points), np.uint32)
    for k in ORDERS:
        code = code * np.uint32(0x01000193) + np.append(points[k - 1 :], np.zeros(k - 1, np.uint32)) * np.uint32(0x9E3779B1)
        slots[:, k - 1] = (code ^ (code >> np.uint32(15))) * np.uint32(0x85EBCA6B) >> np.uint32(32 - BITS)
    return slots, starts


@dataclass
class LanguageModel:
    """Learned languages, a weight per slot and language (TF-IDF folded in), biases and a temperature."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float

    def _sums(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Per text, the weights of its n-grams added up, and how many they are."""
        slots, starts = ngrams(texts)
        total = np.zeros((len(texts), len(self.languages)))
        for k in range(len(ORDERS)):
            total += np.add.reduceat(self.weights[slots[:, k]], starts, axis=0, dtype=np.float64)
        return total, np.diff(np.append(starts, len(slots)))[:, None] * len(ORDERS)

    def probabilities(self, texts: list[str]) -> np.ndarray:
        """The chance of each language for each text; long texts are scored piece by piece."""
        total, lengths = self._sums([t[:PIECE] for t in texts])
        for i, text in enumerate(texts):
            for at in range(PIECE, len(text), PIECE):
                more, length = self._sums([text[at : at + PIECE]])
                total[i] += more[0]
                lengths[i] += length[0]
        return softmax((total / lengths + self.bias) / self.temperature)


def softmax(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return scores / scores.sum(axis=-1, keepdims=True)


def labelled_sample(docs: DataFrame, per_language: int) -> list:
    """Slots and relative frequencies of a sample of ``docs(doc_id, text, lang)``, about even by language.

    A document is chosen by a hash of its id, so reruns agree. Its n-grams are counted where it lies.
    """
    docs = docs.filter("lang is not null and text is not null")
    counts = {r["lang"]: r["count"] for r in docs.groupBy("lang").count().collect()}
    if not counts:
        return []
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, per_language / n))])
    draw = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(1 << 30)) / float(1 << 30)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1 << 21):
            slots, starts = ngrams(batch["text"].to_pylist())
            found = [np.unique(x, return_counts=True) for x in np.split(slots, starts[1:])]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "lang": batch["lang"],
                    "slots": pa.array([s.astype(np.uint16).tobytes() for s, _ in found], pa.binary()),
                    "share": pa.array([(n / n.sum()).astype(np.float32).tobytes() for _, n in found], pa.binary()),
                }
            )

    chosen = docs.filter(draw < share[F.col("lang")]).select("doc_id", "lang", "text")
    rows = chosen.mapInArrow(count, "doc_id long, lang string, slots binary, share binary").collect()
    return sorted(rows, key=lambda r: zlib.crc32(str(r["doc_id"]).encode()))


def train(
    docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE, epochs: int = 3, alpha: float = 0.5, l1: float = 0.02, l2: float = 0.01
) -> LanguageModel | None:
    """Learn from labelled ``docs``: follow-the-regularised-leader with an elastic net, then a temperature.

    A fifth of the sample sets the temperature only. None if no row has both text and label.
    """
    rows = labelled_sample(docs, per_language)
    if not rows:
        return None
    languages = sorted({r["lang"] for r in rows})
    slots = [np.frombuffer(r["slots"], np.uint16).astype(np.int64) for r in rows]
    idf = np.log((1 + len(rows)) / (1 + np.bincount(np.concatenate(slots), minlength=1 << BITS))) + 1
    values = [np.frombuffer(r["share"], np.float32) * idf[s] * SCALE for r, s in zip(rows, slots)]
    labels = np.array([languages.index(r["lang"]) for r in rows])
    size = ((1 << BITS) + 1, len(languages))  # the last row is the bias
    z, n = np.zeros(size), np.zeros(size)

    def weights(at: np.ndarray) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0)
        return -shrunk / ((1 + np.sqrt(n[at])) / alpha + l2)

    held = np.arange(len(rows)) % 5 == 4
    for _ in range(epochs):
        for i in np.flatnonzero(~held):
            at, x = np.append(slots[i], 1 << BITS), np.append(values[i], 1.0)
            w = weights(at)
            error = softmax(x @ w)
            error[labels[i]] -= 1
            step = x[:, None] * error
            grown = n[at] + step**2
            z[at] += step - (np.sqrt(grown) - np.sqrt(n[at])) / alpha * w
            n[at] = grown
    learned = weights(np.arange(size[0]))
    check = np.flatnonzero(held) if held.any() else np.arange(len(rows))
    scores = np.array([values[i] @ learned[slots[i]] + learned[-1] for i in check])
    loss = lambda t: -np.log(softmax(scores / t)[np.arange(len(check)), labels[check]] + 1e-12).mean()
    temperature = min(np.geomspace(0.05, 20, 60), key=loss)
    return LanguageModel(languages, (learned[:-1] * idf[:, None] * SCALE).astype(np.float32), learned[-1], float(temperature))


def _judged(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """(row, lang_pred, score), ``row`` holding the columns of ``docs``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "row.text", 1 << 21):
            texts = column_of(batch, "row.text").to_pylist()
            found, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
            known = [i for i, t in enumerate(texts) if t and any(map(str.isalpha, t))] if shared.value else []
            if known:
                chances = shared.value.probabilities([texts[i] for i in known])
                scores[known] = chances.max(axis=1)
                for i, best in zip(known, chances.argmax(axis=1)):
                    found[i] = shared.value.languages[best]
            yield pa.record_batch([batch["row"], pa.array(found), pa.array(scores)], names=["row", "lang_pred", "score"])

    rows = docs.select(F.struct(*docs.columns).alias("row"))
    return rows.mapInArrow(predict, rows.select("row").schema.add("lang_pred", "string").add("score", "double"))


def with_language(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``docs`` with lang_pred and score (the calibrated probability, 0 to 1), judged by the whole text alone.

    Null texts and texts without a letter are ``und`` with score 0, as is everything without a model.
    """
    return _judged(docs, model).select("row.*", "lang_pred", "score")


def recognised_documents(docs: DataFrame, model: LanguageModel | None, min_score: float = MIN_SCORE) -> DataFrame:
    """The rows of ``docs`` whose text is in one of the learned languages, as far as the model can tell.

    Without a model there is nothing to tell by, and every row stays.
    """
    if model is None:
        return docs
    return _judged(docs, model).filter((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= min_score)).select("row.*")
