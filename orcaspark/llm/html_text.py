"""Main text of web pages: a linear-chain conditional random field over the blocks of a page."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Container, Iterator
from dataclasses import dataclass, field
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from orcaspark.llm.html_examples import labelled_pages
from orcaspark.llm.words import slices

# Comments, drawings that end in their own tag, elements whose content is no text, tags, and declarations.
# Outside quotes a tag ends before the next "<", so an unclosed one is text and costs no scan of the page.
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<svg(?=[\s/])(?:[^<>"'/]|/(?!>)|"[^"]*"|'[^']*')*+/>"""
    r"""|<(script|style|title|noscript|template|svg|iframe|textarea|select)(?=[\s/>]).*?(?:</\1\s*>|\Z)"""
    r"""|<(/?)([a-zA-Z][^\s/<>]*+)((?:[^<>"']|"[^"]*"|'[^']*')*+|[^<>]*)>|<[!?][^>]*(?:>|\Z)""",
    re.S | re.I,
)
NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
# Elements that do not end a block of text, and elements that have no end tag.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr br img".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
LABEL = "named:labelled"
ARTICLES = frozenset(("in:article", "in:main"))


@dataclass
class Block:
    """A run of text that no block element interrupts, with the names that describe it."""

    text: str
    features: tuple[str, ...]


def _element(tag: str, attributes: str) -> frozenset[str]:
    names = {f"in:{tag}"}
    for found in NAMES.finditer(attributes):
        names.update(f"named:{word}" for word in re.findall("[a-z]+", (found[1] or found[2] or found[3] or "").lower()))
    return frozenset(names)


def _shape(text: str, linked: int, tag: str) -> tuple[str, ...]:
    words = text.count(" ") + 1
    return (
        "always", f"block:{tag}", f"words:{min(words, 127).bit_length()}", f"end:{text[-1] if not text[-1].isalnum() else 'letter'}",
        f"links:{4 * min(linked, len(text)) // len(text)}", "sign" if "©" in text else "no sign",
    )


def blocks(html: str, known: Container[str] | None = None) -> list[Block]:
    """The blocks of a page in order; white space is single and character references are decoded.

    Of the names of enclosing elements, only ``known`` ones are kept, if given. The time grows with the
    length of the page, however its elements are nested.
    """
    found: list[Block] = []
    # Open elements: tag, names, and where the innermost one that is not inline stands.
    stack: list[tuple[str, frozenset[str], int]] = [("", frozenset(), 0)]
    opened: Counter[str] = Counter()
    said: list[str] = []
    linked = at = anchors = 0

    def close(depth: int) -> None:
        opened.subtract(tag for tag, _, _ in stack[depth:])
        del stack[depth:]

    def end_block() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(said)).split())
        if text:
            tag = stack[stack[-1][2]][0]
            found.append(Block(text, (*_shape(text, linked, tag), *sorted(stack[-1][1]))))
        said.clear()
        linked = 0

    for mark in MARKUP.finditer(html):
        text = html[at : mark.start()]
        said.append(text)
        linked += len(text) if anchors else 0
        at = mark.end()
        tag = (mark[3] or "").lower()
        if not tag:
            continue
        if tag == "br":
            said.append(" ")
        if tag not in INLINE:
            end_block()
            anchors = 0
        elif tag == "a":
            anchors = 0 if mark[2] else 1
        if mark[2]:
            if opened[tag] > 0:
                close(next(i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag))
        elif tag not in VOID and not (mark[4] or "").endswith("/"):
            if tag not in INLINE:  # an open paragraph or entry ends where the next block begins
                innermost = stack[-1][2]
                if stack[innermost][0] == "p" or (stack[innermost][0] == tag and tag in ("li", "td", "tr", "dd", "dt")):
                    close(innermost)
            names = _element(tag, mark[4] or "")
            if known is not None:
                names = frozenset(n for n in names if n in known)
            _, outer, innermost = stack[-1]
            stack.append((tag, outer if names <= outer else outer | names, innermost if tag in INLINE else len(stack)))
            opened[tag] += 1
    said.append(html[at:])
    end_block()
    inside = [not ARTICLES.isdisjoint(block.features) for block in found]
    if any(inside):
        found = [b if within else Block(b.text, (*b.features, "beside the article")) for b, within in zip(found, inside)]
    return found


@dataclass
class BlockModel:
    """Scores of features and of neighbouring labels (0: around the article, 1: article)."""

    weights: dict[str, tuple[float, float]]
    steps: np.ndarray
    seen: dict[tuple[str, ...], tuple[float, float]] = field(default_factory=dict)

    def labels(self, page: list[Block]) -> list[int]:
        """The most likely labels of a page's blocks (Viterbi)."""
        (s00, s01), (s10, s11) = self.steps.tolist()
        best0 = best1 = 0.0
        back: list[tuple[int, int]] = []
        for block in page:
            score = self.seen.get(block.features)
            if score is None:
                known = [self.weights[f] for f in block.features if f in self.weights]
                score = (sum(w[0] for w in known), sum(w[1] for w in known))
                if len(self.seen) < 100_000:
                    self.seen[block.features] = score
            from0, from1 = int(best1 + s10 > best0 + s00), int(best1 + s11 > best0 + s01)
            best0, best1 = max(best0 + s00, best1 + s10) + score[0], max(best0 + s01, best1 + s11) + score[1]
            back.append((from0, from1))
        label, labels = int(best1 > best0), []
        for previous in reversed(back):
            labels.append(label)
            label = previous[label]
        return labels[::-1]

    def text(self, html: str) -> str:
        page = blocks(html, self.weights)
        return "\n".join(b.text for b, label in zip(page, self.labels(page)) if label)


def train(pages: list[str], epochs: int = 6, rate: float = 0.3, decay: float = 1e-4) -> BlockModel:
    """Fit the field to pages whose article blocks lie in elements of class ``labelled``.

    Each step follows the gradient of a page's log-likelihood, from a forward and a backward pass, with a
    step size per feature that shrinks as its gradients add up.
    """
    names: dict[str, int] = {}
    examples = []
    for html in pages:
        page = blocks(html)
        own = [[names.setdefault(f, len(names)) for f in b.features if f != LABEL] for b in page]
        examples.append((own, np.array([int(LABEL in b.features) for b in page])))
    weights, past = np.zeros((len(names), 2)), np.full((len(names), 2), 1e-6)
    steps, steps_past = np.zeros((2, 2)), np.full((2, 2), 1e-6)
    order = np.random.default_rng(0)
    for _ in range(epochs):
        for i in order.permutation(len(examples)):
            own, labels = examples[i]
            n = len(own)
            if not n:
                continue
            scores = np.array([weights[f].sum(axis=0) for f in own])
            forward, backward = np.zeros((n, 2)), np.zeros((n, 2))
            forward[0] = scores[0]
            for t in range(1, n):
                forward[t] = scores[t] + np.logaddexp(forward[t - 1, 0] + steps[0], forward[t - 1, 1] + steps[1])
            for t in range(n - 2, -1, -1):
                ahead = scores[t + 1] + backward[t + 1]
                backward[t] = np.logaddexp(steps[:, 0] + ahead[0], steps[:, 1] + ahead[1])
            total = np.logaddexp(*forward[-1])
            error = np.eye(2)[labels] - np.exp(forward + backward - total)
            pairs = np.exp(forward[:-1, :, None] + steps + (scores + backward)[1:, None, :] - total).sum(axis=0)
            step = np.bincount(labels[:-1] * 2 + labels[1:], minlength=4).reshape(2, 2) - pairs
            steps_past += step**2
            steps += rate * step / np.sqrt(steps_past)
            gradient = np.zeros_like(weights)
            np.add.at(gradient, np.concatenate(own), np.repeat(error, [len(f) for f in own], axis=0))
            used = np.unique(np.concatenate(own))
            gradient = gradient[used] - decay * weights[used]
            past[used] += gradient**2
            weights[used] += rate * gradient / np.sqrt(past[used])
    return BlockModel({name: tuple(weights[i].tolist()) for name, i in names.items()}, steps)


def main_text(pages: DataFrame, model: BlockModel | None = None) -> DataFrame:
    """(page_id, url, text, n_chars) for each row of ``pages(page_id, url, html)``.

    The text has the article's blocks in page order, one per line; it is empty for null and empty pages
    and for pages without an article. Without a model, one is trained on made-up labelled pages.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model or train(labelled_pages()))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            texts = [shared.value.text(html or "") for html in batch["html"].to_pylist()]
            columns = [batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())]
            yield pa.record_batch(columns, names=["page_id", "url", "text", "n_chars"])

    rows = pages.select("page_id", "url", "html")
    kind = rows.schema["page_id"].dataType.simpleString()
    return rows.mapInArrow(extract, f"page_id {kind}, url string, text string, n_chars long")
