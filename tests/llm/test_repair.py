"""Repairing conversations, against a search over all edits, on chat turns made up for these tests."""

from __future__ import annotations

import heapq
import random
import re

from orcaspark.llm import chat_repair


def cheapest(word: str) -> tuple[int, str]:
    """Search edits of a conversation (letters in order) by cost, then name."""
    queue = [(0, "", 0, "")]
    while queue:
        cost, edits, at, roles = heapq.heappop(queue)
        if at == len(word) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, edits
        options = [(5, "I", 0, r) for r in "ua"]
        if at < len(word):
            letter, extra = word[at], 5 if word[at].isupper() else 0
            options.append((2, "D", 1, ""))
            if letter != "-":
                options += [(1 + extra, "R", 1, r) for r in "ua"] + [(extra, "K", 1, letter.lower())]
        for price, edit, step, role in options:
            if re.fullmatch("s?(ua)*u?", roles + role):
                heapq.heappush(queue, (cost + price, edits + edit, at + step, roles + role))
    raise AssertionError(word)


def test_edits_equal_a_search_of_all(spark):
    rng = random.Random(4)
    words = {"".join(rng.choice("suaoSUAO-uaua") for _ in range(rng.randrange(7))) for _ in range(400)}
    frame = spark.createDataFrame([(w[::-1],) for w in words], "word string")
    got = {r.word[::-1]: (r.cost, r.audit) for r in chat_repair.solved(frame).collect()}
    assert got == {w: cheapest(w) for w in words}


def test_faults_edits_and_texts(spark):
    rows = [
        (1, 0, "system", "Be kind."),
        (1, 1, "user", "Hi!"),
        (1, 2, "assistant", "Hello. \n"),
        (1, 2, "assistant", "Hello. \n"),
        (2, 0, "user", "Why?"),
        (2, 3, "user", "Because."),
        (2, None, "tool", "Null turns come first."),
        (3, 5, "assistant", None),
        (3, None, None, " \t"),
        (4, 0, "user", "Cut off"),
        (4, 1, "assistant", "Yes."),
    ]
    frame = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn int, role string, text string, cost string")
    names = ("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")
    found = sorted(chat_repair.repaired(frame).collect())
    assert [tuple(r[n] for n in names) for r in found] == [
        (1, 0, 0, 1, 0, 1, 2, "KKKD"),
        (2, 2, 0, 0, 0, 2, 3, "DKR"),
        (3, 0, 2, 0, 0, 1, 4, "DD"),
        (4, 0, 0, 0, 1, 0, 4, "DD"),
    ]
    assert [[tuple(m) for m in r.repaired] for r in found] == [
        [("system", "Be kind."), ("user", "Hi!"), ("assistant", "Hello. \n")],
        [("user", "Why?"), ("assistant", "Because.")],
        [],
        [],
    ]


def test_one_very_long_conversation_and_none(spark):
    rows = [(7, i, ("user", "assistant")[i % 2], f"Message {i}.") for i in range(20_001)]
    frame = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    found = chat_repair.repaired(frame).first()
    assert (found.cost, len(found.repaired), found.audit.count("D")) == (2, 20_000, 1)
    assert chat_repair.repaired(frame.limit(0)).count() == 0
