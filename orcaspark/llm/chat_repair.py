"""Repair the structure of conversations with the cheapest edits.

A sound conversation is an optional system message, then pairs of a user and an assistant message;
or nothing. Messages may be kept (0), given another role (1) or deleted (2), and empty ones may be
inserted (5). Blank and duplicate messages must go; a truncated one costs 5 unless it is deleted.

What the rest of a conversation costs depends only on the roles and faults to come and on what the
grammar allows next. So each conversation is written as one letter per message, and the distinct
words are sorted from their last letter backwards. Words with the same ending are then neighbours,
and a scan keeps one path of nodes, one per ending, each solved once for every grammar state.
"""

from __future__ import annotations

import os.path
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, LongType, StringType, StructField, StructType

from orcaspark.session import stored

WHITE_SPACE = " \t\n\v\f\r"
SENTENCE_ENDS = (".", "!", "?")
LAWFUL_PAIRS = {"su", "ua", "au"}

# Grammar states: the initial of the last role, "" before the first. What may follow, and where it may end.
STATES = ("", "s", "u", "a")
FOLLOWERS = {"": "su", "s": "u", "u": "a", "a": "u"}
NEXT_SPEAKER = {"": "u", "s": "u", "u": "a", "a": "u"}
FINAL = {"", "a"}
ROLES = {"u": "user", "a": "assistant"}

KEEP, REROLE, DELETE, INSERT = "KRDI"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 1, 2, 5, 5
MUST_GO = "-"  # the letter of a blank or duplicate message; others have their role's initial, truncated ones in upper case
OTHER_ROLE = "o"

Node = dict[str, tuple[int, str]]  # per grammar state: cost to the end, and the first edit


def _with_inserts(node: Node) -> Node:
    for _ in STATES:
        for state in STATES:
            cost = node[NEXT_SPEAKER[state]][0] + INSERT_COST
            node[state] = min(node[state], (cost, INSERT))
    return node


END = _with_inserts({state: (0, "") if state in FINAL else (1 << 60, "") for state in STATES})


def node_before(letter: str, rest: Node) -> Node:
    """The node of an ending that begins with ``letter`` and goes on with ``rest``; ties take the first edit by name."""
    node = {}
    for state in STATES:
        options = [(rest[state][0] + DELETE_COST, DELETE)]
        if letter != MUST_GO:
            role, extra = letter.lower(), TRUNCATED_COST if letter.isupper() else 0
            options.append((rest[NEXT_SPEAKER[state]][0] + extra + REROLE_COST, REROLE))
            if role in FOLLOWERS[state]:
                options.append((rest[role][0] + extra, KEEP))
        node[state] = min(options)
    return _with_inserts(node)


def audit_of(word: str, path: list[Node]) -> tuple[int, str]:
    """Cost and edits of the whole conversation whose letters from last to first are ``word``."""
    state, at, edits = "", len(word), []
    while path[at][state][1]:
        edit = path[at][state][1]
        edits.append(edit)
        if edit in (REROLE, INSERT):
            state = NEXT_SPEAKER[state]
        elif edit == KEEP:
            state = word[at - 1].lower()
        at -= edit != INSERT
    return path[len(word)][""][0], "".join(edits)


def solved(words: DataFrame) -> DataFrame:
    """(word, cost, audit) for each distinct row of ``words(word)``, letters from the last message to the first."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, before = [END], ""
        for batch in batches:
            found = []
            for word in batch["word"].to_pylist():
                shared = len(os.path.commonprefix([before, word]))
                del path[shared + 1 :]
                for letter in word[shared:]:
                    path.append(node_before(letter, path[-1]))
                found.append(audit_of(word, path))
                before = word
            costs, audits = zip(*found) if found else ((), ())
            yield pa.record_batch([batch["word"], pa.array(costs, pa.int64()), pa.array(audits, pa.string())], names=["word", "cost", "audit"])

    ordered = words.select("word").distinct().repartitionByRange("word").sortWithinPartitions("word")
    return ordered.mapInArrow(scan, "word string, cost long, audit string")


def described(conversations: DataFrame) -> DataFrame:
    """One row per conversation: its messages in order, how many have which fault first, and its word.

    Messages are in order of ``turn`` (null first), ties by role and text. Null roles and texts are one
    space. gaps counts the turns missing between the first and the last; illegal, neighbouring roles that
    may not follow each other. A conversation's messages meet in one task.
    """
    message = F.struct("turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    turns = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    whole = conversations.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(message)).alias("messages"), F.coalesce(turns, F.lit(0)).cast("long").alias("gaps")
    )

    names = ["blank", "duplicate", "truncated", "illegal"]

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, counts = [], {n: [] for n in names}
            for messages in batch["messages"].to_pylist():
                seen, letters, found = set(), [], dict.fromkeys(names, 0)
                for m in messages:
                    role, text = m["role"], m["text"].rstrip(WHITE_SPACE)
                    fault = "blank" if not text else "duplicate" if (role, m["text"]) in seen else None
                    seen.add((role, m["text"]))
                    letter = MUST_GO if fault else role[:1] if role[:1] in ("s", "u", "a") else OTHER_ROLE
                    if not fault and not text.endswith(SENTENCE_ENDS):
                        fault, letter = "truncated", letter.upper()
                    if fault:
                        found[fault] += 1
                    letters.append(letter)
                pairs = zip(messages, messages[1:])
                found["illegal"] = sum(a["role"][:1] + b["role"][:1] not in LAWFUL_PAIRS for a, b in pairs)
                words.append("".join(reversed(letters)))
                for n in names:
                    counts[n].append(found[n])
            columns = [batch[n] for n in batch.schema.names] + [pa.array(counts[n], pa.int64()) for n in names]
            yield pa.record_batch([*columns, pa.array(words, pa.string())], names=[*batch.schema.names, *names, "word"])

    new = [StructField(n, LongType()) for n in names]
    return whole.mapInArrow(describe, StructType([*whole.schema.fields, *new, StructField("word", StringType())]))


def edited(messages: list[dict], audit: str) -> list[dict]:
    """The messages (role, text) that the edits of ``audit`` leave."""
    out, last, rest = [], "", iter(messages)
    for edit in audit:
        message = {"text": ""} if edit == INSERT else next(rest)
        if edit == DELETE:
            continue
        role = message["role"] if edit == KEEP else ROLES[NEXT_SPEAKER[last]]
        last = role[:1]
        out.append({"role": role, "text": message["text"]})
    return out


def repaired(conversations: DataFrame) -> DataFrame:
    """Every conversation of ``conversations(conv_id, turn, role, text)`` with its faults, the cheapest edits and their result.

    conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit (K keep, R new role, D delete, I
    insert; of equally cheap ones the first by name) and repaired, an array of (role, text). Rows
    without a conv_id form one conversation; an empty table has none.
    """
    found = stored(described(conversations), "conversations")
    found = found.join(stored(solved(found), "repairs"), "word").drop("word")

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        for batch in batches:
            both = zip(batch["messages"].to_pylist(), batch["audit"].to_pylist())
            names = [n for n in batch.schema.names if n != "messages"]
            yield pa.record_batch([batch[n] for n in names] + [pa.array([edited(m, a) for m, a in both], kind)], names=[*names, "repaired"])

    schema = found.drop("messages").schema.add("repaired", DataType.fromDDL("array<struct<role:string,text:string>>"))
    return found.mapInArrow(apply, schema)
