"""Format conversations for training with a chat template, and read the formatted text back."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orcaspark.llm.chat_template import compile_template, unescape

TEMPLATE = (
    "{% for turn in messages %}<|im_start|>{{ turn.role | escape }}<|im_sep|>"
    "{% if turn.role == 'assistant' %}{% generation %}{{ turn.text | escape }}{% endgeneration %}"
    "{% else %}{{ turn.text | escape }}{% endif %}<|im_end|>\n{% endfor %}"
)
TURN = re.compile(r"<\|im_start\|>(.*?)<\|im_sep\|>(.*?)<\|im_end\|>\n", re.S)


def formatted(conversations: DataFrame, template: str = TEMPLATE) -> DataFrame:
    """One row (conv_id, formatted, spans) per conversation of ``conversations(conv_id, turn, role, text)``.

    Turns are in order of ``turn`` (null first), ties by role and text; repeated rows stay. Null roles and
    texts are empty; rows without a conv_id form one conversation. ``spans`` are the ranges of characters
    that the template marks as generated. A conversation is one text, so its turns meet in one task.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("messages"))

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        write = compile_template(template)
        for batch in batches:
            texts, spans = zip(*(write({"messages": m}) for m in batch["messages"].to_pylist())) if batch.num_rows else ((), ())
            spans = [[{"start": a, "end": b} for a, b in own] for own in spans]
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.record_batch([batch["conv_id"], pa.array(texts, pa.string()), pa.array(spans, kind)], names=["conv_id", "formatted", "spans"])

    schema = f"conv_id {conversations.schema['conv_id'].dataType.simpleString()}, formatted string, spans array<struct<start:long,end:long>>"
    return whole.mapInArrow(render, schema)


def summary(texts: DataFrame) -> DataFrame:
    """Read ``formatted`` rows back: turns and their digest, and size and digest of the text under the loss mask."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch["formatted"].to_pylist(), batch["spans"].to_pylist()):
                turns = [tuple(map(unescape, found)) for found in TURN.findall(text)]
                loss = "".join(unescape(text[s["start"] : s["end"]]) for s in spans)
                digest = hashlib.sha256("".join(f"{role}\n{said}\n" for role, said in turns).encode())
                rows.append((len(turns), digest.hexdigest(), len(loss), hashlib.sha256(loss.encode()).hexdigest(), len(text)))
            names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            columns = [pa.array(c) for c in zip(*rows)]
            if rows:
                yield pa.record_batch([batch["conv_id"], *columns], names=names)

    kind = texts.schema["conv_id"].dataType.simpleString()
    return texts.mapInArrow(
        read, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
