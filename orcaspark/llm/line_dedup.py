"""Drop lines that many documents share, with an index that documents can be added to and taken from.

The index is an exact table of how many documents hold each line, and a cuckoo filter of the
repeated lines per shard. Lines of new texts are sent to the shards as hashes. A filter is small, so
each shard is held by several tasks, among which a line that fills a large part of a corpus is
divided. What a filter lets through is then checked against the exact table.

A line is compared without ASCII white space at its ends and without regard to the case of A-Z. It is
known by a 64-bit hash and its size in bytes. Lines of white space alone are never counted or dropped.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orcaspark.llm.cuckoo import CuckooFilter, FilterFull
from orcaspark.llm.words import WHITE_SPACE, Texts, range_hashes, slices
from orcaspark.session import stored

MIN_DOCUMENTS = 10
SHARDS = 256
SPLITS = 16  # tasks among which the lines of a shard are divided
COUNTS = "line long, size int, documents long"
FILTERS = "shard int, filter binary"


@dataclass
class LineIndex:
    """``counts(line, size, documents)`` and ``filters(shard, filter)`` of the lines found in ``min_documents`` or more."""

    counts: DataFrame
    filters: DataFrame
    min_documents: int


@dataclass
class Lines:
    """Lines of a batch: how many each text has, and text number, line number, hash and size of those with ink."""

    per_text: np.ndarray
    text: np.ndarray
    number: np.ndarray
    hashes: np.ndarray
    sizes: np.ndarray


def lines_of(texts: Texts) -> Lines:
    """Find and hash the lines of a batch of texts."""
    breaks = np.flatnonzero(texts.data == 10)
    starts = np.sort(np.append(texts.offsets[:-1], breaks + 1))
    ends = np.sort(np.append(breaks, texts.offsets[1:]))
    per_text = np.diff(np.searchsorted(breaks, texts.offsets)) + 1
    text = np.repeat(np.arange(len(per_text)), per_text)
    number = np.arange(len(starts)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
    ink = np.flatnonzero(~WHITE_SPACE[texts.data])
    first, last = np.searchsorted(ink, starts), np.searchsorted(ink, ends)
    written = first < last
    starts, ends = ink[first[written]], ink[last[written] - 1] + 1
    hashes = range_hashes(texts.data, starts, ends, fold=True)
    return Lines(per_text, text[written], number[written], hashes.view(np.int64), (ends - starts).astype(np.int32))


def _document(docs: DataFrame):
    """Tells documents apart. Two that should share a value would only be offered each other's repeated lines."""
    return F.xxhash64(*[F.col(f"`{c}`") for c in docs.columns if c in ("doc_id", "text")])


def document_lines(docs: DataFrame) -> DataFrame:
    """(document, line, size): the distinct lines of each row's ``text``."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            lines = lines_of(Texts.of(batch["text"]))
            order = np.lexsort((lines.sizes, lines.hashes, lines.text))
            text, hashes, sizes = lines.text[order], lines.hashes[order], lines.sizes[order]
            new = np.ones(len(order), bool)
            new[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1]) | (sizes[1:] != sizes[:-1])
            yield pa.record_batch(
                {"document": batch["document"].take(pa.array(text[new])), "line": pa.array(hashes[new]), "size": pa.array(sizes[new])}
            )

    return docs.select(_document(docs).alias("document"), "text").mapInArrow(find, "document long, line long, size int")


def _shard(line):
    return F.pmod(line, F.lit(SHARDS)).cast("int")


def new_index(spark: SparkSession, min_documents: int = MIN_DOCUMENTS) -> LineIndex:
    """An index of no documents."""
    return LineIndex(spark.createDataFrame([], COUNTS), spark.createDataFrame([], FILTERS), min_documents)


def with_documents(index: LineIndex, lines: DataFrame, removed: bool = False) -> LineIndex:
    """``index`` after the documents that ``document_lines`` gave ``lines`` of came in, or were taken out again.

    Every row counts as a document. Only filters of lines that became repeated, or ceased to be, change.
    """
    change = lines.groupBy("line", "size").agg(F.count(F.lit(1)).alias("documents"))
    change = change.select("line", "size", (-F.col("documents") if removed else F.col("documents")).alias("change"))
    old = index.counts.select("line", "size", F.col("documents").alias("change"), F.col("documents").alias("before"))
    both = old.unionByName(change.withColumn("before", F.lit(0).cast("long"))).groupBy("line", "size")
    both = stored(both.agg(F.sum("change").alias("documents"), F.sum("before").alias("before")), "line-counts")
    counts = both.filter("documents > 0").select("line", "size", "documents")
    enough = F.lit(index.min_documents)
    now, before = F.col("documents") >= enough, F.col("before") >= enough
    # A filter knows a line by its hash alone. Of lines that share one, each leaves its own mark.
    moved = both.filter(now != before).select(_shard(F.col("line")).alias("shard"), "line", now.alias("enters"))
    changed = stored(_changed_filters(index.filters, moved), "line-filters")
    full = changed.filter("filter is null").select("shard")
    repeated = counts.filter(now).select(_shard(F.col("line")).alias("shard"), "line").join(full, "shard", "left_semi")
    rebuilt = _changed_filters(index.filters.limit(0), repeated.withColumn("enters", F.lit(True)))
    kept = index.filters.join(changed.select("shard"), "shard", "left_anti")
    filters = kept.unionByName(changed.filter("filter is not null")).unionByName(rebuilt)
    return LineIndex(counts, stored(filters, "line-filters"), index.min_documents)


def _changed_filters(filters: DataFrame, moved: DataFrame) -> DataFrame:
    """Filters of the shards in ``moved(shard, line, enters)``; null where the old filter has no room left."""

    def change(old: pa.Table, lines: pa.Table) -> pa.Table:
        if not lines.num_rows:
            return pa.table({"shard": pa.array([], pa.int32()), "filter": pa.array([], pa.binary())})
        hashes, enters = lines["line"].to_numpy().view(np.uint64), lines["enters"].to_numpy()
        known = CuckooFilter.from_bytes(old["filter"][0].as_py()) if old.num_rows else CuckooFilter.sized(len(hashes))
        known.delete(hashes[~enters])
        try:
            known.insert(hashes[enters])
            data = known.to_bytes()
        except FilterFull:
            data = None
        return pa.table({"shard": lines["shard"][:1], "filter": pa.array([data], pa.binary())})

    return filters.groupBy("shard").cogroup(moved.groupBy("shard")).applyInArrow(change, FILTERS)


def repeated_lines(index: LineIndex, lines: DataFrame) -> DataFrame:
    """The rows of ``lines(document, line, size)`` whose line the index holds as repeated."""
    split = F.pmod(F.col("document"), F.lit(SPLITS)).cast("int")
    asked = lines.select(_shard(F.col("line")).alias("shard"), split.alias("split"), "document", "line", "size")
    copies = index.filters.withColumn("split", F.explode(F.sequence(F.lit(0), F.lit(SPLITS - 1))))
    both = asked.unionByName(copies, allowMissingColumns=True).repartition("shard", "split")

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, known = None, None
        for batch in batches:
            shards = batch["shard"].to_numpy()
            cuts = np.flatnonzero(np.diff(shards)) + 1
            for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(shards)]):
                part = batch.slice(a, b - a)
                if b > a and shards[a] != shard:
                    shard, known = shards[a], None
                held = part["filter"].drop_null()
                if len(held):
                    known = CuckooFilter.from_bytes(held[0].as_py())
                part = part.filter(pc.is_valid(part["line"]))
                if known is not None and part.num_rows:
                    found = known.contains(part["line"].to_numpy().view(np.uint64))
                    yield part.select(["document", "line", "size"]).filter(pa.array(found))

    ordered = both.sortWithinPartitions("shard", F.col("filter").isNull())
    passed = stored(ordered.mapInArrow(probe, "document long, line long, size int"), "maybe-repeated")
    repeated = index.counts.filter(F.col("documents") >= index.min_documents).select("line", "size")
    chance = stored(passed.select("line", "size").distinct().join(repeated, ["line", "size"], "left_anti"), "chance-lines")
    return passed.join(chance, ["line", "size"], "left_anti")


def without_lines(docs: DataFrame, repeated: DataFrame) -> DataFrame:
    """``docs`` with n_lines, n_dropped and ``kept_text``: each text without its lines in ``repeated(document, line, size)``.

    A null or empty text is one empty line. White space of kept lines stays as it is. The three new
    columns replace any of the same name.
    """
    names = [c for c in docs.columns if c.lower() not in ("n_lines", "n_dropped", "kept_text")]
    own = repeated.groupBy("document").agg(F.collect_set(F.struct("line", "size")).alias("_lines"))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("row"), "text", _document(docs).alias("document"))
    rows = rows.join(stored(own, "lines-to-drop"), "document", "left").drop("document")

    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            lines = lines_of(Texts.of(batch["text"]))
            first = np.searchsorted(lines.text, np.arange(batch.num_rows + 1))
            dropped, kept = np.zeros(batch.num_rows, np.int64), batch["text"].to_pylist()
            for i, own in enumerate(batch["_lines"].to_pylist()):
                kept[i] = kept[i] or ""
                if own:
                    gone, at = {(x["line"], x["size"]) for x in own}, slice(first[i], first[i + 1])
                    keys = zip(lines.hashes[at].tolist(), lines.sizes[at].tolist())
                    out = {n for n, key in zip(lines.number[at].tolist(), keys) if key in gone}
                    dropped[i] = len(out)
                    kept[i] = "\n".join(line for n, line in enumerate(kept[i].split("\n")) if n not in out)
            yield pa.record_batch(
                [batch["row"], pa.array(lines.per_text), pa.array(dropped), pa.array(kept, pa.string())],
                names=["row", "n_lines", "n_dropped", "kept_text"],
            )

    schema = rows.select("row").schema.add("n_lines", "long").add("n_dropped", "long").add("kept_text", "string")
    return rows.mapInArrow(drop, schema).select("row.*", "n_lines", "n_dropped", "kept_text")


def without_repeated_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``docs`` with n_lines, n_dropped and kept_text, free of every line that ``min_documents`` of its rows hold."""
    lines = stored(document_lines(docs), "document-lines")
    index = with_documents(new_index(docs.sparkSession, min_documents), lines)
    return without_lines(docs, repeated_lines(index, lines))
