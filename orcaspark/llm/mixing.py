"""Mix sources to target weights by systematic sampling, with Spark's own functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orcaspark.session import stored

WORD = r"[^\x20\x09-\x0D]+"
PART_ROWS = 10_000  # documents of a source that are numbered together, on average


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, repeats: float) -> DataFrame:
    """(source, n_docs, source_size, target) for each source of ``sizes(source, size)``.

    Sources in order of code points, null last, take ``weights`` in turn. Targets add up to ``share``
    of all sizes; none is above ``repeats`` times its source's size, and what a source cannot take
    is shared among the others by weight. One row per source is ordered in one task.
    """
    sources = sizes.groupBy("source").agg(F.count(F.lit(1)).alias("n_docs"), F.sum("size").alias("source_size"))
    turn = F.pmod(F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1, F.lit(len(weights)))
    sources = sources.withColumn("weight", F.get(F.array(*map(F.lit, weights)), turn).cast("double"))
    limit = F.col("source_size") * F.lit(float(repeats))
    order = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    total = F.sum("source_size").over(Window.partitionBy()) * F.lit(float(share))
    full = F.coalesce(F.sum(limit).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    # With the sources that fill up first set aside, the rest share evenly; the true level is the highest such share.
    sources = sources.withColumn("level", (total - full) / open_weight)
    level = F.max("level").over(Window.partitionBy())
    return sources.select("source", "n_docs", "source_size", F.least(limit, level * F.col("weight")).alias("target"))


def with_copies(
    docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, repeats: float = 2.0, seed: int = 0
) -> DataFrame:
    """``docs(doc_id, source, size, ...)`` with source_size, target and copies: how often the mix takes each row.

    Every document of a source expects the same number of copies. Running sums of these, from one
    offset per source drawn from ``seed``, cross an integer once per copy. Documents of a source lie
    in parts of bounded size, each ordered by document size, so that the words taken stay close to the
    target and no source is handled by one task. Reruns give the same copies. Documents of size 0 or of
    a source whose sizes are 0 are not taken. Rows without an id and repeated rows count like others.
    """
    targets = stored(source_targets(docs.select("source", "size"), weights, share, repeats), "source-targets")
    name = F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("_name")
    targets = targets.select(name, "n_docs", "source_size", "target", F.ceil(F.col("n_docs") / PART_ROWS).alias("_parts"))
    part = F.pmod(F.xxhash64("doc_id", "size"), F.col("_parts")).alias("_part")

    counts = docs.select(name, "doc_id", "size").join(targets.select("_name", "_parts"), "_name").groupBy("_name", part)
    before = Window.partitionBy("_name").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.agg(F.count(F.lit(1)).alias("_n")).select(
        "_name", "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start")
    )

    # Dealt out by part as well, so that no source stays in one task.
    placed = docs.select("*", name).join(targets, "_name").select("*", part).repartition("_name", "_part")
    in_part = Window.partitionBy("_name", "_part").orderBy("size", F.xxhash64("doc_id"), "doc_id")
    place = F.col("_start") + F.row_number().over(in_part)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64("_name", F.lit(seed)), F.lit(1 << 20)) / F.lit(float(1 << 20))
    crossed = F.floor(place * rate + offset) - F.floor((place - 1) * rate + offset)
    copies = F.when(F.col("size") > 0, F.least(crossed, F.ceil(rate))).otherwise(0).cast("long")
    mixed = placed.join(starts, ["_name", "_part"]).withColumn("copies", copies)
    return mixed.select(*[F.col(c) for c in docs.columns], "source_size", "target", "copies")


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: the columns of ``docs``, each row as often as it is taken."""
    row = F.struct(*docs.columns).alias("row")
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), row)
    taken = with_copies(sized, **options).filter("copies > 0").select("row", F.explode(F.sequence(F.lit(1), "copies")))
    return taken.select("row.*")
