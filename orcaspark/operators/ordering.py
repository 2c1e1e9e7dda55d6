"""Ordinal positions (1..n, no ties) without moving a large group into one task.

Rows are range-sorted across all partitions; each keeps its partition and its place in it, and a
small table of rows per group and partition turns those into positions within the group. The sorted
rows are checkpointed, so both readings of them see identical partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orcaspark.session import checkpointed


def row_number_by(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column],
    name: str,
) -> DataFrame:
    """Add ``name`` = 1..n (long) within each group of ``group_cols`` following ``order_cols``.

    Ties left by ``order_cols`` are numbered in an arbitrary but consistent way.
    """
    sort_cols = [F.col(c).asc_nulls_last() for c in group_cols] + list(order_cols)
    ordered = (
        df.orderBy(*sort_cols)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_seq", F.monotonically_increasing_id())
        .transform(checkpointed)
    )
    keys = [f"_g{i}" for i in range(len(group_cols))]
    counts = ordered.groupBy(*[F.col(c).alias(k) for c, k in zip(group_cols, keys)], F.col("_part").alias("_p")).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_seq").alias("_first")
    )
    before = Window.partitionBy(*keys).orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    cond = [F.col("_part") == F.col("_p")] + [F.col(c).eqNullSafe(F.col(k)) for c, k in zip(group_cols, keys)]
    joined = ordered.join(offsets, cond, "inner")
    position = (F.col("_before") + (F.col("_seq") - F.col("_first")) + 1).cast("long")
    return joined.select(*[F.col(c) for c in df.columns], position.alias(name))


def small_row_number(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column], name: str) -> DataFrame:
    """Window row_number, for inputs bounded by a category domain (stages, levels, functions)."""
    w = Window.partitionBy(*group_cols).orderBy(*order_cols) if group_cols else Window.orderBy(*order_cols)
    return df.withColumn(name, F.row_number().over(w).cast("int"))


def exact_median_by(
    df: DataFrame, group_cols: Sequence[str], value_col: str, name: str, tie_cols: Sequence[str] = ()
) -> DataFrame:
    """Exact median of ``value_col`` per group (mean of the two middle values when even).

    Values are range-sorted into positions, then only the one or two middle positions of each
    group are kept, so no group is ever buffered in one task. Groups without a non-null value
    are absent; ``tie_cols`` spread equal values over partitions.
    """
    G = list(group_cols)
    values = df.select(*G, value_col, *tie_cols).filter(F.col(value_col).isNotNull())
    ranked = row_number_by(values, G, [F.col(value_col).asc(), *[F.col(c).asc_nulls_last() for c in tie_cols]], "_pos")
    sizes = ranked.groupBy(*[F.col(c).alias(f"_s_{c}") for c in G]).agg(F.count(F.lit(1)).alias("_n"))
    cond = [F.col(c).eqNullSafe(F.col(f"_s_{c}")) for c in G]
    middle = (F.col("_pos") == F.floor((F.col("_n") + 1) / 2)) | (F.col("_pos") == F.floor(F.col("_n") / 2) + 1)
    picks = ranked.join(sizes, cond).filter(middle)
    return picks.groupBy(*G).agg(F.avg(value_col).alias(name))
