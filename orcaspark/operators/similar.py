"""Entities that divide their paid money most alike among government functions.

Comparing every entity with every other grows with the square of their number. Instead, entities are
dealt into cells around sampled entities (pivots), and each is compared with the members of the cells
nearest to it. With few entities there are no more cells than are searched, and the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orcaspark.config import DEFAULT_ANALYSIS, AnalysisConfig
from orcaspark.session import checkpointed, stored

CELL_ROWS = 500  # entities in a cell, on average
MAX_PIVOTS = 4096  # pivots are held by every task
SEARCHED_CELLS = 16
BLOCK_ROWS = 2000  # entities of a cell that one task compares with as many others
DIGITS = 12  # similarities that agree in so many decimals are ties


def spending_mixes(execution: DataFrame, cfg: AnalysisConfig = DEFAULT_ANALYSIS) -> DataFrame:
    """(entity_id, mix): paid money by function code in the reference year, scaled to length 1.

    Entities that paid nothing in any function are left out. Function codes are a bounded set.
    """
    paid = (
        execution.filter(F.col("fiscal_year") == cfg.reference_year)
        .groupBy("entity_id", "function_code")
        .agg(F.sum("paid").cast("double").alias("paid"))
        .filter("paid <> 0")
        .transform(checkpointed)
    )
    codes = sorted(r[0] for r in paid.select("function_code").distinct().collect())
    if not codes:
        return paid.select("entity_id", F.array(F.col("paid")).alias("mix"))
    sums = [F.coalesce(F.sum(F.when(F.col("function_code") == c, F.col("paid"))), F.lit(0.0)) for c in codes]
    mixes = paid.groupBy("entity_id").agg(F.array(*sums).alias("mix"))
    mixes = mixes.withColumn("_length", F.sqrt(F.aggregate("mix", F.lit(0.0), lambda total, x: total + x * x)))
    return mixes.filter("_length > 0").select("entity_id", F.transform("mix", lambda x: x / F.col("_length")).alias("mix"))


def _pivots(mixes: DataFrame, cell_rows: int) -> np.ndarray:
    """Different mixes of entities sampled by a hash of their ids, one for ``cell_rows`` entities on average."""
    wanted = min(max(-(-mixes.count() // cell_rows), 1), MAX_PIVOTS)
    sample = mixes.orderBy(F.xxhash64("entity_id"), "entity_id").limit(wanted).collect()
    return np.unique(np.round([r["mix"] for r in sample], DIGITS), axis=0)


def _with_cells(mixes: DataFrame, pivots: np.ndarray, searched: int) -> DataFrame:
    """``mixes`` with the cells nearest to each entity, the nearest first."""

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if len(rows):
                near = np.argsort(-(np.stack(rows["mix"]) @ pivots.T), axis=1, kind="stable")[:, :searched]
                yield rows.assign(cells=list(near.astype(np.int32)))

    return mixes.mapInPandas(place, "entity_id string, mix array<double>, cells array<int>")


def _nearest_fn(count: int):
    def nearest(entities: pd.DataFrame, members: pd.DataFrame) -> pd.DataFrame:
        if not len(entities) or not len(members):
            return pd.DataFrame({"entity_id": [], "peer_id": [], "similarity": []})
        members = members.sort_values("peer_id", ignore_index=True)
        likeness = np.round(np.stack(entities["mix"]) @ np.stack(members["peer_mix"]).T, DIGITS).clip(-1, 1)
        own = pd.Index(members["peer_id"]).get_indexer(entities["entity_id"])
        here = np.flatnonzero(own >= 0)
        likeness[here, own[here]] = -np.inf
        best = np.argsort(-likeness, axis=1, kind="stable")[:, :count]
        row = np.repeat(np.arange(len(entities)), best.shape[1])
        found = pd.DataFrame(
            {
                "entity_id": entities["entity_id"].to_numpy()[row],
                "peer_id": members["peer_id"].to_numpy()[best.ravel()],
                "similarity": likeness[row, best.ravel()],
            }
        )
        return found[found["similarity"] >= -1]

    return nearest


def similar_entities(
    mixes: DataFrame, count: int = 10, cell_rows: int = CELL_ROWS, searched: int = SEARCHED_CELLS, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """For each entity of ``mixes`` the ``count`` others with the most similar mix: position and cosine.

    Equal similarities (to 12 decimals) are ordered by peer_id. A listed similarity is always right; with more
    than ``searched`` cells a better peer may lie in a cell that was not searched. Large cells are compared
    block by block, in separate tasks.
    """
    placed = _with_cells(mixes, _pivots(mixes, cell_rows), searched).transform(checkpointed)
    home = placed.select(
        F.col("entity_id").alias("peer_id"), F.col("mix").alias("peer_mix"), F.get("cells", F.lit(0)).alias("cell")
    )
    asking = placed.select("entity_id", "mix", F.explode("cells").alias("cell"))

    def blocks(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / block_rows).cast("int").alias(name))

    def part(entity: str, blocks_of_cell: str) -> F.Column:
        return F.pmod(F.xxhash64(entity), F.col(blocks_of_cell)).cast("int")

    def every(blocks_of_cell: str) -> F.Column:
        return F.explode(F.sequence(F.lit(0), F.col(blocks_of_cell) - 1))

    sizes = stored(blocks(home, "_members").join(blocks(asking, "_asking"), "cell"), "cell-sizes")
    keys = ["cell", "asking_part", "member_part"]
    home = home.join(sizes, "cell").select(
        "peer_id", "peer_mix", "cell", part("peer_id", "_members").alias("member_part"), every("_asking").alias("asking_part")
    )
    asking = asking.join(sizes, "cell").select(
        "entity_id", "mix", "cell", part("entity_id", "_asking").alias("asking_part"), every("_members").alias("member_part")
    )
    found = asking.groupBy(*keys).cogroup(home.groupBy(*keys)).applyInPandas(
        _nearest_fn(count), "entity_id string, peer_id string, similarity double"
    )
    best = Window.partitionBy("entity_id").orderBy(F.col("similarity").desc(), "peer_id")
    ranked = found.withColumn("position", F.row_number().over(best)).filter(F.col("position") <= count)
    return ranked.select("entity_id", "peer_id", "position", "similarity")
