"""Peer statistics, ranks within functions and leave-one-entity-out medians.

Peers of an entity are the other entities' execution rows of the same year and function.
Exact medians use Spark's ``median`` (an exact, interpolating percentile with a partial
aggregate). Ranks that every row needs are computed from range-sorted positions rather than a
window that would hold a whole function-year in one task; the focus entity's ranks are counts
of strictly higher values, found with an equi-join on the function and a partial aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orcaspark.config import DEFAULT_ANALYSIS, AnalysisConfig
from orcaspark.operators.ordering import exact_median_by, row_number_by
from orcaspark.session import checkpointed


def stacked_metrics(execution: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Rate and per-capita paid stacked as (``_metric``, ``_value``) rows, one pass for both."""
    metrics = F.array(
        F.struct(F.lit("rate").alias("_metric"), F.col("rate").alias("_value")),
        F.struct(F.lit("per_capita").alias("_metric"), F.col("paid_per_capita").alias("_value")),
    )
    return execution.select(*keep, F.inline(metrics))


def peer_stats(execution: DataFrame, cfg: AnalysisConfig = DEFAULT_ANALYSIS) -> DataFrame:
    """Median and mean of rate and per-capita paid per year and function, focus excluded.

    Means and counts are plain partial aggregates; the exact medians come from sorted
    positions (``exact_median_by``), so a large function-year is never buffered in one task.
    """
    groups = ["fiscal_year", "function_name"]
    peers = execution.filter(F.col("entity_id") != cfg.focus_entity)
    summary = peers.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("peers"),
        F.avg("rate").alias("mean_rate"),
        F.avg("paid_per_capita").alias("mean_per_capita"),
    )
    medians = exact_median_by(
        stacked_metrics(peers, [*groups, "entity_id"]), [*groups, "_metric"], "_value", "_median", ["entity_id"]
    )
    both = medians.groupBy(*[F.col(c).alias(f"_m_{c}") for c in groups]).agg(
        F.max(F.when(F.col("_metric") == "rate", F.col("_median"))).alias("median_rate"),
        F.max(F.when(F.col("_metric") == "per_capita", F.col("_median"))).alias("median_per_capita"),
    )
    joined = summary.join(both, [F.col(c).eqNullSafe(F.col(f"_m_{c}")) for c in groups], "left")
    return joined.select(*groups, "peers", "median_rate", "mean_rate", "median_per_capita", "mean_per_capita")


def approx_peer_stats(execution: DataFrame, cfg: AnalysisConfig = DEFAULT_ANALYSIS, accuracy: int = 10000) -> DataFrame:
    """Approximate peer medians with a bounded rank error (1 / accuracy of the group size)."""
    peers = execution.filter(F.col("entity_id") != cfg.focus_entity)
    return peers.groupBy("fiscal_year", "function_name").agg(
        F.count(F.lit(1)).alias("peers"),
        F.percentile_approx("rate", 0.5, accuracy).alias("approx_median_rate"),
        F.percentile_approx("paid_per_capita", 0.5, accuracy).alias("approx_median_per_capita"),
    )


def focus_vs_peers(execution: DataFrame, cfg: AnalysisConfig = DEFAULT_ANALYSIS) -> DataFrame:
    """The focus entity against its peer medians, priority functions over the complete years."""
    in_scope = F.col("fiscal_year").isin(*cfg.complete_years) & F.col("function_name").isin(*cfg.priority_functions)
    focus = execution.filter(in_scope & (F.col("entity_id") == cfg.focus_entity))
    stats = peer_stats(execution.filter(in_scope), cfg)
    joined = focus.join(stats, ["fiscal_year", "function_name"], "left")
    return joined.select(
        "fiscal_year",
        "entity_name",
        "state",
        "function_name",
        "committed",
        "paid",
        "rate_pct",
        (F.col("median_rate") * 100.0).alias("peer_median_rate_pct"),
        ((F.col("rate") - F.col("median_rate")) * 100.0).alias("rate_gap_points"),
        "paid_per_capita",
        F.col("median_per_capita").alias("peer_median_per_capita"),
        (F.col("paid_per_capita") - F.col("median_per_capita")).alias("per_capita_gap"),
    )


def focus_ranks(execution: DataFrame, cfg: AnalysisConfig = DEFAULT_ANALYSIS) -> DataFrame:
    """Reference-year focus rows with their competition ranks among all entities.

    rate_rank = 1 + rows of the same function with a strictly higher rate (null for a null
    rate); per_capita_rank likewise; entities = distinct entities reporting the function.
    """
    # Read three times below; the ledger only once.
    year_rows = execution.filter(F.col("fiscal_year") == cfg.reference_year).transform(checkpointed)
    focus = year_rows.filter(F.col("entity_id") == cfg.focus_entity)
    others = year_rows.select(
        F.col("function_name").alias("_fn"),
        F.col("rate").alias("_other_rate"),
        F.col("paid_per_capita").alias("_other_ppc"),
    )
    # Every focus row meets at least itself, so an inner join keeps all of them; the large side
    # stays on the left, where adaptive execution can split a hot function if it does not
    # broadcast the focus rows.
    counted = (
        others.join(focus, others["_fn"] == focus["function_name"], "inner")
        .groupBy(*focus.columns)
        .agg(
            F.count_if(F.col("_other_rate") > F.col("rate")).alias("_higher_rate"),
            F.count_if(F.col("_other_ppc") > F.col("paid_per_capita")).alias("_higher_ppc"),
        )
    )
    entities = year_rows.groupBy(F.col("function_name").alias("_fn")).agg(
        F.count_distinct("entity_id").alias("entities")
    )
    out = counted.join(entities, counted["function_name"] == entities["_fn"], "left").drop("_fn")
    return out.withColumns(
        {
            "rate_rank": F.when(F.col("rate").isNotNull(), F.col("_higher_rate") + 1).cast("int"),
            "per_capita_rank": F.when(F.col("paid_per_capita").isNotNull(), F.col("_higher_ppc") + 1).cast("int"),
        }
    ).drop("_higher_rate", "_higher_ppc")


def focus_positions(execution: DataFrame, cfg: AnalysisConfig = DEFAULT_ANALYSIS) -> DataFrame:
    """Focus ranks in the priority functions of the reference year."""
    ranks = focus_ranks(execution, cfg).filter(F.col("function_name").isin(*cfg.priority_functions))
    return ranks.select(
        "fiscal_year", "entity_name", "function_name", "rate_pct", "rate_rank", "paid_per_capita", "per_capita_rank", "entities"
    )


def focus_scorecard(execution: DataFrame, cfg: AnalysisConfig = DEFAULT_ANALYSIS) -> DataFrame:
    """Every function the focus reports in the reference year, with amounts and ranks."""
    return focus_ranks(execution, cfg).select(
        "fiscal_year",
        "entity_name",
        "state",
        "entity_id",
        "function_code",
        "function_name",
        "committed",
        "paid",
        "rate_pct",
        "rate_rank",
        "paid_per_capita",
        "per_capita_rank",
        "entities",
    )


def competition_rank_by(
    df: DataFrame, group_cols: Sequence[str], value_col: str, name: str, tie_cols: Sequence[str] = ()
) -> DataFrame:
    """``name`` = 1 + rows of the group with a strictly higher ``value_col``; null for null.

    Positions come from a range sort (``tie_cols`` spread equal values over partitions); equal
    values then take their smallest position.
    """
    base = df
    numbered = row_number_by(
        base.select(*group_cols, value_col, *tie_cols).filter(F.col(value_col).isNotNull()),
        group_cols,
        [F.col(value_col).desc(), *[F.col(c).asc_nulls_last() for c in tie_cols]],
        "_rn",
    )
    firsts = numbered.groupBy(*[F.col(c).alias(f"_f_{c}") for c in group_cols], F.col(value_col).alias("_f_value")).agg(
        F.min("_rn").alias("_f_rank")
    )
    cond = [F.col(c).eqNullSafe(F.col(f"_f_{c}")) for c in group_cols] + [F.col(value_col) == F.col("_f_value")]
    out = base.join(firsts, cond, "left")
    return out.select(*[F.col(c) for c in df.columns], F.col("_f_rank").cast("int").alias(name))


def function_rank_table(execution: DataFrame) -> DataFrame:
    """Every execution row ranked within its year and function by rate and by per-capita."""
    groups = ["fiscal_year", "function_name"]
    rows = execution.select(
        "fiscal_year", "institution", "entity_id", "state", "population", "function_code", "function_name", "rate", "paid_per_capita"
    ).transform(checkpointed)
    ties = ["entity_id", "institution", "state", "population", "function_code"]
    ranked = competition_rank_by(rows, groups, "rate", "rate_rank", ties)
    ranked = competition_rank_by(ranked, groups, "paid_per_capita", "per_capita_rank", ties)
    entities = rows.groupBy(*[F.col(c).alias(f"_{c}") for c in groups]).agg(
        F.count_distinct("entity_id").alias("entities")
    )
    out = ranked.join(entities, [ranked[c] == entities[f"_{c}"] for c in groups], "left")
    return out.select(*rows.columns, "rate_rank", "per_capita_rank", "entities")


def leave_one_out_median(
    rows: DataFrame, group_cols: Sequence[str], member_col: str, value_col: str, name: str
) -> DataFrame:
    """Exact median of ``value_col`` over each group without one member's own rows.

    Returns one row per (group, member) present in ``rows``. With the group's non-null values
    at sorted positions 1..n and a member owning k of them, the median of the other m = n - k
    values sits at remaining ranks (m+1) div 2 and m div 2 + 1. A member owning at most one
    value finds them arithmetically: remaining rank r is original position r, or r + 1 from
    its own position on. Members owning several values (rare) examine the k + 2 candidate
    positions from (m+1) div 2 to m div 2 + 1 + k with a small window per member. The work is
    linear in the rows and no group is gathered in one place.
    """
    G = list(group_cols)
    base = rows.select(*G, member_col, value_col)
    values = base.filter(F.col(value_col).isNotNull())
    ranked = row_number_by(values, G, [F.col(value_col).asc(), F.col(member_col).asc()], "_pos")
    sizes = ranked.groupBy(*G).agg(F.count(F.lit(1)).alias("_n"))
    owned = base.groupBy(*G, member_col).agg(F.count(value_col).alias("_k"))
    pairs = (
        owned.join(sizes, G, "left")
        .withColumn("_m", F.coalesce(F.col("_n"), F.lit(0)) - F.col("_k"))
        .withColumn("_r1", F.floor((F.col("_m") + 1) / 2).cast("long"))
        .withColumn("_r2", (F.floor(F.col("_m") / 2) + 1).cast("long"))
    )
    live = pairs.filter(F.col("_m") > 0).select(*G, member_col, "_k", "_r1", "_r2")

    # At most one own value: shift each wanted rank past the member's own position.
    single = live.filter(F.col("_k") <= 1)
    own_pos = ranked.select(*G, member_col, F.col("_pos").cast("long").alias("_own"))
    single = single.join(own_pos, G + [member_col], "left")
    simple_picks = single.select(
        *G,
        member_col,
        F.explode(
            F.array_distinct(
                F.array(
                    *[
                        F.col(r) + F.when(F.col("_own").isNotNull() & (F.col(r) >= F.col("_own")), 1).otherwise(0)
                        for r in ("_r1", "_r2")
                    ]
                )
            )
        ).alias("_q"),
    )

    # Several own values: mark candidates and own positions, count own positions before each.
    multi = live.filter(F.col("_k") >= 2)
    candidates = multi.select(
        *G, member_col, "_r1", "_r2",
        F.explode(F.sequence(F.col("_r1"), F.col("_r2") + F.col("_k"))).alias("_q"),
        F.lit(0).alias("_own"),
    )
    owns = ranked.join(multi, G + [member_col]).select(
        *G, member_col, "_r1", "_r2", F.col("_pos").cast("long").alias("_q"), F.lit(1).alias("_own")
    )
    marks = candidates.unionByName(owns).groupBy(*G, member_col, "_r1", "_r2", "_q").agg(F.max("_own").alias("_own"))
    before = Window.partitionBy(*G, member_col).orderBy("_q").rowsBetween(Window.unboundedPreceding, -1)
    marks = marks.withColumn("_own_before", F.coalesce(F.sum("_own").over(before), F.lit(0)))
    multi_picks = (
        marks.filter(F.col("_own") == 0)
        .withColumn("_rank", F.col("_q") - F.col("_own_before"))
        .filter((F.col("_rank") == F.col("_r1")) | (F.col("_rank") == F.col("_r2")))
        .select(*G, member_col, "_q")
    )

    picks = simple_picks.unionByName(multi_picks)
    at = ranked.select(*[F.col(c).alias(f"_v_{c}") for c in G], F.col("_pos").cast("long").alias("_vpos"), F.col(value_col).alias("_value"))
    cond = [picks[c].eqNullSafe(at[f"_v_{c}"]) for c in G] + [picks["_q"] == at["_vpos"]]
    medians = picks.join(at, cond).groupBy(*G, member_col).agg(F.avg("_value").alias(name))
    return pairs.select(*G, member_col).join(medians, G + [member_col], "left")


def peer_comparison_all_entities(execution: DataFrame, cfg: AnalysisConfig = DEFAULT_ANALYSIS) -> DataFrame:
    """Every execution row of the complete years against the median of all other entities.

    Both metrics are stacked into one (metric, value) column so a single leave-one-out pass
    serves the rate and the per-capita medians. The scoped execution rows feed several
    branches, so they are checkpointed once instead of being recomputed from the ledger.
    """
    rows = execution.filter(F.col("fiscal_year").isin(*cfg.complete_years)).transform(checkpointed)
    stacked = stacked_metrics(rows, ["fiscal_year", "function_name", "entity_id"])
    medians = leave_one_out_median(stacked, ["fiscal_year", "function_name", "_metric"], "entity_id", "_value", "_median")
    keys = ["fiscal_year", "function_name", "entity_id"]
    both = medians.groupBy(*keys).agg(
        F.max(F.when(F.col("_metric") == "rate", F.col("_median"))).alias("peer_median_rate"),
        F.max(F.when(F.col("_metric") == "per_capita", F.col("_median"))).alias("peer_median_per_capita"),
    )
    out = rows.join(both, keys, "left")
    return out.select(
        "fiscal_year",
        "institution",
        "entity_id",
        "state",
        "population",
        "function_code",
        "function_name",
        "rate",
        "peer_median_rate",
        ((F.col("rate") - F.col("peer_median_rate")) * 100.0).alias("rate_gap_points"),
        "paid_per_capita",
        "peer_median_per_capita",
        (F.col("paid_per_capita") - F.col("peer_median_per_capita")).alias("per_capita_gap"),
    )
