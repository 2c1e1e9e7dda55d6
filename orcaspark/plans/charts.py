"""Tables behind the charts, and Brazilian display labels for the focus scorecard.

Charts themselves are drawn elsewhere; these are the exact rows they plot. A whole-table
statistic (median, minimum) is one aggregate row; its two numbers are fetched and added as
literals, so no join against a constant is planned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orcaspark.config import DEFAULT_ANALYSIS, AnalysisConfig
from orcaspark.functions.numbers import currency_label, number_label, percent_label, rank_label
from orcaspark.operators.execution import entity_rates, ranking_reference_line_values
from orcaspark.operators.ordering import row_number_by
from orcaspark.operators.peers import focus_positions, focus_scorecard, focus_vs_peers
from orcaspark.session import checkpointed


def ranking_chart_data(execution: DataFrame, cfg: AnalysisConfig = DEFAULT_ANALYSIS) -> DataFrame:
    """Entity rates of the reference year in ascending order, focus flag, median and baseline."""
    rates = entity_rates(execution, cfg).transform(checkpointed)
    line = ranking_reference_line_values(rates)
    ordered = row_number_by(
        rates.select("entity_id", "entity_name", "state", "rate_pct"),
        [],
        [
            F.col("rate_pct").asc_nulls_last(),
            F.col("entity_id").asc_nulls_last(),
            F.col("entity_name").asc_nulls_last(),
            F.col("state").asc_nulls_last(),
        ],
        "plot_order",
    )
    out = ordered.withColumns(
        {
            "median_rate_pct": F.lit(line["median_rate_pct"]).cast("double"),
            "baseline_pct": (F.lit(line["min_rate_pct"]) - 1.0).cast("double"),
        }
    )
    return out.select(
        F.col("plot_order").cast("int").alias("plot_order"),
        "entity_id",
        "entity_name",
        "state",
        "rate_pct",
        (F.col("entity_id") == cfg.focus_entity).alias("is_focus"),
        "median_rate_pct",
        "baseline_pct",
    )


def trend_chart_data(execution: DataFrame, cfg: AnalysisConfig = DEFAULT_ANALYSIS) -> DataFrame:
    """Two series per priority function and year: the focus rate and the peer median."""
    comparison = focus_vs_peers(execution, cfg)
    series = F.array(
        F.struct(F.lit("foco").alias("series"), F.col("rate_pct").alias("value")),
        F.struct(F.lit("mediana").alias("series"), F.col("peer_median_rate_pct").alias("value")),
    )
    return comparison.select("function_name", "fiscal_year", "entity_name", F.explode(series).alias("s")).select(
        "function_name", "fiscal_year", "entity_name", "s.series", "s.value"
    )


def position_chart_data(execution: DataFrame, cfg: AnalysisConfig = DEFAULT_ANALYSIS) -> DataFrame:
    """Focus value, peer median, rank and entity count per priority function and metric."""
    comparison = focus_vs_peers(execution, cfg).filter(F.col("fiscal_year") == cfg.reference_year)
    positions = focus_positions(execution, cfg).select(
        F.col("function_name").alias("_fn"), "rate_rank", "per_capita_rank", "entities"
    )
    joined = comparison.join(positions, F.col("function_name") == F.col("_fn"))
    metrics = F.array(
        F.struct(
            F.lit("taxa").alias("metric"),
            F.col("rate_pct").alias("focus_value"),
            F.col("peer_median_rate_pct").alias("peer_median"),
            F.col("rate_rank").alias("rank"),
            percent_label(F.col("rate_pct")).alias("value_label"),
            percent_label(F.col("peer_median_rate_pct")).alias("median_label"),
        ),
        F.struct(
            F.lit("per_capita").alias("metric"),
            F.col("paid_per_capita").alias("focus_value"),
            F.col("peer_median_per_capita").alias("peer_median"),
            F.col("per_capita_rank").alias("rank"),
            currency_label(F.col("paid_per_capita")).alias("value_label"),
            currency_label(F.col("peer_median_per_capita")).alias("median_label"),
        ),
    )
    order = F.array(*[F.lit(name) for name in cfg.priority_functions])
    exploded = joined.select("function_name", "entities", F.explode(metrics).alias("m"))
    return exploded.select(
        F.array_position(order, F.col("function_name")).cast("int").alias("function_order"),
        "function_name",
        "m.metric",
        "m.focus_value",
        "m.peer_median",
        "m.rank",
        "entities",
        F.concat(F.col("m.value_label"), F.lit("\n"), rank_label(F.col("m.rank"), F.col("entities"))).alias("focus_label"),
        F.col("m.median_label").alias("median_label"),
    )


def report_display_labels(execution: DataFrame, cfg: AnalysisConfig = DEFAULT_ANALYSIS) -> DataFrame:
    """The focus scorecard's display text: percentage, currency, number and rank labels."""
    card = focus_scorecard(execution, cfg)
    return card.select(
        "function_code",
        "function_name",
        "entity_name",
        "state",
        percent_label(F.col("rate_pct")).alias("rate_label"),
        currency_label(F.col("paid")).alias("paid_label"),
        number_label(F.col("paid_per_capita"), 2).alias("per_capita_label"),
        rank_label(F.col("rate_rank"), F.col("entities")).alias("rank_label"),
    )
