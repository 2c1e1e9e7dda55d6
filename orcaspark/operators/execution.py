"""The execution table and the rankings pooled from it.

The execution table has one row per year, entity (as reported) and function, with committed
and paid amounts side by side. It reads only function-level rows of two stages, so the
Parquet scan prunes to eight columns and pushes the level and stage filters down; the single
shuffle is a partially aggregated group-by, so a hot entity is combined map-side first.

Pooled figures are always ratios of exact decimal sums, never means of ratios.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orcaspark.config import DEFAULT_ANALYSIS, AnalysisConfig
from orcaspark.functions.numbers import ratio, ratio_if_positive
from orcaspark.functions.text import entity_display_name
from orcaspark.operators.ordering import exact_median_by, row_number_by, small_row_number
from orcaspark.schema import EXECUTION_COLUMNS, EXECUTION_KEYS, MONEY_SUM, TYPE_FUNCTION
from orcaspark.session import checkpointed


def stage_sums(rows: DataFrame, keys: Sequence[str], cfg: AnalysisConfig = DEFAULT_ANALYSIS) -> DataFrame:
    """Committed and paid sums per key; a missing stage counts as 0 (a pivot with a fill)."""
    zero = F.lit(0).cast(MONEY_SUM)
    return rows.groupBy(*keys).agg(
        F.coalesce(F.sum(F.when(F.col("stage") == cfg.committed_stage, F.col("amount"))), zero).alias("committed"),
        F.coalesce(F.sum(F.when(F.col("stage") == cfg.paid_stage, F.col("amount"))), zero).alias("paid"),
    )


def with_execution_metrics(sums: DataFrame, cfg: AnalysisConfig = DEFAULT_ANALYSIS) -> DataFrame:
    """Add rate (guarded by committed > 0), rate_pct, unpaid, per-capita and the partial flag."""
    rate = ratio_if_positive(F.col("paid"), F.col("committed"))
    return sums.select(
        "fiscal_year",
        "institution",
        entity_display_name(F.col("institution")).alias("entity_name"),
        "entity_id",
        "state",
        "population",
        "function_code",
        "function_name",
        "committed",
        "paid",
        rate.alias("rate"),
        (rate * 100.0).alias("rate_pct"),
        (F.col("committed") - F.col("paid")).alias("unpaid"),
        ratio(F.col("paid"), F.col("population")).alias("paid_per_capita"),
        (~F.col("fiscal_year").isin(*cfg.complete_years)).alias("is_partial_year"),
    )


def function_rows(ledger: DataFrame, cfg: AnalysisConfig = DEFAULT_ANALYSIS) -> DataFrame:
    """Function-level ledger rows of the committed and paid stages with all keys present."""
    rows = ledger.filter(
        (F.col("account_type") == TYPE_FUNCTION) & F.col("stage").isin(cfg.committed_stage, cfg.paid_stage)
    )
    for key in EXECUTION_KEYS:
        rows = rows.filter(F.col(key).isNotNull())
    return rows


def function_execution(ledger: DataFrame, cfg: AnalysisConfig = DEFAULT_ANALYSIS) -> DataFrame:
    """The execution table: one row per year, entity and function, all years kept."""
    sums = stage_sums(function_rows(ledger, cfg), EXECUTION_KEYS, cfg)
    return with_execution_metrics(sums, cfg).select(*EXECUTION_COLUMNS)


def _money(col: str) -> F.Column:
    return F.sum(col).cast(MONEY_SUM).alias(col)


def pooled_by_entity(execution: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Sums per entity group; the population is the group's smallest."""
    grouped = execution.groupBy(*group_cols).agg(
        F.min("population").alias("population"), _money("committed"), _money("paid")
    )
    rate = ratio(F.col("paid"), F.col("committed"))
    return grouped.select(
        *group_cols,
        "population",
        "committed",
        "paid",
        rate.alias("rate"),
        (rate * 100.0).alias("rate_pct"),
        ratio(F.col("paid"), F.col("population")).alias("paid_per_capita"),
    )


def pooled_over_entities(execution: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Sums over several entities; population_base adds each entity's smallest population once."""
    per_entity = execution.groupBy(*group_cols, "entity_id").agg(
        F.min("population").alias("population"), _money("committed"), _money("paid")
    )
    grouped = per_entity.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("entities"),
        F.sum("population").alias("population_base"),
        _money("committed"),
        _money("paid"),
    )
    rate = ratio(F.col("paid"), F.col("committed"))
    return grouped.select(
        *group_cols,
        "entities",
        "population_base",
        "committed",
        "paid",
        rate.alias("rate"),
        (rate * 100.0).alias("rate_pct"),
        ratio(F.col("paid"), F.col("population_base")).alias("paid_per_capita"),
    )


ENTITY_GROUP = ["entity_name", "state", "entity_id"]


def entity_tie_order() -> list[F.Column]:
    """Tie order of entity rankings: identifier, then name, then state."""
    return [F.col("entity_id").asc_nulls_last(), F.col("entity_name").asc_nulls_last(), F.col("state").asc_nulls_last()]


ENTITY_RANKING_COLUMNS = [
    "rate_rank",
    "entity_name",
    "state",
    "entity_id",
    "population",
    "committed",
    "paid",
    "rate",
    "rate_pct",
    "paid_per_capita",
]


def entity_rates(execution: DataFrame, cfg: AnalysisConfig = DEFAULT_ANALYSIS) -> DataFrame:
    """Pooled rates of each entity in the reference year, unranked."""
    return pooled_by_entity(execution.filter(F.col("fiscal_year") == cfg.reference_year), ENTITY_GROUP)


def entity_ranking(execution: DataFrame, cfg: AnalysisConfig = DEFAULT_ANALYSIS) -> DataFrame:
    """Entities of the reference year, highest execution rate first; rate_rank has no ties."""
    ranked = row_number_by(
        entity_rates(execution, cfg), [], [F.col("rate").desc_nulls_last(), *entity_tie_order()], "rate_rank"
    )
    return ranked.withColumn("rate_rank", F.col("rate_rank").cast("int")).select(*ENTITY_RANKING_COLUMNS)


def entity_ranking_all_years(execution: DataFrame) -> DataFrame:
    """The entity ranking computed separately within every year present."""
    pooled = pooled_by_entity(execution, ["fiscal_year", *ENTITY_GROUP])
    ranked = row_number_by(pooled, ["fiscal_year"], [F.col("rate").desc_nulls_last(), *entity_tie_order()], "rate_rank")
    return ranked.withColumn("rate_rank", F.col("rate_rank").cast("int")).select("fiscal_year", *ENTITY_RANKING_COLUMNS)


def function_ranking(execution: DataFrame, cfg: AnalysisConfig = DEFAULT_ANALYSIS) -> DataFrame:
    """Functions of the reference year, lowest execution rate first.

    Functions are a small fixed domain, so a plain window orders them.
    """
    pooled = pooled_over_entities(
        execution.filter(F.col("fiscal_year") == cfg.reference_year), ["function_code", "function_name"]
    )
    ranked = small_row_number(
        pooled,
        [],
        [F.col("rate").asc_nulls_last(), F.col("function_code").asc_nulls_last(), F.col("function_name").asc_nulls_last()],
        "lowest_rate_rank",
    )
    return ranked.select(
        "lowest_rate_rank",
        "function_code",
        "function_name",
        "entities",
        "population_base",
        "committed",
        "paid",
        "rate",
        "rate_pct",
        "paid_per_capita",
    )


def priority_function_trend(execution: DataFrame, cfg: AnalysisConfig = DEFAULT_ANALYSIS) -> DataFrame:
    """Priority functions across the complete years, all entities pooled."""
    scope = execution.filter(
        F.col("fiscal_year").isin(*cfg.complete_years) & F.col("function_name").isin(*cfg.priority_functions)
    )
    return pooled_over_entities(scope, ["fiscal_year", "function_name"])


def execution_by_state(execution: DataFrame) -> DataFrame:
    """Entities pooled by state and year."""
    return pooled_over_entities(execution, ["fiscal_year", "state"])


def overpayment_review(execution: DataFrame) -> DataFrame:
    """Execution rows that paid more than they committed, listed and never dropped or clamped."""
    return execution.filter(F.col("paid") > F.col("committed")).select(
        "fiscal_year",
        "entity_id",
        "entity_name",
        "state",
        "institution",
        "population",
        "function_code",
        "function_name",
        "committed",
        "paid",
        (F.col("paid") - F.col("committed")).alias("excess"),
        "rate_pct",
    )


def top_bottom_entities(execution: DataFrame, cfg: AnalysisConfig = DEFAULT_ANALYSIS, k: int = 10) -> DataFrame:
    """The k highest and k lowest entity rates of the reference year (a top-k report)."""
    rated = entity_rates(execution, cfg).filter(F.col("rate").isNotNull())
    cols = ["entity_id", "entity_name", "state", "rate", "rate_pct"]
    top = rated.orderBy(F.col("rate").desc(), *entity_tie_order()).limit(k).select(*cols)
    bottom = rated.orderBy(F.col("rate").asc(), *entity_tie_order()).limit(k).select(*cols)
    top = small_row_number(top, [], [F.col("rate").desc(), *entity_tie_order()], "position")
    bottom = small_row_number(bottom, [], [F.col("rate").asc(), *entity_tie_order()], "position")
    out = top.withColumn("side", F.lit("maiores")).unionByName(bottom.withColumn("side", F.lit("menores")))
    return out.select("side", "position", *cols)


def lowest_rate_functions(execution: DataFrame, cfg: AnalysisConfig = DEFAULT_ANALYSIS, k: int = 10) -> DataFrame:
    """The k functions with the lowest non-null rate in the reference year."""
    return (
        function_ranking(execution, cfg)
        .filter((F.col("lowest_rate_rank") <= k) & F.col("rate").isNotNull())
        .select("lowest_rate_rank", "function_code", "function_name", "entities", "rate", "rate_pct")
    )


def ranking_reference_line_values(rates: DataFrame) -> dict[str, float | None]:
    """The minimum and exact median of ``rate_pct`` over entity rates, fetched as two numbers."""
    minimum = rates.agg(F.min("rate_pct").alias("m")).first()["m"]
    median_rows = exact_median_by(rates.withColumn("_all", F.lit(1)), ["_all"], "rate_pct", "m", ["entity_id"]).collect()
    return {"min_rate_pct": minimum, "median_rate_pct": median_rows[0]["m"] if median_rows else None}


def ranking_reference_line(execution: DataFrame, cfg: AnalysisConfig = DEFAULT_ANALYSIS) -> DataFrame:
    """Minimum and exact median of the reference-year entity rates, focus included (one row)."""
    rates = entity_rates(execution, cfg).transform(checkpointed)
    line = ranking_reference_line_values(rates)
    return execution.sparkSession.createDataFrame(
        [(line["min_rate_pct"], line["median_rate_pct"])], "min_rate_pct double, median_rate_pct double"
    )


def execution_overview(execution: DataFrame, cfg: AnalysisConfig = DEFAULT_ANALYSIS) -> DataFrame:
    """Metric/value rows describing the execution table."""
    in_ref = F.col("fiscal_year") == cfg.reference_year
    summary = execution.agg(
        F.count(F.lit(1)).alias("linhas_execucao"),
        F.count_distinct(F.when(in_ref, F.col("entity_id"))).alias("entidades_ano_referencia"),
        F.count_distinct(F.when(in_ref, F.col("function_code"))).alias("funcoes_ano_referencia"),
    ).withColumn("anos_completos", F.lit(len(cfg.complete_years)).cast("bigint"))
    return summary.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(m).alias("metric"), F.col(m).cast("bigint").alias("value"))
                    for m in ("linhas_execucao", "anos_completos", "entidades_ano_referencia", "funcoes_ano_referencia")
                ]
            )
        ).alias("r")
    ).select("r.metric", "r.value")


def liquidation_funnel(ledger: DataFrame, cfg: AnalysisConfig = DEFAULT_ANALYSIS) -> DataFrame:
    """Committed, liquidated, paid and carried-over amounts per execution key, with the
    liquidation rate (liquidated / committed) and the payment rate of liquidated money."""
    stages = [cfg.committed_stage, cfg.liquidated_stage, cfg.paid_stage, cfg.unprocessed_payables_stage]
    rows = ledger.filter((F.col("account_type") == TYPE_FUNCTION) & F.col("stage").isin(*stages))
    for key in EXECUTION_KEYS:
        rows = rows.filter(F.col(key).isNotNull())
    zero = F.lit(0).cast(MONEY_SUM)
    names = ["committed", "liquidated", "paid", "unprocessed_payables"]
    sums = rows.groupBy(*EXECUTION_KEYS).agg(
        *[
            F.coalesce(F.sum(F.when(F.col("stage") == stage, F.col("amount"))), zero).alias(name)
            for stage, name in zip(stages, names)
        ]
    )
    return sums.select(
        *EXECUTION_KEYS,
        *names,
        ratio_if_positive(F.col("liquidated"), F.col("committed")).alias("liquidation_rate"),
        ratio_if_positive(F.col("paid"), F.col("liquidated")).alias("liquidated_paid_rate"),
    )


def execution_rate_change(execution: DataFrame) -> DataFrame:
    """Each entity and function code against its own previous year: rate change in points.

    Rows of one entity and code are pooled per year (institution or population spellings
    differ between years); the previous year is joined by key, so no window is needed.
    """
    keys = ["entity_id", "function_code"]
    yearly = execution.groupBy("fiscal_year", *keys).agg(_money("committed"), _money("paid"))
    yearly = yearly.withColumn("rate", ratio_if_positive(F.col("paid"), F.col("committed")))
    previous = yearly.select(
        (F.col("fiscal_year") + 1).alias("_next_year"),
        *[F.col(k).alias(f"_p_{k}") for k in keys],
        F.col("rate").alias("previous_rate"),
    )
    cond = [F.col("fiscal_year") == F.col("_next_year")] + [F.col(k) == F.col(f"_p_{k}") for k in keys]
    joined = yearly.join(previous, cond, "left")
    return joined.select(
        "fiscal_year",
        *keys,
        "committed",
        "paid",
        "rate",
        "previous_rate",
        ((F.col("rate") - F.col("previous_rate")) * 100.0).alias("rate_change_points"),
    )


def stage_coverage(ledger: DataFrame, cfg: AnalysisConfig = DEFAULT_ANALYSIS) -> DataFrame:
    """Which of the four stages each entity reports for each function code and year."""
    stages = {
        "has_committed": cfg.committed_stage,
        "has_liquidated": cfg.liquidated_stage,
        "has_paid": cfg.paid_stage,
        "has_unprocessed_payables": cfg.unprocessed_payables_stage,
    }
    keys = ["fiscal_year", "entity_id", "function_code"]
    rows = ledger.filter(F.col("account_type") == TYPE_FUNCTION)
    for k in keys:
        rows = rows.filter(F.col(k).isNotNull())
    flags = rows.groupBy(*keys).agg(
        *[F.coalesce(F.bool_or(F.col("stage") == stage), F.lit(False)).alias(name) for name, stage in stages.items()]
    )
    missing = sum((~F.col(name)).cast("int") for name in stages)
    return flags.withColumn("missing_stages", missing)


def entity_function_history(execution: DataFrame, years: Sequence[int]) -> DataFrame:
    """Each entity's execution rate per function code, one column per year (``rate_<year>``).

    Rows of one entity, code and year are pooled first; the pivot is given its years, so no
    extra pass discovers them.
    """
    keys = ["entity_id", "function_code"]
    yearly = execution.groupBy(*keys, "fiscal_year").agg(_money("committed"), _money("paid"))
    rated = yearly.withColumn("rate", ratio_if_positive(F.col("paid"), F.col("committed")))
    wide = rated.groupBy(*keys).pivot("fiscal_year", list(years)).agg(F.first("rate"))
    return wide.select(*keys, *[F.col(str(y)).alias(f"rate_{y}") for y in years])
