"""Ledger profiles: size, columns, years, stages, levels, roster and examples.

``total_amount`` sums across stages or levels on purpose: it is a diagnostic that double
counts, not a spending figure. Every profile is one partially aggregated pass that prunes the
scan to the columns it needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orcaspark.functions.numbers import ratio, round_half_even
from orcaspark.functions.text import entity_display_name
from orcaspark.operators.ordering import row_number_by, small_row_number
from orcaspark.schema import MONEY_SUM, TYPE_FUNCTION


def metric_rows(summary: DataFrame, metrics: list[str]) -> DataFrame:
    """Turn a one-row summary into (metric, value) rows."""
    return summary.select(
        F.explode(
            F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("bigint").alias("value")) for m in metrics])
        ).alias("r")
    ).select("r.metric", "r.value")


def profile_overview(ledger: DataFrame) -> DataFrame:
    """Rows, columns, distinct years and distinct entities as (metric, value) rows."""
    summary = ledger.agg(
        F.count(F.lit(1)).alias("linhas"),
        F.count_distinct("fiscal_year").alias("anos"),
        F.count_distinct("entity_id").alias("entidades"),
    ).withColumn("colunas", F.lit(len(ledger.columns)))
    return metric_rows(summary, ["linhas", "colunas", "anos", "entidades"])


def profile_columns(ledger: DataFrame) -> DataFrame:
    """Per column: Spark type, null count and null share (2 decimals, half to even)."""
    counts = ledger.agg(
        F.count(F.lit(1)).alias("_total"),
        *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(ledger.columns)],
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column"),
                F.lit(ledger.schema[c].dataType.simpleString()).alias("type"),
                F.col(f"_n{i}").alias("nulls"),
            )
            for i, c in enumerate(ledger.columns)
        ]
    )
    out = counts.select("_total", F.explode(rows).alias("r")).select("r.*", "_total")
    return out.select(
        "column", "type", "nulls", round_half_even(ratio(F.col("nulls"), F.col("_total")) * 100.0, 2).alias("null_pct")
    )


def profile_years(ledger: DataFrame) -> DataFrame:
    """Per year: rows, entities, states, total amount, and partial coverage."""
    years = (
        ledger.filter(F.col("fiscal_year").isNotNull())
        .groupBy("fiscal_year")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("entity_id").alias("entities"),
            F.count_distinct("state").alias("states"),
            F.sum("amount").cast(MONEY_SUM).alias("total_amount"),
        )
    )
    # Years are a handful of rows, so one window over all of them is cheap.
    largest = F.max("entities").over(Window.partitionBy())
    return years.withColumn("is_partial", F.col("entities") < largest / 2.0)


def entity_roster(ledger: DataFrame) -> DataFrame:
    """Distinct (year, institution, entity, state), positioned by year, state, institution, id."""
    combos = ledger.select("fiscal_year", "institution", "entity_id", "state").distinct()
    per_year = ledger.groupBy(F.col("fiscal_year").alias("_year")).agg(
        F.count_distinct("institution").alias("institutions_in_year")
    )
    positioned = row_number_by(
        combos,
        [],
        [
            F.col("fiscal_year").asc_nulls_last(),
            F.col("state").asc_nulls_last(),
            F.col("institution").asc_nulls_last(),
            F.col("entity_id").asc_nulls_last(),
        ],
        "position",
    )
    out = positioned.join(per_year, F.col("fiscal_year").eqNullSafe(F.col("_year")), "left")
    return out.select(
        F.col("position").cast("bigint"), "fiscal_year", "institution", "entity_id", "state", "institutions_in_year"
    )


def entities_per_year(ledger: DataFrame) -> DataFrame:
    """Distinct non-null entities per non-null year."""
    return (
        ledger.filter(F.col("fiscal_year").isNotNull())
        .groupBy("fiscal_year")
        .agg(F.count_distinct("entity_id").alias("entities"))
    )


def approx_entities_per_year(ledger: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Distinct entities per year from mergeable HLL sketches (about 0.8% standard error).

    The sketch keeps exact coupons while a year is small, so small counts come out exact.
    """
    return (
        ledger.filter(F.col("fiscal_year").isNotNull())
        .groupBy("fiscal_year")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("entity_id", lg_config_k)).cast("bigint").alias("approx_entities"))
    )


def profile_stages(ledger: DataFrame) -> DataFrame:
    """Rows, summed amount and years per stage, most rows first."""
    stages = (
        ledger.filter(F.col("stage").isNotNull())
        .groupBy("stage")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum("amount").cast(MONEY_SUM).alias("total_amount"),
            F.count_distinct("fiscal_year").alias("years"),
        )
    )
    ranked = small_row_number(stages, [], [F.col("rows").desc(), F.col("stage").asc()], "position")
    return ranked.select("position", "stage", "rows", "total_amount", "years")


def profile_account_types(ledger: DataFrame) -> DataFrame:
    """Rows, distinct labels and summed amount per level, most rows first."""
    levels = (
        ledger.filter(F.col("account_type").isNotNull())
        .groupBy("account_type")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("account").alias("labels"),
            F.sum("amount").cast(MONEY_SUM).alias("total_amount"),
        )
    )
    ranked = small_row_number(levels, [], [F.col("rows").desc(), F.col("account_type").asc()], "position")
    return ranked.select("position", "account_type", "rows", "labels", "total_amount")


def account_type_counts(ledger: DataFrame) -> DataFrame:
    """Rows per level, ordered by level name."""
    levels = ledger.filter(F.col("account_type").isNotNull()).groupBy("account_type").agg(F.count(F.lit(1)).alias("rows"))
    ranked = small_row_number(levels, [], [F.col("account_type").asc()], "position")
    return ranked.select("position", "account_type", "rows")


def account_examples(ledger: DataFrame, per_level: int = 5) -> DataFrame:
    """The first distinct labels of each level (a bounded example report).

    The filter on the row number is planned as a group limit, applied before the shuffle.
    """
    tuples = ledger.select("account_type", "account", "account_code", "function_code", "function_name").distinct()
    order = [
        F.col("account").asc_nulls_last(),
        F.col("account_code").asc_nulls_last(),
        F.col("function_code").asc_nulls_last(),
        F.col("function_name").asc_nulls_last(),
    ]
    w = Window.partitionBy("account_type").orderBy(*order)
    ranked = tuples.withColumn("example", F.row_number().over(w).cast("int")).filter(F.col("example") <= per_level)
    return ranked.select("account_type", "example", "account", "account_code", "function_code", "function_name")


def function_catalog(ledger: DataFrame) -> DataFrame:
    """Distinct function codes and names on function-level rows, by code then name."""
    pairs = ledger.filter(F.col("account_type") == TYPE_FUNCTION).select("function_code", "function_name").distinct()
    ranked = small_row_number(
        pairs, [], [F.col("function_code").asc_nulls_last(), F.col("function_name").asc_nulls_last()], "position"
    )
    return ranked.select("position", "function_code", "function_name")


def entity_display_names(ledger: DataFrame) -> DataFrame:
    """Each distinct institution with its display name."""
    names = ledger.filter(F.col("institution").isNotNull()).select("institution").distinct()
    return names.select("institution", entity_display_name(F.col("institution")).alias("entity_name"))
