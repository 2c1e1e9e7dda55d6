"""Subfunction shares: paid per child account as a share of the reported function row.

Shares divide by the function row the entity reported, not by the sum of its children, which
need not add up. Children and parents are both aggregated before they meet, so the join sees
one row per account and function whatever the number of repeated ledger rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orcaspark.config import DEFAULT_ANALYSIS, AnalysisConfig
from orcaspark.functions.numbers import ratio
from orcaspark.operators.ordering import small_row_number
from orcaspark.schema import CHILD_LEVELS, MONEY_SUM

CHILD_KEYS = ["function_code", "function_name", "account_type", "account_code", "account_name"]


def _shares(children: DataFrame, parents: DataFrame, parent_keys: list[str]) -> DataFrame:
    renamed = parents.select(*[F.col(k).alias(f"_p_{k}") for k in parent_keys], "function_paid")
    cond = [children[k] == renamed[f"_p_{k}"] for k in parent_keys]
    joined = children.join(renamed, cond, "left")
    return joined.withColumn("share_pct", ratio(F.col("paid"), F.col("function_paid")) * 100.0)


def subfunction_share_all_entities(
    ledger: DataFrame, execution: DataFrame, cfg: AnalysisConfig = DEFAULT_ANALYSIS
) -> DataFrame:
    """Paid per child account for every year, entity and function, with its share."""
    keys = ["fiscal_year", "entity_id", *CHILD_KEYS]
    children = (
        ledger.filter((F.col("stage") == cfg.paid_stage) & F.col("account_type").isin(*CHILD_LEVELS))
        .groupBy(*keys)
        .agg(F.sum("amount").cast(MONEY_SUM).alias("paid"))
    )
    parent_keys = ["fiscal_year", "entity_id", "function_code", "function_name"]
    parents = execution.groupBy(*parent_keys).agg(F.sum("paid").cast(MONEY_SUM).alias("function_paid"))
    out = _shares(children, parents, parent_keys)
    return out.select(*keys, "paid", "function_paid", "share_pct")


def subfunction_share(ledger: DataFrame, execution: DataFrame, cfg: AnalysisConfig = DEFAULT_ANALYSIS) -> DataFrame:
    """The focus entity's paid priority-function children in the reference year, with shares."""
    focus = (F.col("entity_id") == cfg.focus_entity) & (F.col("fiscal_year") == cfg.reference_year)
    children = (
        ledger.filter(
            focus
            & (F.col("stage") == cfg.paid_stage)
            & F.col("account_type").isin(*CHILD_LEVELS)
            & F.col("function_name").isin(*cfg.priority_functions)
        )
        .groupBy(*CHILD_KEYS)
        .agg(F.sum("amount").cast(MONEY_SUM).alias("paid"))
    )
    parent_keys = ["function_code", "function_name"]
    parents = execution.filter(focus).groupBy(*parent_keys).agg(F.sum("paid").cast(MONEY_SUM).alias("function_paid"))
    out = _shares(children, parents, parent_keys)
    return out.select(*CHILD_KEYS, "paid", "function_paid", "share_pct")


def top_subfunction(ledger: DataFrame, execution: DataFrame, cfg: AnalysisConfig = DEFAULT_ANALYSIS) -> DataFrame:
    """The largest paid child per priority function of the focus entity (ties: smallest code)."""
    shares = subfunction_share(ledger, execution, cfg)
    ranked = small_row_number(
        shares,
        ["function_code", "function_name"],
        [F.col("paid").desc(), F.col("account_code").asc_nulls_last(), F.col("account_name").asc_nulls_last()],
        "_rn",
    )
    return ranked.filter(F.col("_rn") == 1).select(
        "function_code", "function_name", "account_type", "account_code", "account_name", "paid", "share_pct"
    )
