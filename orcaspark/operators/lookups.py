"""Row selections of the ledger and the registry comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orcaspark.config import DEFAULT_QUALITY, QualityConfig
from orcaspark.operators.quality import expected_entities_per_year


def ledger_slice(ledger: DataFrame, fiscal_year: int, account_type: str, stage: str, function_code: str) -> DataFrame:
    """Ledger rows matching one year, level, stage and function exactly (pushed to the scan)."""
    return ledger.filter(
        (F.col("fiscal_year") == fiscal_year)
        & (F.col("account_type") == account_type)
        & (F.col("stage") == stage)
        & (F.col("function_code") == function_code)
    )


def subfunction_lookup(ledger: DataFrame, subfunction_code: str) -> DataFrame:
    """Ledger rows of one subfunction code across all functions, entities and years."""
    return ledger.filter(F.col("subfunction_code") == subfunction_code)


def missing_reports(ledger: DataFrame, registry: DataFrame, cfg: QualityConfig = DEFAULT_QUALITY) -> DataFrame:
    """Entities due to report in a year that have no ledger row for it.

    The ledger side is reduced to distinct (year, entity) pairs, combined map-side, before the
    anti join, so an entity with many rows ships one pair per year.
    """
    due = expected_entities_per_year(registry, cfg.expected_years).select("fiscal_year", "entity_id", "institution", "state")
    reported = ledger.select("fiscal_year", "entity_id").filter(F.col("entity_id").isNotNull()).distinct()
    return due.join(reported, ["fiscal_year", "entity_id"], "left_anti")
