"""Reviews of the ledger: money the execution table leaves out, and spending far from the usual."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orcaspark.config import DEFAULT_ANALYSIS, AnalysisConfig
from orcaspark.operators.ordering import exact_median_by
from orcaspark.schema import EXECUTION_KEYS, MONEY_SUM, TYPE_FUNCTION
from orcaspark.session import checkpointed

REASON_STAGE = "estagio"
REASON_FUNCTION = "funcao"
REASON_STATE = "estado"
REASON_POPULATION = "populacao"
INCLUDED = "incluida"

# Makes the median distance from the median comparable with a standard deviation.
SCORE_SCALE = 0.6745
MAX_SCORE = 3.5


def money_left_out(ledger: DataFrame, cfg: AnalysisConfig = DEFAULT_ANALYSIS) -> DataFrame:
    """Function-level committed and paid money by year and by why the execution table leaves it out.

    Every row has one reason, the first that holds: a stage stored with spaces around it, no function,
    no state, no population; rows that the table holds are ``incluida``.
    """
    stage = F.trim("stage")
    reason = (
        F.when(F.col("stage") != stage, F.lit(REASON_STAGE))
        .when(F.col("function_code").isNull() | F.col("function_name").isNull(), F.lit(REASON_FUNCTION))
        .when(F.col("state").isNull(), F.lit(REASON_STATE))
        .when(F.col("population").isNull(), F.lit(REASON_POPULATION))
        .otherwise(F.lit(INCLUDED))
    )
    rows = ledger.filter((F.col("account_type") == TYPE_FUNCTION) & stage.isin(cfg.committed_stage, cfg.paid_stage))
    rows = rows.select("fiscal_year", stage.alias("stage"), reason.alias("reason"), "entity_id", "amount")
    # Summed per entity first, so that distinct entities are counted without a second copy of the rows.
    per_entity = rows.groupBy("fiscal_year", "stage", "reason", "entity_id").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("amount").alias("amount")
    )
    return per_entity.groupBy("fiscal_year", "stage", "reason").agg(
        F.sum("rows").alias("rows"),
        F.count("entity_id").alias("entities"),
        F.sum("amount").cast(MONEY_SUM).alias("amount"),
    )


def unusual_spending(execution: DataFrame, max_score: float = MAX_SCORE) -> DataFrame:
    """Execution rows whose paid money per inhabitant is far from what others pay for the function that year.

    Distances are taken between logarithms and measured in median distances of the year and function
    code, so neither a common factor nor the unusual rows themselves change the scale. Groups whose median
    distance is 0 have no scale and give no rows.
    """
    group = ["fiscal_year", "function_code"]
    rows = execution.filter("paid_per_capita > 0").select(*EXECUTION_KEYS, "paid_per_capita", F.ln("paid_per_capita").alias("_x"))
    rows = rows.transform(checkpointed)
    sizes = rows.groupBy(*group).agg(F.count(F.lit(1)).alias("rows_compared"))
    typical = exact_median_by(rows, group, "_x", "_m", ["entity_id"]).join(sizes, group)
    rows = rows.join(typical, group).withColumn("_far", F.abs(F.col("_x") - F.col("_m"))).transform(checkpointed)
    spread = exact_median_by(rows, group, "_far", "_d", ["entity_id"]).filter("_d > 0")
    score = F.lit(SCORE_SCALE) * (F.col("_x") - F.col("_m")) / F.col("_d")
    return (
        rows.join(spread, group)
        .withColumn("score", score)
        .filter(F.abs("score") > max_score)
        .select(*EXECUTION_KEYS, "paid_per_capita", F.exp("_m").alias("typical_per_capita"), "score", "rows_compared")
    )
