"""Committed and paid money pooled in other ways: at every level, over the years, and balanced with its parts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orcaspark.config import DEFAULT_ANALYSIS, AnalysisConfig
from orcaspark.functions.numbers import ratio_if_positive
from orcaspark.operators.execution import stage_sums
from orcaspark.schema import MONEY_SUM, TYPE_FUNCTION, TYPE_RESIDUAL, TYPE_SUBFUNCTION

LEVELS = {"by_year": "fiscal_year", "by_state": "state", "by_function": "function_code"}

# Part of a function's money that an entity is assumed to spread over accounts it does not report.
ASSUMED_SHARE = 0.01
TOLERANCE = 1e-9


def totals_at_every_level(ledger: DataFrame, cfg: AnalysisConfig = DEFAULT_ANALYSIS) -> DataFrame:
    """Committed and paid money for every combination of year, state and function, down to the overall total.

    The by_ columns tell a total from a missing state or function. Rows are summed per entity once, and
    all eight levels are computed from those sums.
    """
    rows = ledger.filter((F.col("account_type") == TYPE_FUNCTION) & F.col("stage").isin(cfg.committed_stage, cfg.paid_stage))
    sums = stage_sums(rows, [*LEVELS.values(), "entity_id"], cfg)
    cube = sums.cube(*LEVELS.values()).agg(
        *[(F.grouping(column) == 0).alias(name) for name, column in LEVELS.items()],
        F.sum("committed").cast(MONEY_SUM).alias("committed"),
        F.sum("paid").cast(MONEY_SUM).alias("paid"),
        F.count_distinct("entity_id").alias("entities"),
    )
    # Without any row there is no total either.
    rate = ratio_if_positive(F.col("paid"), F.col("committed")).alias("rate")
    return cube.filter("entities > 0").select(*LEVELS, *LEVELS.values(), "committed", "paid", rate, "entities")


def rate_change_causes(execution: DataFrame, cfg: AnalysisConfig = DEFAULT_ANALYSIS) -> DataFrame:
    """Each function's part in the change of the overall execution rate since the year before, in percentage points.

    rate_points: it paid a different share of its committed money. mix_points: its weight in all committed
    money changed. Over a year's functions both add up to the change of the overall rate.
    """
    years = execution.filter(F.col("fiscal_year").isin(*cfg.complete_years)).groupBy("fiscal_year", "function_code")
    years = years.agg(F.sum("committed").cast("double").alias("c"), F.sum("paid").cast("double").alias("p"))
    of_year = Window.partitionBy("fiscal_year")  # as many rows as there are functions
    years = years.withColumns({"all_c": F.sum("c").over(of_year), "all_p": F.sum("p").over(of_year)}).filter("all_c > 0")
    money = F.struct("c", "p")
    later = years.select("fiscal_year", "function_code", "all_c", "all_p", money.alias("now"), F.lit(None).cast("struct<c:double,p:double>").alias("then"))
    earlier = years.select(F.col("fiscal_year") + 1, "function_code", "all_c", "all_p", F.lit(None).cast("struct<c:double,p:double>"), money)
    total = lambda side, name: F.max(F.when(F.col(side).isNotNull(), F.col(name))).over(of_year)
    both = later.union(earlier)
    both = both.withColumns({f"{side}_{name}": total(side, name) for side in ("now", "then") for name in ("all_c", "all_p")})
    side = lambda name, part: F.coalesce(F.max(f"{name}.{part}"), F.lit(0.0)).alias(f"{name}_{part}")
    pairs = both.filter("now_all_c is not null and then_all_c is not null").groupBy(
        "fiscal_year", "function_code", "now_all_c", "now_all_p", "then_all_c", "then_all_p"
    )
    pairs = pairs.agg(side("now", "c"), side("now", "p"), side("then", "c"), side("then", "p"))
    weights = [F.col(f"{s}_c") / F.col(f"{s}_all_c") for s in ("now", "then")]
    shares = [F.col(f"{s}_p") / F.col(f"{s}_all_c") for s in ("now", "then")]
    overall = (F.col("now_all_p") / F.col("now_all_c") + F.col("then_all_p") / F.col("then_all_c")) / 2
    change = F.try_divide("now_p", "now_c") - F.try_divide("then_p", "then_c")
    rate = F.when((F.col("now_c") > 0) & (F.col("then_c") > 0), 100 * (weights[0] + weights[1]) / 2 * change).otherwise(0.0)
    mix = 100 * (shares[0] - shares[1] - overall * (weights[0] - weights[1])) - F.col("rate_points")
    return pairs.withColumn("rate_points", rate).select("fiscal_year", "function_code", "rate_points", mix.alias("mix_points"))


def balanced(reported: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Scale a matrix by rows and columns until rows sum to ``rows`` and columns keep their share of all money.

    ``reported`` holds an entity per row and an account per column, each with money in it. Returns the result and
    the column shares. The last step fits the rows, and is reached once it moves no column any more.
    """
    share = reported.sum(axis=0) / reported.sum()
    start = reported + ASSUMED_SHARE * rows[:, None] * share
    columns = share * rows.sum()
    by_column = np.ones(len(share))
    while True:
        by_row = rows / (start @ by_column)
        found = start * by_column * by_row[:, None]
        off = columns / found.sum(axis=0)
        if np.abs(off - 1).max() < TOLERANCE:
            return found, share
        by_column *= off


def balanced_subfunctions(ledger: DataFrame, cfg: AnalysisConfig = DEFAULT_ANALYSIS) -> DataFrame:
    """Paid subfunction money, adjusted to add up to each entity's function row and to the state's share per account.

    A year's functions of one state are balanced in one task: one number per entity and account, so the
    size is bounded by the state's municipalities, however many ledger rows they have.
    """
    keys = ["fiscal_year", "state", "function_code"]
    rows = ledger.filter((F.col("stage") == cfg.paid_stage) & F.col("account_type").isin(TYPE_FUNCTION, TYPE_SUBFUNCTION, TYPE_RESIDUAL))
    rows = rows.filter("state is not null and function_code is not null")
    own = F.col("account_type") == TYPE_FUNCTION
    rows = rows.filter(own | F.col("account_code").isNotNull())
    account = F.when(~own, F.col("account_code")).alias("account_code")
    # Whole cents, so that numpy keeps reported sums exact.
    sums = rows.groupBy(*keys, "entity_id", account).agg((F.sum("amount") * 100).cast("long").alias("cents"))

    def balance(table: pa.Table) -> pa.Table:
        frame = table.to_pandas()
        out = []
        for code, part in frame.groupby("function_code"):
            whole = part[part["account_code"].isna() & (part["cents"] > 0)].set_index("entity_id")["cents"]
            children = part[part["account_code"].notna() & part["entity_id"].isin(whole.index)]
            cents = children.pivot(index="entity_id", columns="account_code", values="cents").reindex(whole.index).fillna(0)
            cents = cents.clip(lower=0).astype("int64")
            cents = cents.loc[:, cents.sum() > 0]
            if not cents.size:
                continue
            values, _ = balanced(cents.to_numpy() / 100, whole.to_numpy() / 100)
            entities, accounts = np.repeat(cents.index, cents.shape[1]), np.tile(cents.columns, len(cents))
            out.append((np.full(len(entities), code, object), entities, accounts, cents.to_numpy().ravel(), values.ravel()))
        names = ["function_code", "entity_id", "account_code", "cents", "balanced"]
        columns = [np.concatenate(c) for c in zip(*out)] if out else [np.array([])] * 5
        kinds = [pa.string(), pa.string(), pa.string(), pa.int64(), pa.float64()]
        found = {n: pa.array(c, k) for n, c, k in zip(names, columns, kinds)}
        first = [pa.array([frame[k].iloc[0]] * len(columns[0]), t) for k, t in (("fiscal_year", pa.int32()), ("state", pa.string()))]
        return pa.table({"fiscal_year": first[0], "state": first[1], **found})

    schema = "fiscal_year int, state string, function_code string, entity_id string, account_code string, cents long, balanced double"
    found = sums.groupBy("fiscal_year", "state").applyInArrow(balance, schema)
    reported = (F.col("cents").cast("decimal(26,0)") / 100).cast(MONEY_SUM).alias("reported")
    return found.select(*keys, "entity_id", "account_code", reported, "balanced")
