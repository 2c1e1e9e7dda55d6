"""Help for auditors: samples drawn in proportion to money, and amounts whose last digits look invented."""

from __future__ import annotations

from collections.abc import Iterator
from math import erfc, exp, pi, sqrt

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orcaspark.config import DEFAULT_ANALYSIS, AnalysisConfig
from orcaspark.operators.ordering import row_number_by
from orcaspark.schema import TYPE_FUNCTION

SAMPLE_ROWS = 200
SAMPLED = ["fiscal_year", "institution", "entity_id", "state", "account", "account_id", "amount"]

MIN_AMOUNTS = 50
MAX_FALSE_ALARMS = 0.01
SMALLEST_P = 1e-9
BLOCK = 10_000  # positions whose minimum is taken together


def audit_sample(ledger: DataFrame, seed: int = 0, rows: int = SAMPLE_ROWS, cfg: AnalysisConfig = DEFAULT_ANALYSIS) -> DataFrame:
    """A sample of each year's paid function-level rows, in proportion to their money.

    Each row has the priority amount / u, with its own random u between 0 and 1, and the highest priorities are drawn.
    ``threshold`` is the highest one left out; ``estimate``, the greater of amount and threshold, adds up to
    the year's money on average. u depends on the seed and the row alone, so reruns agree; of repeated rows
    each has its own.
    """
    paid = ledger.filter((F.col("account_type") == TYPE_FUNCTION) & (F.col("stage") == cfg.paid_stage) & (F.col("amount") > 0))
    paid = paid.groupBy(*SAMPLED).agg(F.count(F.lit(1)).cast("int").alias("copies"))
    paid = paid.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    u = (F.pmod(F.xxhash64(F.lit(seed), *SAMPLED, "copy"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    paid = paid.withColumn("priority", F.col("amount").cast("double") / u)
    # Tasks keep only their own first rows of each year before any are gathered.
    of_year = Window.partitionBy("fiscal_year")
    ranked = paid.withColumn("place", F.row_number().over(of_year.orderBy(F.col("priority").desc(), *SAMPLED))).filter(F.col("place") <= rows + 1)
    last = F.max(F.when(F.col("place") > rows, F.col("priority"))).over(of_year)
    ranked = ranked.withColumn("threshold", F.coalesce(last, F.lit(0.0))).filter(F.col("place") <= rows)
    return ranked.select(*SAMPLED, "threshold", F.greatest(F.col("amount").cast("double"), "threshold").alias("estimate"))


def chance_of_digits(statistic: float) -> float:
    """Probability that a chi-square variable with nine degrees of freedom exceeds ``statistic``."""
    x = statistic
    return erfc(sqrt(x / 2)) + sqrt(2 * x / pi) * exp(-x / 2) * (1 + x / 3 + x**2 / 15 + x**3 / 105)


def _adjusted(tested: DataFrame) -> DataFrame:
    """``tested(entity_id, p)`` with the p-value that controls the share of false alarms among all alarms."""
    placed = row_number_by(tested, [], [F.col("p"), F.col("entity_id")], "place")
    scaled = placed.withColumns({"scaled": placed.count() * F.col("p") / F.col("place"), "block": F.floor(F.col("place") / BLOCK)})
    # The smallest value from each place on: that of later blocks, and that within the block.
    blocks = scaled.groupBy("block").agg(F.min("scaled").alias("least"))
    after = Window.orderBy("block").rowsBetween(1, Window.unboundedFollowing)
    blocks = blocks.select("block", F.min("least").over(after).alias("later"))
    onward = Window.partitionBy("block").orderBy("place").rowsBetween(0, Window.unboundedFollowing)
    found = scaled.join(blocks, "block").withColumn("adjusted_p", F.least(F.min("scaled").over(onward), "later"))
    return found.select("entity_id", F.when(F.col("adjusted_p") >= SMALLEST_P, F.col("adjusted_p")).otherwise(0.0).alias("adjusted_p"))


def invented_amounts(ledger: DataFrame) -> DataFrame:
    """Entities whose amounts end in digits that real amounts would hardly end in.

    The last digits of an entity's different amounts, year by year, should be about even. ``suspicious`` marks
    entities for which they are not; at most one in a hundred of those marked is so by chance. Entities with
    few amounts are not tested.
    """
    amounts = ledger.select("entity_id", "fiscal_year", F.abs("amount").alias("amount")).distinct()
    digit = F.when(F.col("amount") != 0, F.pmod((F.col("amount") * 100).cast("long"), F.lit(10)))
    digits = amounts.groupBy("entity_id").agg(F.count(digit).alias("amounts"), *[F.count_if(digit == d).alias(f"d{d}") for d in range(10)])
    even = F.col("amounts") / 10
    distance = sum(((F.col(f"d{d}") - even) ** 2 for d in range(10)), F.lit(0.0)) / even
    digits = digits.select("entity_id", "amounts", F.when(F.col("amounts") >= MIN_AMOUNTS, distance).alias("statistic"))

    def test(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            yield pd.DataFrame({"entity_id": rows["entity_id"], "p": rows["statistic"].map(chance_of_digits)})

    tested = digits.filter("statistic is not null").select("entity_id", "statistic").mapInPandas(test, "entity_id string, p double")
    found = digits.join(_adjusted(tested), "entity_id", "left")
    return found.withColumn("suspicious", F.coalesce(F.col("adjusted_p") <= MAX_FALSE_ALARMS, F.lit(False)))
