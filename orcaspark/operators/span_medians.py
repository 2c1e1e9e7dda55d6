"""Peer medians over any span of years, from one stored summary per year and function.

A summary is a quantile sketch: sketches of several years merge into that of all their rows, so a span
needs no second look at the ledger, and a new year only adds its own summaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orcaspark.config import DEFAULT_ANALYSIS, AnalysisConfig

SKETCH_SIZE = 1000  # keeps the rank error well below one in a hundred
VALUES = {"rate": "median_rate", "paid_per_capita": "median_per_capita"}


def write_summaries(execution: DataFrame, path: str, cfg: AnalysisConfig = DEFAULT_ANALYSIS) -> None:
    """Summarise the peers' rows per year and function; years that ``execution`` lacks stay at ``path`` as they are."""
    peers = execution.filter(F.col("entity_id") != cfg.focus_entity)
    summaries = peers.groupBy("fiscal_year", "function_name").agg(
        F.count(F.lit(1)).alias("peers"),
        *[F.count(v).alias(f"{v}_count") for v in VALUES],
        *[F.kll_sketch_agg_double(v, SKETCH_SIZE).alias(v) for v in VALUES],
    )
    writer = summaries.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("fiscal_year").parquet(path)


def medians_of_spans(spark: SparkSession, path: str) -> DataFrame:
    """For every span between two years of the summaries and every function in it: peers and their medians."""
    summaries = spark.read.parquet(path)
    years = F.array(*[F.lit(r[0]) for r in summaries.select("fiscal_year").distinct().orderBy("fiscal_year").collect()])
    year = F.col("fiscal_year")
    spans = summaries.withColumn("first_year", F.explode(F.filter(years, lambda y: y <= year)))
    spans = spans.withColumn("last_year", F.explode(F.filter(years, lambda y: y >= year)))
    merged = spans.groupBy("first_year", "last_year", "function_name").agg(
        F.sum("peers").alias("peers"),
        *[F.sum(f"{v}_count").alias(f"{v}_count") for v in VALUES],
        *[F.kll_merge_agg_double(F.when(F.col(f"{v}_count") > 0, F.col(v)), SKETCH_SIZE).alias(v) for v in VALUES],
    )
    median = lambda v: F.when(F.col(f"{v}_count") > 0, F.kll_sketch_get_quantile_double(v, F.lit(0.5)))
    return merged.select("first_year", "last_year", "function_name", "peers", *[median(v).alias(name) for v, name in VALUES.items()])
