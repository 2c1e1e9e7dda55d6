"""The execution table kept current while ledger rows arrive as a stream.

Committed and paid sums per execution key live in the streaming state store, checkpointed with
the query, so a restart resumes from saved progress and counts no row twice. Each micro-batch
emits only the keys it changed (update mode) into its own folder, ``batch_id=<n>``. A replayed
batch carries the same rows, so a batch whose folder is complete is skipped and only an
incomplete attempt is written again; the output is exactly once. Readers take, per key, the
row of the latest batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orcaspark.config import DEFAULT_ANALYSIS, AnalysisConfig
from orcaspark.operators.execution import function_rows, stage_sums, with_execution_metrics
from orcaspark.schema import EXECUTION_KEYS
from orcaspark.session import hadoop_fs

STREAM_COLUMNS = [
    "fiscal_year",
    "institution",
    "entity_id",
    "state",
    "population",
    "function_code",
    "function_name",
    "committed",
    "paid",
    "rate",
    "rate_pct",
    "unpaid",
    "paid_per_capita",
    "is_partial_year",
]


def running_sums(ledger_stream: DataFrame, cfg: AnalysisConfig = DEFAULT_ANALYSIS) -> DataFrame:
    """Streaming committed and paid sums per execution key."""
    return stage_sums(function_rows(ledger_stream, cfg), EXECUTION_KEYS, cfg)


def run_execution_totals(
    ledger_stream: DataFrame,
    output: str,
    checkpoint: str,
    cfg: AnalysisConfig = DEFAULT_ANALYSIS,
    available_now: bool = True,
):
    """Start (and with ``available_now`` finish) the streaming aggregation into ``output``."""

    spark = ledger_stream.sparkSession

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        folder = f"{output}/batch_id={batch_id}"
        fs, done = hadoop_fs(spark, f"{folder}/_SUCCESS")
        if fs.exists(done):
            return
        batch.write.mode("overwrite").parquet(folder)

    writer = (
        running_sums(ledger_stream, cfg)
        .writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def read_execution_totals(spark: SparkSession, output: str, cfg: AnalysisConfig = DEFAULT_ANALYSIS) -> DataFrame:
    """The current execution table: per key, the sums of the latest batch that touched it."""
    updates = spark.read.parquet(output)
    last = updates.groupBy(*[F.col(k).alias(f"_l_{k}") for k in EXECUTION_KEYS]).agg(F.max("batch_id").alias("_last"))
    cond = [F.col(k) == F.col(f"_l_{k}") for k in EXECUTION_KEYS] + [F.col("batch_id") == F.col("_last")]
    sums = updates.join(last, cond).select(*EXECUTION_KEYS, "committed", "paid")
    return with_execution_metrics(sums, cfg).select(*STREAM_COLUMNS)
