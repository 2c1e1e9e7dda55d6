"""Archive ingest as archives arrive: each micro-batch is one ingest pass in arrival order.

Within a batch, archives of one target are taken by modification time (path breaks ties);
across batches, later arrivals see what earlier ones landed. Every batch first stores its
status table under ``batch_id=<n>``, then lands its targets, then leaves a marker file. A batch
replayed after a stop reuses its stored statuses instead of recomputing them against text it
may already have landed, and landing is an idempotent per-target replacement, so nothing is
landed twice and the statuses equal those of an uninterrupted run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orcaspark.config import DEFAULT_LAYOUT, LakeLayout
from orcaspark.operators import ingest as ing
from orcaspark.session import checkpointed, hadoop_fs

DONE_MARKER = "_LANDED"
STATUS_SCHEMA = "path string, target string, fiscal_year int, status string, lands boolean"


def _exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = hadoop_fs(spark, path)
    return bool(fs.exists(jpath))


def ingest_batch(
    spark: SparkSession, batch: DataFrame, batch_id: int, store: str, status_root: str, layout: LakeLayout = DEFAULT_LAYOUT
) -> None:
    """Process one micro-batch of archives exactly once."""
    folder = f"{status_root}/batch_id={batch_id}"
    if _exists(spark, f"{folder}/{DONE_MARKER}"):
        return
    if _exists(spark, f"{folder}/_SUCCESS"):
        status = spark.read.schema(STATUS_SCHEMA).parquet(folder)
    else:
        status = ing.plan_ingest(
            batch, ing.store_for_archives(spark, store, batch, layout), layout, order=[("modification_time", True)]
        ).transform(checkpointed)
        status.write.mode("overwrite").parquet(folder)
    ing.write_targets(ing.lines_to_land(status, batch, layout), store)
    fs, marker = hadoop_fs(spark, f"{folder}/{DONE_MARKER}")
    fs.create(marker, True).close()


def run_archive_ingest(
    archive_stream: DataFrame,
    store: str,
    status_root: str,
    checkpoint: str,
    layout: LakeLayout = DEFAULT_LAYOUT,
    available_now: bool = True,
):
    """Start (and with ``available_now`` finish) the streaming ingest."""
    spark = archive_stream.sparkSession

    def process(batch: DataFrame, batch_id: int) -> None:
        ingest_batch(spark, batch, batch_id, store, status_root, layout)

    writer = archive_stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def read_statuses(spark: SparkSession, status_root: str) -> DataFrame:
    """All archive statuses written so far."""
    return spark.read.parquet(status_root).select("path", "target", "fiscal_year", "status")
