"""Turn raw documents into a training mix: filter, drop near duplicates and benchmark text, then mix sources.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame; ``run`` writes every result as
Parquet in the shared checkpoint folder and hands it, read again, to the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orcaspark.llm import decontamination, jaccard_join, language, mixing, quality_rules
from orcaspark.session import scratch_path, stored


def pass_quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are too short or repeat themselves, and those of hosts that mostly fail."""
    return quality_rules.kept_documents(docs)


def recognise_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose text is in no language that the labelled ones teach."""
    return language.recognised_documents(docs, language.train(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates: the one with the smallest id, rows without an id last.

    Rows are told apart by a key of their own, so ids may repeat or be missing.
    """
    rows = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    groups = jaccard_join.jaccard_components(rows.select(F.col("_row").alias("doc_id"), "text"))
    members = groups.select(F.col("doc_id").alias("_row"), "component_id").join(rows.select("_row", "doc_id"), "_row")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row"))
    kept = members.groupBy("component_id").agg(first.alias("first")).select("first._row")
    copies = stored(rows.select("_row").join(kept, "_row", "left_anti"), "near-copies")
    # Below the limit the copies' numbers are sent to the texts, not the texts to them.
    copies = F.broadcast(copies) if copies.count() <= jaccard_join.BROADCAST_ROWS else copies
    return rows.join(copies, "_row", "left_anti").select(*docs.columns)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return decontamination.without_benchmark(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The training mix: documents as often as their source's weight asks for."""
    return mixing.mixed_documents(docs)


STAGES = [
    ("quality rules", pass_quality_rules),
    ("language", recognise_language),
    ("near duplicates", drop_near_duplicates),
    ("benchmark text", drop_benchmark_text),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
