"""The corpus queries: each applies one operator to a whole table under ``tables_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orcaspark.llm import (
    decontamination,
    html_text,
    jaccard_join,
    language,
    licences,
    line_dedup,
    mixing,
    quality_rules,
    warc,
)
from orcaspark.session import checkpointed, scratch_path


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of weighted sources takes."""
    docs = _table(spark, tables_dir, "documents")
    sizes = checkpointed(docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size")))
    taken = (F.col("copies") * F.col("size")).alias("taken")
    return mixing.with_copies(sizes).select("doc_id", "size", "source_size", "target", taken, "source")


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures of each document, and whether it and its host pass."""
    found = quality_rules.judged(_table(spark, tables_dir, "documents"))
    return found.select("doc_id", *quality_rules.MEASURES, "base_failed", "kept", "source", "host_rate")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, learned from three quarters of the labelled ones."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2
    model = language.train(docs.filter(~held_out))
    found = language.with_language(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's group of near duplicates, named by the smallest id in it."""
    return jaccard_join.jaccard_components(_table(spark, tables_dir, "documents"))


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document that also stand in benchmark items, and which items."""
    hits = decontamination.document_hits(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    return hits.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to deduplicated web archives and list the records read back from them."""
    path = scratch_path(spark, "archives")
    warc.write_archives(_table(spark, tables_dir, "pages"), path)
    return warc.read_archives(spark, path).drop("html").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of each web page."""
    return html_text.main_text(_table(spark, tables_dir, "pages"))


def licence_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that each document states or quotes."""
    return licences.scanned(_table(spark, tables_dir, "documents"))


def line_deduplicated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of each document, how many are dropped because ten or more documents hold them, and a digest of the rest."""
    found = line_dedup.without_repeated_lines(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
