"""Archive ingest: decide each archive's fate and land report text per target.

The landed store is a Parquet table of (path, line_no, text) partitioned by ``target``.
Statuses, in the order they apply:

* ``erro`` -- bad year folder.
* ``ignorado`` -- the target already holds a valid report (when this archive is reached), whatever
  the archive holds.
* ``erro`` -- unreadable ZIP, no or several report members, or a report with fewer than four lines
  or a wrong header; nothing lands.
* ``atualizado`` -- the target exists but is invalid; this archive replaces it.
* ``extraído`` -- the target is absent; this archive lands it.

Archives of one target are taken in a given order (path, or arrival). Only the first good
archive of a target can land; once it has, the target is valid and later good archives are
skipped. The plan is materialised before writing because it reads the store it replaces, and
only the landed targets' partitions are rewritten (dynamic partition overwrite), so untouched
targets are never rewritten and a failed job leaves every target whole.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orcaspark.config import DEFAULT_LAYOUT, LakeLayout
from orcaspark.session import checkpointed, path_exists, stored
from orcaspark.sources.archives import archive_manifest, archive_report_lines, archive_summary, read_archive_folder, zip_archives
from orcaspark.sources.folders import qualified, write_reports
from orcaspark.sources.landed import (
    HEADER_LINE,
    HEADER_TEXT,
    file_validity,
    landed_path,
    landed_target,
    read_landed_folder,
)

STATUS_EXTRACTED = "extraído"
STATUS_UPDATED = "atualizado"
STATUS_SKIPPED = "ignorado"
STATUS_ERROR = "erro"
STATUSES = (STATUS_EXTRACTED, STATUS_UPDATED, STATUS_SKIPPED, STATUS_ERROR)

STATUS_COLUMNS = ["path", "target", "fiscal_year", "status"]
STORE_SCHEMA = "path string, line_no int, text string, target string"


def report_checks(summary: DataFrame) -> DataFrame:
    """Per archive: whether it holds one readable report with 4+ lines and the exact header."""
    ok = (
        (F.col("members") == 1)
        & F.coalesce(F.col("lines") >= HEADER_LINE, F.lit(False))
        & F.coalesce(F.col("header") == HEADER_TEXT, F.lit(False))
    )
    return summary.select(F.col("path").alias("_rpath"), ok.alias("_report_ok"))


def target_states(landed: DataFrame, layout: LakeLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Per landed target: it exists, and whether it holds a valid report."""
    contract = file_validity(landed)
    return contract.select(
        landed_target(F.col("path"), layout).alias("_ttarget"), F.col("valid").alias("_tvalid")
    ).groupBy("_ttarget").agg(F.bool_and("_tvalid").alias("_tvalid"))


def plan_ingest(
    archives: DataFrame,
    landed: DataFrame,
    layout: LakeLayout = DEFAULT_LAYOUT,
    order: Sequence[tuple[str, bool]] | None = None,
    force: bool = False,
) -> DataFrame:
    """Status of each '.zip' archive: (path, target, fiscal_year, status, lands).

    ``order`` lists (column, ascending) pairs ranking the archives of one target; path breaks
    ties and is the default. With ``force`` every good archive is written ('extraído') whatever the
    target holds, and the last good archive of a target is the one whose text remains.
    ``lands`` marks the archive whose text is written to its target. Archives whose fate is known
    without their content are not opened.
    """
    states = target_states(landed, layout)
    known = stored(archive_manifest(archives, layout).join(states, F.col("target") == F.col("_ttarget"), "left"), "archive-targets")
    done = F.lit(False) if force else F.coalesce(F.col("_tvalid"), F.lit(False))
    usable = F.col("year_ok") & F.col("target").isNotNull()
    to_open = known.filter(usable & ~done).select("path")
    opened = report_checks(archive_summary(archives.join(to_open, "path", "left_semi"), layout))
    checked = known.join(opened, F.col("path") == F.col("_rpath"), "left").withColumn("_good", F.coalesce("_report_ok", F.lit(False)))
    # Archives of one target folder are a handful of restatements, so a window ranks them.
    of_target = Window.partitionBy("target")
    by_arrival = of_target.orderBy(*[F.col(c).asc() if up else F.col(c).desc() for c, up in [*(order or []), ("path", True)]])
    good_place = F.when(F.col("_good"), F.col("_place"))
    ranked = checked.withColumn("_place", F.row_number().over(by_arrival)).withColumns(
        {"_first_good": F.min(good_place).over(of_target), "_last_good": F.max(good_place).over(of_target)}
    )
    if force:
        status = F.when(F.col("_good"), F.lit(STATUS_EXTRACTED)).otherwise(F.lit(STATUS_ERROR))
        lands = F.col("_good") & (F.col("_place") == F.col("_last_good"))
    else:
        status = (
            F.when(~usable, F.lit(STATUS_ERROR))
            .when(done | F.coalesce(F.col("_first_good") < F.col("_place"), F.lit(False)), F.lit(STATUS_SKIPPED))
            .when(~F.col("_good"), F.lit(STATUS_ERROR))
            .when(F.col("_ttarget").isNotNull(), F.lit(STATUS_UPDATED))
            .otherwise(F.lit(STATUS_EXTRACTED))
        )
        lands = status.isin(STATUS_EXTRACTED, STATUS_UPDATED)
    return ranked.select("path", "target", "fiscal_year", status.alias("status"), lands.alias("lands"))


def lines_to_land(status: DataFrame, archives: DataFrame, layout: LakeLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Landed rows (target, path, line_no, text) of the archives marked ``lands``.

    Only those archives are unpacked: the landing list (one row per archive) is joined to the
    archives before any content is read.
    """
    landing = (status.filter(F.col("lands")).select(F.col("path").alias("_apath"), "target"))
    chosen = archives.join(landing, F.col("path") == F.col("_apath")).select("path", "modification_time", "length", "content")
    lines = archive_report_lines(chosen, layout)
    targets = landing.select(F.col("_apath").alias("_lpath"), F.col("target"))
    joined = lines.join(targets, F.col("path") == F.col("_lpath"))
    return joined.select("target", landed_path(F.col("target"), layout).alias("path"), "line_no", "text")


def import_landed(landed: DataFrame, store: str, layout: LakeLayout = DEFAULT_LAYOUT) -> None:
    """Write existing landed lines into a new store partitioned by target."""
    (
        landed.withColumn("target", landed_target(F.col("path"), layout))
        .select("target", "path", "line_no", "text")
        .write.mode("errorifexists")
        .partitionBy("target")
        .parquet(store)
    )


def read_store(spark: SparkSession, store: str) -> DataFrame:
    """Landed lines of a store as (path, line_no, text)."""
    return spark.read.schema(STORE_SCHEMA).parquet(store).select("path", "line_no", "text")


def store_for_archives(spark: SparkSession, store: str, archives: DataFrame, layout: LakeLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Landed lines of only the targets the given archives address.

    The semi-join is on the store's partition column, so dynamic partition pruning reads just
    those targets' folders: an ingest pass costs what its archives touch, not the whole store.
    """
    wanted = archive_manifest(archives, layout).select(F.col("target").alias("_want")).distinct()
    lines = spark.read.schema(STORE_SCHEMA).parquet(store)
    return lines.join(wanted, F.col("target") == F.col("_want"), "left_semi").select("path", "line_no", "text")


def write_targets(lines: DataFrame, store: str) -> None:
    """Replace exactly the targets present in ``lines``, leaving all other targets as they are."""
    (
        lines.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("target")
        .parquet(store)
    )


def run_ingest(
    spark: SparkSession,
    archives: DataFrame,
    store: str,
    layout: LakeLayout = DEFAULT_LAYOUT,
    order: Sequence[tuple[str, bool]] | None = None,
    force: bool = False,
) -> DataFrame:
    """One ingest pass over ``archives`` against the landed ``store``; returns the statuses.

    The status table is checkpointed first (it reads the store), then the landed targets are
    written in one job. The result has the four status columns.
    """
    landed = store_for_archives(spark, store, archives, layout)
    status = plan_ingest(archives, landed, layout, order, force).transform(checkpointed)
    write_targets(lines_to_land(status, archives, layout), store)
    return status.select(*STATUS_COLUMNS)


def land_folder(
    spark: SparkSession, source: str, target: str, overwrite: bool = False, layout: LakeLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Land the archives under folder ``source`` as one text file per target folder under ``target``.

    Returns the status columns and ``lands``, true for the archive whose report was written. Without
    ``overwrite``, targets that hold a valid report are skipped. A source folder that is missing or holds
    no ZIP raises.
    """
    if not path_exists(spark, source):
        raise FileNotFoundError(source)
    here = replace(layout, archive_root=qualified(spark, source), landed_root=qualified(spark, target))
    archives = read_archive_folder(spark, source)
    if zip_archives(archives).select("path").limit(1).count() == 0:
        raise FileNotFoundError(f"no ZIP archives under {source}")
    if not overwrite and path_exists(spark, target):
        landed = read_landed_folder(spark, target, layout.landed_file)
    else:
        landed = spark.createDataFrame([], "path string, line_no int, text string")
    status = plan_ingest(archives, landed, here, force=overwrite).transform(checkpointed)
    write_reports(archives.join(status.filter("lands").select("path", "target"), "path"), here.landed_root, layout)
    return status


def status_counts(status: DataFrame) -> DataFrame:
    """Archives per status, with every status present."""
    spark = status.sparkSession
    every = spark.createDataFrame([(s,) for s in STATUSES], "status string")
    counts = status.groupBy(F.col("status").alias("_s")).agg(F.count(F.lit(1)).alias("_n"))
    return every.join(counts, F.col("status") == F.col("_s"), "left").select(
        "status", F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("archives")
    )
