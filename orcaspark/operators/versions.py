"""Which version of each report was in force at the end of every month, and what it said."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orcaspark.config import DEFAULT_ANALYSIS, DEFAULT_LAYOUT, AnalysisConfig, LakeLayout
from orcaspark.functions.accounts import label_columns
from orcaspark.operators.execution import stage_sums
from orcaspark.operators.ingest import report_checks
from orcaspark.schema import MONEY_SUM, TYPE_FUNCTION
from orcaspark.session import stored
from orcaspark.sources.archives import archive_manifest, archive_report_lines, archive_summary
from orcaspark.sources.landed import report_rows


def usable_archives(archives: DataFrame, layout: LakeLayout = DEFAULT_LAYOUT) -> DataFrame:
    """(path, target, modification_time) of archives in a year folder that hold one valid report."""
    found = archive_manifest(archives, layout).filter("year_ok and target is not null")
    good = report_checks(archive_summary(archives, layout)).filter("_report_ok")
    return found.join(good, F.col("path") == F.col("_rpath"), "left_semi").select("path", "target", "modification_time")


def versions_by_month(usable: DataFrame) -> DataFrame:
    """(month, target, path, versions): the last archive of each target that arrived before the month's end.

    Months run from the first arrival of all to the last. A target has null for ``path`` until its first archive
    arrives. Each version is turned into the months it was in force, so nothing is searched month by month.
    """
    month = F.trunc("modification_time", "month").alias("month")
    arrived = usable.groupBy("target", month).agg(
        F.max_by("path", F.struct("modification_time", "path")).alias("path"), F.count(F.lit(1)).alias("arrived")
    )
    range_of_all = arrived.agg(F.min("month").alias("first"), F.max("month").alias("last")).first()
    first, last = F.lit(range_of_all["first"]).cast("date"), F.lit(range_of_all["last"]).cast("date")
    of_target = Window.partitionBy("target").orderBy("month")  # a handful of restatements
    in_force = arrived.select(
        "target",
        "path",
        F.sum("arrived").over(of_target).alias("versions"),
        F.col("month").alias("since"),
        F.coalesce(F.add_months(F.lead("month").over(of_target), -1), last).alias("until"),
    )
    start = arrived.groupBy("target").agg(F.min("month").alias("month")).filter(F.col("month") > first)
    before = start.select(
        "target", F.lit(None).cast("string").alias("path"), F.lit(0).cast("long").alias("versions"), first.alias("since"), F.add_months("month", -1).alias("until")
    )
    months = F.explode(F.sequence("since", "until", F.expr("interval 1 month"))).alias("month")
    return in_force.unionByName(before).select(months, "target", "path", "versions")


def reports_as_known(archives: DataFrame, cfg: AnalysisConfig = DEFAULT_ANALYSIS, layout: LakeLayout = DEFAULT_LAYOUT) -> DataFrame:
    """For every month and target: the report then in force, and its function-level committed and paid money.

    Only archives that were in force at the end of some month are unpacked. Without usable archives there
    are no months.
    """
    months = stored(versions_by_month(stored(usable_archives(archives, layout), "usable-archives")), "report-versions")
    chosen = archives.join(months.filter("path is not null").select("path").distinct(), "path", "left_semi")
    rows = report_rows(archive_report_lines(chosen, layout)).withColumn("account_type", label_columns(F.col("account"))["account_type"])
    sums = stage_sums(rows.filter(F.col("account_type") == TYPE_FUNCTION), ["source_path"], cfg)
    found = months.join(stored(sums, "report-sums"), F.col("path") == F.col("source_path"), "left")
    money = [F.when(F.col("path").isNotNull(), F.coalesce(c, F.lit(0))).cast(MONEY_SUM).alias(c) for c in ("committed", "paid")]
    return found.select("month", "target", "path", "versions", *money)
