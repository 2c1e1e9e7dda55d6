"""The report bundle and the end-to-end chain.

The bundle computes the execution table once, checkpoints it, derives five reports from it and
writes each as one locale text file. The chain runs ingest, consolidation, validation and the
bundle in order and stops at the first stage that fails, reporting every stage it ran.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orcaspark.config import DEFAULT_ANALYSIS, DEFAULT_LAYOUT, DEFAULT_QUALITY, AnalysisConfig, LakeLayout, QualityConfig
from orcaspark.operators import consolidate as co
from orcaspark.operators import execution as ex
from orcaspark.operators import ingest as ing
from orcaspark.operators import peers as pe
from orcaspark.operators import quality as q
from orcaspark.operators import subfunctions as sf
from orcaspark.session import checkpointed
from orcaspark.sources.sinks import report_header, report_lines, write_single_text_file


def bundle_reports(ledger: DataFrame, execution: DataFrame, cfg: AnalysisConfig) -> dict[str, tuple[DataFrame, list[Column]]]:
    """The five written reports with the order of their lines."""
    return {
        "entity_ranking": (ex.entity_ranking(execution, cfg), [F.col("rate_rank").asc()]),
        "function_ranking": (ex.function_ranking(execution, cfg), [F.col("lowest_rate_rank").asc()]),
        "focus_vs_peers": (pe.focus_vs_peers(execution, cfg), [F.col("entity_name").asc(), F.col("fiscal_year").asc()]),
        "focus_scorecard": (pe.focus_scorecard(execution, cfg), [F.col("function_code").asc()]),
        "subfunction_share": (
            sf.subfunction_share(ledger, execution, cfg),
            [F.col("function_name").asc(), F.col("paid").desc()],
        ),
    }


def write_report(df: DataFrame, order: list[Column], path: str) -> int:
    """Write one report as a locale text file; ties in ``order`` fall back to the line text.

    The report lines are checkpointed first, so writing and counting them compute the report
    once (reports hold one row per entity or function).
    """
    lines = report_lines(df).transform(checkpointed)
    return write_single_text_file(lines, [*order, F.col("text").asc()], report_header(df.columns), path)


def report_bundle(ledger: DataFrame, output_dir: str, cfg: AnalysisConfig = DEFAULT_ANALYSIS) -> DataFrame:
    """Write the five reports into ``output_dir``; return (report, file, rows)."""
    spark = ledger.sparkSession
    execution = ex.function_execution(ledger, cfg).transform(checkpointed)
    manifest = []
    for name, (df, order) in bundle_reports(ledger, execution, cfg).items():
        file_name = f"{name}.csv"
        rows = write_report(df, order, f"{output_dir.rstrip('/')}/{file_name}")
        manifest.append((name, file_name, rows))
    return spark.createDataFrame(manifest, "report string, file string, rows bigint")


@dataclass(frozen=True)
class StageResult:
    step: int
    stage: str
    passed: bool
    detail: str


def reproduce_all(
    spark: SparkSession,
    archives: DataFrame,
    landed: DataFrame,
    dictionary: DataFrame,
    registry: DataFrame,
    workdir: str,
    analysis: AnalysisConfig = DEFAULT_ANALYSIS,
    quality: QualityConfig = DEFAULT_QUALITY,
    layout: LakeLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Ingest, consolidate, validate and report under ``workdir``; stop at the first failure."""
    results: list[StageResult] = []
    root = workdir.rstrip("/")

    store = f"{root}/landed"
    ing.import_landed(landed, store, layout)
    status = ing.run_ingest(spark, archives, store, layout)
    counts = {r["status"]: r["archives"] for r in ing.status_counts(status).collect()}
    results.append(StageResult(1, "ingest", True, ", ".join(f"{k}={v}" for k, v in counts.items())))

    ledger_path = f"{root}/ledger.parquet"
    try:
        co.consolidate(ing.read_store(spark, store), dictionary, ledger_path)
        ledger = co.read_written_ledger(spark, ledger_path)
        results.append(StageResult(2, "consolidate", True, f"rows={ledger.count()}"))
    except co.ClassificationError as err:
        results.append(StageResult(2, "consolidate", False, str(err)))
        ledger = None

    if ledger is not None:
        checks = q.validation_suite(ledger, registry, quality)
        failed = [c for c in checks if not c.passed]
        detail = f"{failed[0].check} failed ({failed[0].violations})" if failed else f"{len(checks)} checks passed"
        results.append(StageResult(3, "validate", not failed, detail))
        if not failed:
            manifest = report_bundle(ledger, f"{root}/reports", analysis)
            written = manifest.agg(F.sum("rows")).first()[0]
            results.append(StageResult(4, "report_bundle", True, f"lines={written}"))

    return spark.createDataFrame(
        [(r.step, r.stage, r.passed, r.detail) for r in results], "step int, stage string, passed boolean, detail string"
    )
