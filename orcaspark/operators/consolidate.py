"""Consolidation: landed report text to the classified 16-column ledger, and year upserts.

The gate runs before anything reaches the ledger: if a label is unclassified, or a
function-level or child row has no function name, the job raises and names the offending
labels. The ledger is written as Parquet partitioned by ``fiscal_year``.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orcaspark.operators.accounts import classify_rows
from orcaspark.session import checkpointed, hadoop_fs, path_exists
from orcaspark.schema import FUNCTION_LEVELS, LEDGER_COLUMNS, LEDGER_SCHEMA, MONEY_SUM, TYPE_UNCLASSIFIED
from orcaspark.sources.landed import clean_report_rows, header_contract, parse_failures
from orcaspark.sources.sinks import read_csv, write_csv

# Offending labels quoted in the text of a gate failure; the error's ``labels`` holds all of them.
QUOTED_LABELS = 20


class ClassificationError(RuntimeError):
    """Raised when rows carry unclassified or unnamed labels; ``labels`` lists every one of them."""

    def __init__(self, message: str, labels: DataFrame):
        super().__init__(message)
        self.labels = labels


def ledger_format(path: str) -> str:
    """``parquet`` or ``csv``, by the suffix of a ledger's path; any other suffix raises."""
    suffix = path.rstrip("/").rsplit("/", 1)[-1].lower().rpartition(".")[2]
    if suffix not in ("parquet", "csv"):
        raise ValueError(f"a ledger's path ends in .parquet or .csv: {path}")
    return suffix


def classified_rows(landed: DataFrame, dictionary: DataFrame, missing: Sequence[str] = ()) -> DataFrame:
    """Clean report rows of valid landed files, classified, in ledger column order."""
    rows = clean_report_rows(landed, missing)
    return classify_rows(rows, dictionary).select(*LEDGER_COLUMNS)


def gate_failures(ledger_rows: DataFrame) -> DataFrame:
    """Rows that block consolidation: unclassified, or a function level without a name."""
    bad = (F.col("account_type") == TYPE_UNCLASSIFIED) | (
        F.col("account_type").isin(*FUNCTION_LEVELS) & F.col("function_name").isNull()
    )
    return ledger_rows.filter(bad)


def check_gate(ledger_rows: DataFrame) -> None:
    """Raise ``ClassificationError``, with all offending (account_type, account) labels, if there are any."""
    labels = gate_failures(ledger_rows).select("account_type", "account").distinct()
    quoted = labels.orderBy("account_type", "account").limit(QUOTED_LABELS + 1).collect()
    if quoted:
        names = ", ".join(f"{r['account_type']}: {r['account']!r}" for r in quoted[:QUOTED_LABELS])
        more = " and more" if len(quoted) > QUOTED_LABELS else ""
        raise ClassificationError(f"labels not classified or without a function name: {names}{more}", labels)


@dataclass(frozen=True)
class ConsolidationResult:
    """The written ledger (None after a dry run), the files left out and the lines set aside."""

    ledger: DataFrame | None
    invalid_files: DataFrame
    quarantined_lines: DataFrame


def consolidate(
    landed: DataFrame, dictionary: DataFrame, output: str | None, replace: bool = False, missing: Sequence[str] = ()
) -> ConsolidationResult:
    """Build the ledger from landed text, gate it, and write it to ``output`` (None: dry run).

    The suffix of ``output`` chooses Parquet (partitioned by year) or CSV. ``missing`` lists words that mean
    a missing value, besides the empty field.

    The classified rows are checkpointed and gated before any output is written, then written to
    a folder beside ``output`` and renamed into place. With ``replace``, an existing ledger first
    moves to ``<output>.replaced-<id>``, where it stays for its owner to delete; a failure leaves it
    at ``output``. A dry run parses and gates without writing.
    """
    spark = landed.sparkSession
    kind = ledger_format(output) if output else None
    rows = classified_rows(landed, dictionary, missing)
    invalid = header_contract(landed).filter(~F.col("valid"))
    quarantined = parse_failures(landed, missing)
    if output is None:
        check_gate(rows)
        return ConsolidationResult(None, invalid, quarantined)
    output = output.rstrip("/")
    if path_exists(spark, output) and not replace:
        raise FileExistsError(output)
    rows = rows.transform(checkpointed)
    check_gate(rows)
    run = uuid.uuid4().hex
    staging = f"{output}.staging-{run}"
    if kind == "csv":
        write_csv(rows, staging)
    else:
        rows.write.mode("errorifexists").partitionBy("fiscal_year").parquet(staging)
    _swap_in(spark, staging, output, f"{output}.replaced-{run}")
    return ConsolidationResult(read_written_ledger(spark, output), invalid, quarantined)


def _swap_in(spark: SparkSession, staging: str, output: str, old: str) -> None:
    """Rename ``staging`` to ``output``; a folder already there moves to ``old``, and back if that fails."""
    fs, target = hadoop_fs(spark, output)
    _, new_path = hadoop_fs(spark, staging)
    _, old_path = hadoop_fs(spark, old)
    replaced = fs.exists(target)
    if replaced and not fs.rename(target, old_path):
        raise OSError(f"cannot move {output} to {old}")
    try:
        if not fs.rename(new_path, target):
            raise OSError(f"cannot move {staging} to {output}")
    except Exception:
        if replaced:
            fs.rename(old_path, target)
        raise


def read_written_ledger(spark: SparkSession, path: str) -> DataFrame:
    """A ledger written by ``consolidate`` or ``upsert_years``, typed and in column order."""
    if path.lower().rstrip("/").endswith(".csv"):
        return read_csv(spark, path, LEDGER_SCHEMA)
    df = spark.read.schema(LEDGER_SCHEMA).parquet(path)
    return df.select(*LEDGER_COLUMNS)


def merge_years(existing: DataFrame, new_rows: DataFrame) -> DataFrame:
    """The existing ledger with every (year, entity) of ``new_rows`` replaced by its new rows."""
    pairs = new_rows.select(F.col("fiscal_year").alias("_y"), F.col("entity_id").alias("_e")).distinct()
    kept = existing.join(
        pairs, F.col("fiscal_year").eqNullSafe(F.col("_y")) & F.col("entity_id").eqNullSafe(F.col("_e")), "left_anti"
    )
    return kept.select(*LEDGER_COLUMNS).unionByName(new_rows.select(*LEDGER_COLUMNS))


def resubmission_changes(existing: DataFrame, new_rows: DataFrame) -> DataFrame:
    """What merging ``new_rows`` would change: accounts added, removed or altered, with both amounts.

    Only the (year, entity) pairs of ``new_rows`` are compared. Both sides are summed in one pass per year,
    entity, stage and account; accounts with equal sums on both sides are left out.
    """
    keys = ["fiscal_year", "entity_id", "stage", "account"]
    pairs = new_rows.select(F.col("fiscal_year").alias("_y"), F.col("entity_id").alias("_e")).distinct()
    replaced = existing.join(
        pairs, F.col("fiscal_year").eqNullSafe(F.col("_y")) & F.col("entity_id").eqNullSafe(F.col("_e")), "left_semi"
    )
    both = replaced.select(*keys, "amount", F.lit(False).alias("_new")).unionByName(
        new_rows.select(*keys, "amount", F.lit(True).alias("_new"))
    )
    zero = F.lit(0).cast(MONEY_SUM)

    def side(new: bool) -> F.Column:
        """The sum of one side, null if it has no row."""
        here = F.col("_new") == new
        total = F.coalesce(F.sum(F.when(here, F.col("amount"))), zero)
        return F.when(F.count_if(here) > 0, total).cast(MONEY_SUM)

    old, new = F.col("old_amount"), F.col("new_amount")
    change = F.when(old.isNull(), F.lit("nova")).when(new.isNull(), F.lit("removida")).otherwise(F.lit("alterada"))
    sums = both.groupBy(*keys).agg(side(False).alias("old_amount"), side(True).alias("new_amount"))
    return sums.filter(~old.eqNullSafe(new)).select(
        *keys,
        change.alias("change"),
        "old_amount",
        "new_amount",
        (F.coalesce(new, zero) - F.coalesce(old, zero)).cast("decimal(29,2)").alias("difference"),
    )


def upsert_years(spark: SparkSession, ledger_path: str, new_rows: DataFrame, materialized: bool = False) -> DataFrame:
    """Merge ``new_rows`` into the year-partitioned ledger at ``ledger_path``.

    Only the years present in ``new_rows`` are rewritten (dynamic partition overwrite); each is
    replaced whole at commit, so readers never see a half-merged year. Rerunning with the same
    rows gives the same ledger. ``materialized`` says ``new_rows`` is already checkpointed. A CSV
    ledger has no years to replace and raises.
    """
    if ledger_path.lower().rstrip("/").endswith(".csv"):
        raise ValueError(f"years can be replaced in a Parquet ledger only: {ledger_path}")
    new_rows = new_rows.select(*LEDGER_COLUMNS)
    if not materialized:
        new_rows = new_rows.transform(checkpointed)
    # Years are a calendar-sized set: fetched, they become a static filter that prunes the
    # ledger's year partitions to the ones being rewritten.
    years = [r[0] for r in new_rows.select("fiscal_year").distinct().collect()]
    known = [y for y in years if y is not None]
    in_years = F.col("fiscal_year").isin(*known) if known else F.lit(False)
    if len(known) < len(years):
        in_years = in_years | F.col("fiscal_year").isNull()
    affected = read_written_ledger(spark, ledger_path).filter(in_years)
    merged = merge_years(affected, new_rows).transform(checkpointed)
    (
        merged.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("fiscal_year")
        .parquet(ledger_path)
    )
    return read_written_ledger(spark, ledger_path)
