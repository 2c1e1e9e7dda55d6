"""Command line: run one step of the pipeline over a folder of tables.

    python -m orcaspark ingest SOURCE TARGET     # archives in a folder to one text file per report
    python -m orcaspark consolidate LANDED OUT   # landed text to a ledger, .parquet or .csv
    python -m orcaspark validate TABLES          # exit status 1 when a check fails
    python -m orcaspark bundle LEDGER OUT        # the five report files and their manifest
    python -m orcaspark query NAME TABLES        # show any named query

LANDED is the TARGET folder of ``ingest``, or a folder of tables; LEDGER is a ledger that ``consolidate``
wrote, or a folder of tables. Spark settings come from the environment (``spark-submit`` or ``spark-defaults.conf``).
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession

from orcaspark.config import DEFAULT_ANALYSIS, DEFAULT_LAYOUT, DEFAULT_QUALITY
from orcaspark.operators import consolidate as co
from orcaspark.operators import ingest as ing
from orcaspark.operators import quality as q
from orcaspark.plans import bundle as bu
from orcaspark.schema import FUNCTION_NAMES
from orcaspark.session import build_session, path_exists
from orcaspark.sources.landed import MISSING_WORDS, read_landed_folder
from orcaspark.sources.tables import read_ledger, read_table


def _query(name: str):
    from orcaspark.jobs import analysis, ingest, ledger, quality, reports, streaming

    for module in (analysis, ledger, quality, ingest, reports, streaming):
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_") and name.islower():
            return fn
    raise SystemExit(f"unknown query: {name}")


def _landed(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Landed lines and function names, from a folder of tables or of landed report files."""
    if path_exists(spark, f"{folder}/landed_lines.parquet"):
        return read_table(spark, folder, "landed_lines"), read_table(spark, folder, "function_names")
    names = spark.createDataFrame(list(FUNCTION_NAMES.items()), "function_code string, function_name string")
    return read_landed_folder(spark, folder, DEFAULT_LAYOUT.landed_file), names


def main(argv: list[str] | None = None) -> int:
    """Parse the command line, run one step and return the exit status."""
    parser = argparse.ArgumentParser(prog="python -m orcaspark")
    sub = parser.add_subparsers(dest="command", required=True)
    validate = sub.add_parser("validate", help="run the ledger checks in order; fail on the first failing one")
    validate.add_argument("tables")
    validate.add_argument("--ledger", help="a ledger ending in .parquet or .csv, instead of the one in TABLES")
    ingest = sub.add_parser("ingest", help="unpack report archives into a target folder")
    ingest.add_argument("source")
    ingest.add_argument("target")
    ingest.add_argument("--overwrite", action="store_true", help="replace reports that are there and valid")
    consolidate = sub.add_parser("consolidate", help="build the classified ledger from landed text")
    consolidate.add_argument("landed", help="a folder of landed report files, or of tables with landed_lines")
    consolidate.add_argument("output")
    consolidate.add_argument("--missing-words", action="store_true", help="read NA, null and the like as missing values")
    consolidate.add_argument("--dry-run", action="store_true", help="parse and gate without writing")
    consolidate.add_argument("--replace", action="store_true", help="replace an existing ledger at OUTPUT, keeping it beside the new one")
    bundle = sub.add_parser("bundle", help="write the five report files")
    bundle.add_argument("ledger", help="a ledger ending in .parquet or .csv, or a folder of tables with one")
    bundle.add_argument("output")
    query = sub.add_parser("query", help="show a named query")
    query.add_argument("name")
    query.add_argument("tables")
    query.add_argument("--rows", type=int, default=20)
    args = parser.parse_args(argv)

    spark = build_session()
    if args.command == "ingest":
        status = ing.land_folder(spark, args.source, args.target, args.overwrite)
        for r in status.orderBy("path").toLocalIterator():
            print(f"{r['status']}: {r['path']}")
        for r in ing.status_counts(status).collect():
            print(f"{r['status']}: {r['archives']} archives")
        return 0
    if args.command == "validate":
        if args.ledger:
            co.ledger_format(args.ledger)
            ledger = co.read_written_ledger(spark, args.ledger)
        else:
            ledger = read_table(spark, args.tables, "ledger")
        results = q.validation_suite(
            ledger, read_table(spark, args.tables, "entity_registry"), DEFAULT_QUALITY
        )
        for r in results:
            print(f"{r.step} {r.check}: {'ok' if r.passed else 'FAILED'} ({r.violations} failing rows)")
        return 0 if all(r.passed for r in results) else 1
    if args.command == "consolidate":
        try:
            result = co.consolidate(
                *_landed(spark, args.landed),
                None if args.dry_run else args.output,
                replace=args.replace,
                missing=MISSING_WORDS if args.missing_words else (),
            )
        except co.ClassificationError as err:
            for r in err.labels.toLocalIterator():
                print(f"not classified or unnamed: {r['account_type']}: {r['account']}", file=sys.stderr)
            return 1
        for r in result.invalid_files.select("path").toLocalIterator():
            print(f"skipped invalid file: {r['path']}")
        for r in result.quarantined_lines.select("source_path", "line_no", "reason").toLocalIterator():
            print(f"set aside: {r['source_path']} line {r['line_no']} ({r['reason']})")
        return 0
    if args.command == "bundle":
        whole = args.ledger.lower().rstrip("/").endswith((".parquet", ".csv"))
        ledger = co.read_written_ledger(spark, args.ledger) if whole else read_ledger(spark, args.ledger)
        bu.report_bundle(ledger, args.output, DEFAULT_ANALYSIS).show(truncate=False)
        return 0
    _query(args.name)(spark, args.tables).show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
