"""Landed report text: file contracts, parsed report rows and quarantined lines.

Landed text is a table of (path, line_no, text), one row per line of each landed report. Each
file has three free-text lines, the header on line 4, then ';'-separated records with Brazilian
numbers. Copies of a (path, line_no) are dropped once, up front. Parsing is ``from_csv`` with a
declared all-text schema, then native casts; nothing leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orcaspark.config import DEFAULT_LAYOUT, LakeLayout
from orcaspark.functions.numbers import parse_br_decimal, parse_br_integer
from orcaspark.functions.text import has_replacement_char, parent_folder, strip_one_cr, year_of_folder
from orcaspark.schema import REPORT_FIELDS, REPORT_HEADER

HEADER_LINE = 4
HEADER_TEXT = ";".join(REPORT_HEADER)

REASON_FIELDS = "campos"
REASON_AMOUNT = "valor"
REASON_POPULATION = "populacao"

# Words that reports and spreadsheets use for a missing value.
MISSING_WORDS = (
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA",
    "NULL", "NaN", "None", "n/a", "nan", "null",
)

# The parser puts a line here if it has fewer or more fields than the report.
_ODD_LINE = "_odd_line"
_CSV_SCHEMA = ", ".join(f"{name} string" for name in [*REPORT_FIELDS, _ODD_LINE])
_CSV_OPTIONS = {"sep": ";", "quote": '"', "escape": '"', "columnNameOfCorruptRecord": _ODD_LINE}


def read_landed_folder(spark: SparkSession, root: str, name_glob: str = "*.csv") -> DataFrame:
    """Landed report files under ``root`` as numbered lines (path, line_no, text).

    Each file is split at LF (a CR stays with its line, as in landed text) and a final empty
    piece after the last LF is not a line. Bytes that are not UTF-8 decode to U+FFFD, which the
    file contract then reports as broken text. A file is one value while it is split, so this
    suits report-sized files; Spark's text source gives no line numbers.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", name_glob)
        .load(root)
    )
    text = F.make_valid_utf8(F.col("content").cast("string"))
    pieces = F.split(text, "\n", -1)
    lines = F.when(F.element_at(pieces, -1) == "", F.slice(pieces, 1, F.size(pieces) - 1)).otherwise(pieces)
    return files.select("path", F.posexplode(lines).alias("_pos", "text")).select(
        "path", (F.col("_pos") + 1).cast("int").alias("line_no"), "text"
    )


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (path, line_no): copies of a line carry the same text, so a hash-aggregated
    distinct over the three columns removes them."""
    return lines.select("path", "line_no", "text").distinct()


def header_contract(lines: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Per landed file: line count, header, whether it is readable and valid.

    Counts and the broken-text flag are one hash aggregate per file; the header is a narrow
    filter on line 4 joined back per file.
    """
    unique = lines if deduplicated else distinct_lines(lines)
    per_file = unique.groupBy("path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.bool_or(has_replacement_char(F.col("text"))).alias("broken"),
    )
    headers = unique.filter(F.col("line_no") == HEADER_LINE).select(
        F.col("path").alias("_hpath"), strip_one_cr(F.col("text")).alias("header")
    )
    joined = per_file.join(headers, F.col("path") == F.col("_hpath"), "left")
    header_ok = F.coalesce(F.col("header") == HEADER_TEXT, F.lit(False))
    return joined.select(
        "path",
        year_of_folder(parent_folder(F.col("path"))).alias("fiscal_year"),
        "lines",
        "header",
        header_ok.alias("header_ok"),
        "broken",
        ((F.col("lines") >= HEADER_LINE) & header_ok & ~F.col("broken")).alias("valid"),
    )


def file_validity(lines: DataFrame) -> DataFrame:
    """(path, valid) for every landed file; copies of a line count once, and no text is shuffled."""
    header_here = (F.col("line_no") == HEADER_LINE) & (strip_one_cr(F.col("text")) == HEADER_TEXT)
    per_line = lines.groupBy("path", "line_no").agg(
        F.bool_or(header_here).alias("_header"), F.bool_or(has_replacement_char(F.col("text"))).alias("_broken")
    )
    per_file = per_line.groupBy("path").agg(
        F.count(F.lit(1)).alias("_lines"), F.bool_or("_header").alias("_header_ok"), F.bool_or("_broken").alias("_broken")
    )
    valid = (F.col("_lines") >= HEADER_LINE) & F.col("_header_ok") & ~F.col("_broken")
    return per_file.select("path", valid.alias("valid"))


def valid_files(lines: DataFrame) -> DataFrame:
    """Paths of valid files with their year."""
    return file_validity(lines).filter(F.col("valid")).select(
        F.col("path").alias("_vpath"), year_of_folder(parent_folder(F.col("path"))).alias("fiscal_year")
    )


def parsed_lines(lines: DataFrame, missing: Sequence[str] = ()) -> DataFrame:
    """Data lines of valid files, split and typed, each with its failure reason (or null).

    An empty field is null. With ``missing``, so is a field that is exactly one of these words, and an
    amount may be missing; without, a line needs an amount.

    Columns: source_path, line_no, fiscal_year, the eight report fields (population bigint,
    amount decimal(18,2)), text and reason.
    """
    unique = distinct_lines(lines)
    # One row per valid file: adaptive execution broadcasts it once its real size is known.
    valid = valid_files(lines)
    data = (
        unique.join(valid, F.col("path") == F.col("_vpath"))
        .filter(F.col("line_no") > HEADER_LINE)
        .withColumn("_line", strip_one_cr(F.col("text")))
        .filter(F.col("_line") != "")
    )
    # Split each line once, inside a generator: filters on the parsed fields cannot be pushed
    # below it, so the CSV parser never runs twice for a line.
    split_once = F.array(F.struct(F.from_csv(F.col("_line"), _CSV_SCHEMA, _CSV_OPTIONS).alias("_f")))
    staged = data.select(F.col("path").alias("source_path"), "line_no", "fiscal_year", "text", F.inline(split_once))
    whole = F.col(f"_f.{_ODD_LINE}").isNull()
    raw = {name: F.col(f"_f.{name}") for name in REPORT_FIELDS}
    text = {name: F.when(~raw[name].isin("", *missing), raw[name]) for name in REPORT_FIELDS}
    population = parse_br_integer(text["population"])
    amount = parse_br_decimal(text["amount"])
    reason = (
        F.when(~whole, F.lit(REASON_FIELDS))
        .when(amount.isNull() & (text["amount"].isNotNull() | F.lit(not missing)), F.lit(REASON_AMOUNT))
        .when(text["population"].isNotNull() & population.isNull(), F.lit(REASON_POPULATION))
    )
    return staged.select(
        "source_path",
        "line_no",
        "fiscal_year",
        text["institution"].alias("institution"),
        text["entity_id"].alias("entity_id"),
        text["state"].alias("state"),
        population.alias("population"),
        text["stage"].alias("stage"),
        text["account"].alias("account"),
        text["account_id"].alias("account_id"),
        amount.alias("amount"),
        "text",
        whole.alias("_whole"),
        reason.alias("reason"),
    )


REPORT_ROW_COLUMNS = [
    "source_path",
    "line_no",
    "fiscal_year",
    "institution",
    "entity_id",
    "state",
    "population",
    "stage",
    "account",
    "account_id",
    "amount",
]


def report_rows(lines: DataFrame) -> DataFrame:
    """Typed report rows of every data line that splits into exactly eight fields."""
    return parsed_lines(lines).filter("_whole").select(*REPORT_ROW_COLUMNS)


def parse_failures(lines: DataFrame, missing: Sequence[str] = ()) -> DataFrame:
    """Data lines whose field count, amount or population cannot be parsed, with the reason."""
    return parsed_lines(lines, missing).filter(F.col("reason").isNotNull()).select("source_path", "line_no", "reason", "text")


def clean_report_rows(lines: DataFrame, missing: Sequence[str] = ()) -> DataFrame:
    """Report rows without the quarantined lines."""
    return parsed_lines(lines, missing).filter(F.col("reason").isNull()).select(*REPORT_ROW_COLUMNS)


def landed_target(path: Column, layout: LakeLayout = DEFAULT_LAYOUT) -> Column:
    """Target folder of a landed file path ('<root>/<target>/<file>'), null when not landed."""
    prefix = layout.landed_prefix()
    inner = F.when(path.startswith(prefix), F.substring(path, len(prefix) + 1, 1 << 30))
    return F.regexp_extract(inner, r"^(.*)/[^/]*$", 1)


def landed_path(target: Column, layout: LakeLayout = DEFAULT_LAYOUT) -> Column:
    """The landed file path of a target: '<root>/<target>/<file>'."""
    return F.concat(F.lit(layout.landed_prefix()), target, F.lit("/" + layout.landed_file))
