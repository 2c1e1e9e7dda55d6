"""Ledger queries: classification, profiles, catalogues and row selections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orcaspark.config import DEFAULT_QUALITY
from orcaspark.operators import accounts as ac
from orcaspark.operators import lookups as lk
from orcaspark.operators import profile as pr
from orcaspark.schema import LEDGER_SCHEMA, TYPE_FUNCTION
from orcaspark.sources.tables import read_ledger, read_table

# Parameters of the inspection queries.
SLICE_YEAR = 2024
SLICE_LEVEL = TYPE_FUNCTION
SLICE_STAGE = "Despesas Pagas"
SLICE_FUNCTION = "10"
LOOKUP_SUBFUNCTION = "122"


def classify_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct account label with its level, codes and names, from the label alone."""
    return ac.classify_accounts(read_ledger(spark, tables_dir), read_table(spark, tables_dir, "function_names"))


def unclassified_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels marked unclassified, with row counts."""
    return ac.unclassified_accounts(read_ledger(spark, tables_dir))


def unknown_function_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Function-level and child rows whose function has no name."""
    return ac.unknown_function_accounts(read_ledger(spark, tables_dir))


def entity_display_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Short display name of each institution."""
    return pr.entity_display_names(read_ledger(spark, tables_dir))


def subfunction_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ledger row of subfunction code 122."""
    return lk.subfunction_lookup(read_ledger(spark, tables_dir), LOOKUP_SUBFUNCTION)


def ledger_slice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paid function-level rows of health (code 10) in 2024."""
    return lk.ledger_slice(read_ledger(spark, tables_dir), SLICE_YEAR, SLICE_LEVEL, SLICE_STAGE, SLICE_FUNCTION)


def function_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Function codes and names on function-level rows."""
    return pr.function_catalog(read_ledger(spark, tables_dir))


def profile_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger size and reach as metric/value rows: rows, columns, years, entities."""
    return pr.profile_overview(read_ledger(spark, tables_dir))


def profile_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ledger column: Spark type, null count and null share."""
    return pr.profile_columns(read_ledger(spark, tables_dir))


def profile_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year: rows, entities, states, summed amount and whether coverage is partial."""
    return pr.profile_years(read_ledger(spark, tables_dir))


def entity_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which institutions reported in each year, positioned by year, state and institution."""
    return pr.entity_roster(read_ledger(spark, tables_dir))


def entities_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct reporting entities per year."""
    return pr.entities_per_year(read_ledger(spark, tables_dir))


def approx_entities_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct reporting entities per year from HLL sketches (cheap, bounded error)."""
    return pr.approx_entities_per_year(read_ledger(spark, tables_dir))


def profile_stages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per expense stage: rows, summed amount and years, most frequent first."""
    return pr.profile_stages(read_ledger(spark, tables_dir))


def profile_account_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account level: rows, distinct labels and summed amount, most frequent first."""
    return pr.profile_account_types(read_ledger(spark, tables_dir))


def account_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per account level, ordered by level name."""
    return pr.account_type_counts(read_ledger(spark, tables_dir))


def account_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first five distinct labels of each account level."""
    return pr.account_examples(read_ledger(spark, tables_dir))


def missing_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entities due to report in a year with no ledger rows for it."""
    return lk.missing_reports(read_ledger(spark, tables_dir), read_table(spark, tables_dir, "entity_registry"), DEFAULT_QUALITY)


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB).

_FN = r"'^([0-9]{2}) - (.+)$'"
_SUB = r"'^([0-9]{2})\.([0-9]{3}) - (.+)$'"
_RES = r"'^FU([0-9]{2}) - (.+)$'"

CLASSIFY_ACCOUNTS_SQL = f"""
WITH a AS (SELECT DISTINCT account FROM ledger),
c AS (
  SELECT account,
         COALESCE(account IN ('Despesas Exceto Intraorçamentárias', 'Despesas Intraorçamentárias'), FALSE) AS is_total,
         COALESCE(regexp_matches(account, {_FN}), FALSE) AS is_fn,
         COALESCE(regexp_matches(account, {_SUB}), FALSE) AS is_sub,
         COALESCE(regexp_matches(account, {_RES}), FALSE) AS is_res
  FROM a
),
k AS (
  SELECT account,
         CASE WHEN is_total THEN 'total' WHEN is_fn THEN 'função' WHEN is_sub THEN 'subfunção'
              WHEN is_res THEN 'demais_subfunções' ELSE 'não_classificada' END AS account_type,
         CASE WHEN is_total THEN NULL
              WHEN is_fn THEN regexp_extract(account, {_FN}, 1)
              WHEN is_sub THEN regexp_extract(account, {_SUB}, 1) || '.' || regexp_extract(account, {_SUB}, 2)
              WHEN is_res THEN 'FU' || regexp_extract(account, {_RES}, 1) END AS account_code,
         CASE WHEN is_total THEN account
              WHEN is_fn THEN regexp_extract(account, {_FN}, 2)
              WHEN is_sub THEN regexp_extract(account, {_SUB}, 3)
              WHEN is_res THEN regexp_extract(account, {_RES}, 2)
              ELSE account END AS account_name,
         CASE WHEN is_total THEN NULL
              WHEN is_fn THEN regexp_extract(account, {_FN}, 1)
              WHEN is_sub THEN regexp_extract(account, {_SUB}, 1)
              WHEN is_res THEN regexp_extract(account, {_RES}, 1) END AS function_code,
         CASE WHEN NOT is_total AND is_fn THEN regexp_extract(account, {_FN}, 2) END AS label_name,
         CASE WHEN NOT is_total AND NOT is_fn AND is_sub THEN regexp_extract(account, {_SUB}, 2) END AS subfunction_code,
         CASE WHEN NOT is_total AND NOT is_fn AND is_sub THEN regexp_extract(account, {_SUB}, 3) END AS subfunction_name
  FROM c
)
SELECT k.account, k.account_type, k.account_code, k.account_name, k.function_code,
       CASE WHEN k.account_type = 'função' THEN k.label_name
            WHEN k.account_type IN ('subfunção', 'demais_subfunções') THEN d.function_name END AS function_name,
       k.subfunction_code, k.subfunction_name
FROM k LEFT JOIN function_names d
  ON k.account_type IN ('subfunção', 'demais_subfunções') AND d.function_code = k.function_code"""

UNCLASSIFIED_ACCOUNTS_SQL = """
SELECT account, COUNT(*) AS rows FROM ledger WHERE account_type = 'não_classificada' GROUP BY account"""

UNKNOWN_FUNCTION_ACCOUNTS_SQL = """
SELECT account_type, account, function_code, COUNT(*) AS rows FROM ledger
WHERE account_type IN ('função', 'subfunção', 'demais_subfunções') AND function_name IS NULL
GROUP BY account_type, account, function_code"""

ENTITY_DISPLAY_NAMES_SQL = """
SELECT DISTINCT institution, regexp_replace(institution, '^Prefeitura Municipal d[eoa] ', '') AS entity_name
FROM ledger WHERE institution IS NOT NULL"""

SUBFUNCTION_LOOKUP_SQL = "SELECT * FROM ledger WHERE subfunction_code = '122'"

LEDGER_SLICE_SQL = """
SELECT * FROM ledger WHERE fiscal_year = 2024 AND account_type = 'função'
  AND stage = 'Despesas Pagas' AND function_code = '10'"""

FUNCTION_CATALOG_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY function_code ASC NULLS LAST, function_name ASC NULLS LAST) AS INTEGER) AS position,
       function_code, function_name
FROM (SELECT DISTINCT function_code, function_name FROM ledger WHERE account_type = 'função') f"""

PROFILE_OVERVIEW_SQL = """
SELECT 'linhas' AS metric, COUNT(*)::BIGINT AS value FROM ledger
UNION ALL SELECT 'colunas', 16
UNION ALL SELECT 'anos', COUNT(DISTINCT fiscal_year) FROM ledger
UNION ALL SELECT 'entidades', COUNT(DISTINCT entity_id) FROM ledger"""

# One SELECT per ledger column, with the Spark type string of the ledger schema.
PROFILE_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{f.name}' AS \"column\", '{f.dataType.simpleString()}' AS type, "
    f"COUNT(*) FILTER (WHERE {f.name} IS NULL) AS nulls, "
    f"round_even(COUNT(*) FILTER (WHERE {f.name} IS NULL)::DOUBLE / NULLIF(COUNT(*), 0)::DOUBLE * 100 * 100, 0) / 100 AS null_pct "
    f"FROM ledger"
    for f in LEDGER_SCHEMA.fields
)

PROFILE_YEARS_SQL = """
SELECT fiscal_year, rows, entities, states, total_amount,
       entities < MAX(entities) OVER () / 2.0 AS is_partial
FROM (
  SELECT fiscal_year, COUNT(*) AS rows, COUNT(DISTINCT entity_id) AS entities, COUNT(DISTINCT state) AS states,
         CAST(SUM(amount) AS DECIMAL(28,2)) AS total_amount
  FROM ledger WHERE fiscal_year IS NOT NULL GROUP BY fiscal_year
) y"""

ENTITY_ROSTER_SQL = """
WITH combos AS (SELECT DISTINCT fiscal_year, institution, entity_id, state FROM ledger),
per_year AS (SELECT fiscal_year, COUNT(DISTINCT institution) AS institutions_in_year FROM ledger GROUP BY fiscal_year)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY c.fiscal_year ASC NULLS LAST, c.state ASC NULLS LAST,
                               c.institution ASC NULLS LAST, c.entity_id ASC NULLS LAST) AS BIGINT) AS position,
       c.fiscal_year, c.institution, c.entity_id, c.state, p.institutions_in_year
FROM combos c LEFT JOIN per_year p ON p.fiscal_year IS NOT DISTINCT FROM c.fiscal_year"""

ENTITIES_PER_YEAR_SQL = """
SELECT fiscal_year, COUNT(DISTINCT entity_id) AS entities FROM ledger WHERE fiscal_year IS NOT NULL GROUP BY fiscal_year"""

PROFILE_STAGES_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY rows DESC, stage ASC) AS INTEGER) AS position, stage, rows, total_amount, years
FROM (SELECT stage, COUNT(*) AS rows, CAST(SUM(amount) AS DECIMAL(28,2)) AS total_amount,
             COUNT(DISTINCT fiscal_year) AS years
      FROM ledger WHERE stage IS NOT NULL GROUP BY stage) s"""

PROFILE_ACCOUNT_TYPES_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY rows DESC, account_type ASC) AS INTEGER) AS position, account_type, rows, labels,
       total_amount
FROM (SELECT account_type, COUNT(*) AS rows, COUNT(DISTINCT account) AS labels,
             CAST(SUM(amount) AS DECIMAL(28,2)) AS total_amount
      FROM ledger WHERE account_type IS NOT NULL GROUP BY account_type) t"""

ACCOUNT_TYPE_COUNTS_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY account_type ASC) AS INTEGER) AS position, account_type, rows
FROM (SELECT account_type, COUNT(*) AS rows FROM ledger WHERE account_type IS NOT NULL GROUP BY account_type) t"""

ACCOUNT_EXAMPLES_SQL = """
SELECT account_type, example, account, account_code, function_code, function_name
FROM (
  SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY account_type ORDER BY account ASC NULLS LAST,
                 account_code ASC NULLS LAST, function_code ASC NULLS LAST, function_name ASC NULLS LAST) AS INTEGER) AS example
  FROM (SELECT DISTINCT account_type, account, account_code, function_code, function_name FROM ledger) d
) r WHERE example <= 5"""

MISSING_REPORTS_SQL = """
WITH due AS (
  SELECT y.fiscal_year::INTEGER AS fiscal_year, r.entity_id, r.institution, r.state
  FROM entity_registry r JOIN (SELECT range AS fiscal_year FROM range(2019, 2026)) y
    ON r.first_year <= y.fiscal_year AND (r.last_year IS NULL OR r.last_year >= y.fiscal_year)
)
SELECT d.* FROM due d
WHERE NOT EXISTS (SELECT 1 FROM ledger l WHERE l.fiscal_year = d.fiscal_year AND l.entity_id = d.entity_id)"""
