"""Quality checks of the ledger and the validation suite that runs them in order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orcaspark.config import DEFAULT_QUALITY
from orcaspark.operators import audit as au
from orcaspark.operators import dependencies as de
from orcaspark.operators import quality as q
from orcaspark.schema import LEDGER_COLUMNS
from orcaspark.sources.tables import read_ledger, read_table


def check_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger's column names against the 16 expected, in order (schema only)."""
    return q.check_columns(read_table(spark, tables_dir, "ledger"))


def check_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each expected column's type against its required kind (schema only)."""
    return q.check_types(read_table(spark, tables_dir, "ledger"))


def check_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger's years against the expected years."""
    return q.check_years(read_ledger(spark, tables_dir), DEFAULT_QUALITY)


def check_entity_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct reporting entities per year against those due in the registry."""
    return q.check_entity_coverage(
        read_ledger(spark, tables_dir), read_table(spark, tables_dir, "entity_registry"), DEFAULT_QUALITY
    )


def check_required_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null counts of the always-filled columns."""
    return q.check_required_not_null(read_ledger(spark, tables_dir))


def check_account_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The account levels present against the four valid ones."""
    return q.check_account_types(read_ledger(spark, tables_dir))


def check_total_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total labels against the total level, both ways."""
    return q.check_total_accounts(read_ledger(spark, tables_dir))


def check_conditional_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violations of the seven per-level null rules."""
    return q.check_conditional_nulls(read_ledger(spark, tables_dir))


def check_broken_characters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per text column holding the replacement character of a bad decoding."""
    return q.check_broken_characters(read_table(spark, tables_dir, "ledger"))


def validate_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nine checks in order, stopping at the first failure; one report row per check run."""
    return q.validation_report(
        read_table(spark, tables_dir, "ledger"), read_table(spark, tables_dir, "entity_registry"), DEFAULT_QUALITY
    )


def children_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Function rows against the sum of their children, per year, entity, stage and code."""
    return q.children_reconciliation(read_ledger(spark, tables_dir))


def repeated_ledger_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger rows repeated identically, with how often each occurs."""
    return q.repeated_rows(read_ledger(spark, tables_dir))


def audit_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two hundred payments a year, drawn in proportion to their money, with estimates that add up to the year's money."""
    return au.audit_sample(read_ledger(spark, tables_dir))


def invented_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entities whose amounts end in unlikely digits, a sign of rounded or made-up figures."""
    return au.invented_amounts(read_ledger(spark, tables_dir))


def dependent_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger columns that one or two others determine, with the number of exceptions."""
    return de.dependent_columns(read_ledger(spark, tables_dir), [c for c in LEDGER_COLUMNS if c != "amount"])


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB).

CHECK_YEARS_SQL = """
WITH present AS (SELECT DISTINCT fiscal_year FROM ledger WHERE fiscal_year IS NOT NULL),
expected AS (SELECT range::INTEGER AS fiscal_year FROM range(2019, 2026))
SELECT COALESCE(p.fiscal_year, e.fiscal_year) AS fiscal_year,
       p.fiscal_year IS NOT NULL AS in_ledger, e.fiscal_year IS NOT NULL AS expected,
       (p.fiscal_year IS NOT NULL) = (e.fiscal_year IS NOT NULL) AS passed
FROM present p FULL OUTER JOIN expected e ON p.fiscal_year = e.fiscal_year"""

CHECK_ENTITY_COVERAGE_SQL = """
WITH years AS (SELECT range::INTEGER AS fiscal_year FROM range(2019, 2026)),
expected AS (
  SELECT y.fiscal_year, COUNT(r.entity_id)::BIGINT AS expected
  FROM years y LEFT JOIN entity_registry r
    ON r.first_year <= y.fiscal_year AND (r.last_year IS NULL OR r.last_year >= y.fiscal_year)
  GROUP BY y.fiscal_year
),
observed AS (SELECT fiscal_year, COUNT(DISTINCT entity_id) AS observed FROM ledger
             WHERE fiscal_year IS NOT NULL GROUP BY fiscal_year)
SELECT COALESCE(e.fiscal_year, o.fiscal_year) AS fiscal_year, e.expected, o.observed,
       COALESCE(e.expected = o.observed, FALSE) AS passed
FROM expected e FULL OUTER JOIN observed o ON e.fiscal_year = o.fiscal_year"""

_REQUIRED = [
    "fiscal_year", "institution", "entity_id", "state", "population", "stage",
    "account", "account_type", "account_name", "account_id", "amount",
]

# One SELECT per always-filled column.
CHECK_REQUIRED_NOT_NULL_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", COUNT(*) FILTER (WHERE {c} IS NULL) AS nulls, "
    f"COUNT(*) FILTER (WHERE {c} IS NULL) = 0 AS passed FROM ledger"
    for c in _REQUIRED
)

CHECK_ACCOUNT_TYPES_SQL = """
WITH present AS (SELECT account_type, COUNT(*) AS rows FROM ledger WHERE account_type IS NOT NULL GROUP BY account_type),
valid AS (SELECT unnest(['função', 'subfunção', 'demais_subfunções', 'total']) AS account_type)
SELECT COALESCE(p.account_type, v.account_type) AS account_type,
       p.account_type IS NOT NULL AS in_ledger, v.account_type IS NOT NULL AS valid,
       COALESCE(p.rows, 0)::BIGINT AS rows,
       (p.account_type IS NOT NULL) = (v.account_type IS NOT NULL) AS passed
FROM present p FULL OUTER JOIN valid v ON p.account_type = v.account_type"""

CHECK_TOTAL_ACCOUNTS_SQL = """
WITH flags AS (
  SELECT account,
         COALESCE(account IN ('Despesas Exceto Intraorçamentárias', 'Despesas Intraorçamentárias'), FALSE) AS is_label,
         COALESCE(account_type = 'total', FALSE) AS is_type
  FROM ledger
)
SELECT 'rotulo_total_sem_tipo_total' AS rule, COUNT(*) FILTER (WHERE is_label AND NOT is_type) AS violations,
       COALESCE(list_sort(list(DISTINCT account) FILTER (WHERE is_label AND NOT is_type AND account IS NOT NULL)), []) AS examples,
       COUNT(*) FILTER (WHERE is_label AND NOT is_type) = 0 AS passed
FROM flags
UNION ALL
SELECT 'tipo_total_sem_rotulo_total', COUNT(*) FILTER (WHERE is_type AND NOT is_label),
       COALESCE(list_sort(list(DISTINCT account) FILTER (WHERE is_type AND NOT is_label AND account IS NOT NULL)), []),
       COUNT(*) FILTER (WHERE is_type AND NOT is_label) = 0
FROM flags"""

_RULES = [
    "COALESCE(account_type <> 'total', TRUE) AND account_code IS NULL",
    "COALESCE(account_type IN ('função', 'subfunção', 'demais_subfunções'), FALSE) AND function_code IS NULL",
    "COALESCE(account_type IN ('função', 'subfunção', 'demais_subfunções'), FALSE) AND function_name IS NULL",
    "COALESCE(account_type = 'subfunção', FALSE) AND subfunction_code IS NULL",
    "COALESCE(account_type = 'subfunção', FALSE) AND subfunction_name IS NULL",
    "NOT COALESCE(account_type = 'subfunção', FALSE) AND subfunction_code IS NOT NULL",
    "NOT COALESCE(account_type = 'subfunção', FALSE) AND subfunction_name IS NOT NULL",
]

# One SELECT per null rule, numbered from 1.
CHECK_CONDITIONAL_NULLS_SQL = "\nUNION ALL\n".join(
    f"SELECT {i + 1}::INTEGER AS rule, COUNT(*) FILTER (WHERE {r}) AS violations, "
    f"COUNT(*) FILTER (WHERE {r}) = 0 AS passed FROM ledger"
    for i, r in enumerate(_RULES)
)

_TEXT = [
    "institution", "entity_id", "state", "stage", "account", "account_type", "account_code", "account_name",
    "function_code", "function_name", "subfunction_code", "subfunction_name", "account_id",
]

# One SELECT per text column of the ledger.
CHECK_BROKEN_CHARACTERS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", COUNT(*) FILTER (WHERE contains({c}, chr(65533))) AS rows, "
    f"COUNT(*) FILTER (WHERE contains({c}, chr(65533))) = 0 AS passed FROM ledger"
    for c in _TEXT
)

CHILDREN_RECONCILIATION_SQL = """
SELECT fiscal_year, entity_id, stage, function_code,
       CAST(SUM(CASE WHEN account_type = 'função' THEN amount END) AS DECIMAL(28,2)) AS function_amount,
       CAST(SUM(CASE WHEN account_type <> 'função' THEN amount END) AS DECIMAL(28,2)) AS children_amount,
       CAST(SUM(CASE WHEN account_type = 'função' THEN amount END) AS DECIMAL(28,2))
         - CAST(SUM(CASE WHEN account_type <> 'função' THEN amount END) AS DECIMAL(28,2)) AS difference,
       COALESCE(CAST(SUM(CASE WHEN account_type = 'função' THEN amount END) AS DECIMAL(28,2))
         = CAST(SUM(CASE WHEN account_type <> 'função' THEN amount END) AS DECIMAL(28,2)), FALSE) AS matches
FROM ledger
WHERE account_type IN ('função', 'subfunção', 'demais_subfunções')
  AND fiscal_year IS NOT NULL AND entity_id IS NOT NULL AND stage IS NOT NULL AND function_code IS NOT NULL
GROUP BY fiscal_year, entity_id, stage, function_code"""

REPEATED_LEDGER_ROWS_SQL = """
SELECT *, COUNT(*) AS occurrences FROM ledger GROUP BY ALL HAVING COUNT(*) > 1"""
