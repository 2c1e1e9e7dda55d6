"""Ledger profiles, lookups and quality checks against their reference SQL."""

from __future__ import annotations

import os

import pytest
from compare import assert_same, duck

from orcaspark.jobs import ledger as L
from orcaspark.jobs import quality as Q

CASES = [
    (L, "classify_accounts", L.CLASSIFY_ACCOUNTS_SQL),
    (L, "unclassified_accounts", L.UNCLASSIFIED_ACCOUNTS_SQL),
    (L, "unknown_function_accounts", L.UNKNOWN_FUNCTION_ACCOUNTS_SQL),
    (L, "entity_display_names", L.ENTITY_DISPLAY_NAMES_SQL),
    (L, "subfunction_lookup", L.SUBFUNCTION_LOOKUP_SQL),
    (L, "ledger_slice", L.LEDGER_SLICE_SQL),
    (L, "function_catalog", L.FUNCTION_CATALOG_SQL),
    (L, "profile_overview", L.PROFILE_OVERVIEW_SQL),
    (L, "profile_columns", L.PROFILE_COLUMNS_SQL),
    (L, "profile_years", L.PROFILE_YEARS_SQL),
    (L, "entity_roster", L.ENTITY_ROSTER_SQL),
    (L, "entities_per_year", L.ENTITIES_PER_YEAR_SQL),
    (L, "profile_stages", L.PROFILE_STAGES_SQL),
    (L, "profile_account_types", L.PROFILE_ACCOUNT_TYPES_SQL),
    (L, "account_type_counts", L.ACCOUNT_TYPE_COUNTS_SQL),
    (L, "account_examples", L.ACCOUNT_EXAMPLES_SQL),
    (L, "missing_reports", L.MISSING_REPORTS_SQL),
    (Q, "check_years", Q.CHECK_YEARS_SQL),
    (Q, "check_entity_coverage", Q.CHECK_ENTITY_COVERAGE_SQL),
    (Q, "check_required_not_null", Q.CHECK_REQUIRED_NOT_NULL_SQL),
    (Q, "check_account_types", Q.CHECK_ACCOUNT_TYPES_SQL),
    (Q, "check_total_accounts", Q.CHECK_TOTAL_ACCOUNTS_SQL),
    (Q, "check_conditional_nulls", Q.CHECK_CONDITIONAL_NULLS_SQL),
    (Q, "check_broken_characters", Q.CHECK_BROKEN_CHARACTERS_SQL),
    (Q, "children_reconciliation", Q.CHILDREN_RECONCILIATION_SQL),
    (Q, "repeated_ledger_rows", Q.REPEATED_LEDGER_ROWS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,name,sql", CASES, ids=[c[1] for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, module, name, sql):
    tables = os.path.join(data_root, folder)
    assert_same(getattr(module, name)(spark, tables), sql, tables)


def test_schema_checks_pass_on_ledger(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    cols = Q.check_columns(spark, tables).collect()
    assert len(cols) == 1 and cols[0]["passed"] and cols[0]["observed"] == cols[0]["expected"]
    types = Q.check_types(spark, tables).collect()
    assert len(types) == 16 and all(r["passed"] for r in types)
    assert {r["column"]: r["observed"] for r in types}["amount"] == "decimal(18,2)"


def test_schema_checks_fail_on_swapped_and_retyped_columns(spark, data_root):
    from pyspark.sql import functions as F

    from orcaspark.operators import quality as q

    ledger = spark.read.parquet(os.path.join(data_root, "sf0.001", "ledger.parquet"))
    cols = list(ledger.columns)
    cols[1], cols[2] = cols[2], cols[1]
    assert not q.check_columns(ledger.select(*cols)).first()["passed"]
    retyped = ledger.withColumn("amount", F.col("amount").cast("string"))
    failing = [r["column"] for r in q.check_types(retyped).collect() if not r["passed"]]
    assert failing == ["amount"]


def test_validation_stops_at_first_failure(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    report = Q.validate_ledger(spark, tables).orderBy("step").collect()
    steps = [r["step"] for r in report]
    assert steps == list(range(1, len(steps) + 1))
    assert all(r["passed"] for r in report[:-1])
    # The tables are dirty, so some check fails and later ones do not run.
    assert not report[-1]["passed"] and report[-1]["violations"] > 0


def test_approx_entities_within_error(spark, data_root):
    tables = os.path.join(data_root, "sf0.1")
    got = {r["fiscal_year"]: r["approx_entities"] for r in L.approx_entities_per_year(spark, tables).collect()}
    exact = dict(duck(tables).execute(L.ENTITIES_PER_YEAR_SQL).fetchall())
    assert got.keys() == exact.keys()
    for year, n in exact.items():
        if n < 100:
            assert got[year] == n
        else:
            assert abs(got[year] - n) <= 0.03 * n
