"""Ledger quality checks.

Each check returns rows that say what was checked and whether it passed, rather than raising;
``validation_suite`` runs them in a fixed order, stops at the first failure and reports every
check it ran. Schema checks read no data. Scan checks each read only their own columns, and
only their small reports ever reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orcaspark.config import DEFAULT_QUALITY, QualityConfig
from orcaspark.functions.text import REPLACEMENT_CHAR
from orcaspark.schema import (
    FUNCTION_LEVELS,
    LEDGER_COLUMNS,
    MONEY_SUM,
    REQUIRED_COLUMNS,
    TOTAL_LABELS,
    TYPE_FUNCTION,
    TYPE_SUBFUNCTION,
    TYPE_TOTAL,
    VALID_ACCOUNT_TYPES,
)

INTEGER_COLUMNS = ("fiscal_year", "population")


def is_integral(dtype: T.DataType) -> bool:
    """An integer type of any width."""
    return isinstance(dtype, T.IntegralType)


def is_numeric(dtype: T.DataType) -> bool:
    """Any numeric type (integers, decimals, floating point)."""
    return isinstance(dtype, T.NumericType)


def is_text(dtype: T.DataType) -> bool:
    """A string type."""
    return isinstance(dtype, (T.StringType, T.VarcharType, T.CharType))


NUMERIC_COLUMNS = ("amount",)


def _years_frame(spark: SparkSession, years: tuple[int, ...], name: str) -> DataFrame:
    return spark.createDataFrame([(y,) for y in years], T.StructType([T.StructField(name, T.IntegerType())]))


def check_columns(ledger: DataFrame) -> DataFrame:
    """The 16 column names, in order; reads the schema only."""
    spark = ledger.sparkSession
    observed = list(ledger.columns)
    schema = "expected array<string>, observed array<string>, passed boolean"
    return spark.createDataFrame([(LEDGER_COLUMNS, observed, observed == LEDGER_COLUMNS)], schema)


def check_types(ledger: DataFrame) -> DataFrame:
    """Integer year and population, numeric amount, text elsewhere; lists every column."""
    spark = ledger.sparkSession
    types = {f.name: f.dataType for f in ledger.schema.fields}
    rows = []
    for c in LEDGER_COLUMNS:
        required = "integer" if c in INTEGER_COLUMNS else "numeric" if c in NUMERIC_COLUMNS else "text"
        dtype = types.get(c)
        test = {"integer": is_integral, "numeric": is_numeric, "text": is_text}[required]
        rows.append((c, required, dtype.simpleString() if dtype else None, bool(dtype is not None and test(dtype))))
    return spark.createDataFrame(rows, "column string, required string, observed string, passed boolean")


def check_years(ledger: DataFrame, cfg: QualityConfig = DEFAULT_QUALITY) -> DataFrame:
    """The set of non-null years equals the expected years."""
    spark = ledger.sparkSession
    present = ledger.filter(F.col("fiscal_year").isNotNull()).select("fiscal_year").distinct().withColumn("in_ledger", F.lit(True))
    expected = _years_frame(spark, cfg.expected_years, "fiscal_year").withColumn("expected", F.lit(True))
    joined = present.join(expected, "fiscal_year", "full_outer")
    in_ledger = F.coalesce(F.col("in_ledger"), F.lit(False))
    exp = F.coalesce(F.col("expected"), F.lit(False))
    return joined.select("fiscal_year", in_ledger.alias("in_ledger"), exp.alias("expected"), (in_ledger == exp).alias("passed"))


def expected_entities_per_year(registry: DataFrame, years: tuple[int, ...]) -> DataFrame:
    """Registry entities due to report in each year of ``years``: (fiscal_year, entity_id, ...)."""
    first, last = min(years), max(years)
    start = F.greatest(F.col("first_year"), F.lit(first)).cast("int")
    end = F.least(F.coalesce(F.col("last_year"), F.lit(last)), F.lit(last)).cast("int")
    return registry.filter(start <= end).withColumn("fiscal_year", F.explode(F.sequence(start, end)))


def check_entity_coverage(ledger: DataFrame, registry: DataFrame, cfg: QualityConfig = DEFAULT_QUALITY) -> DataFrame:
    """Distinct reporting entities per year equal the number due to report."""
    spark = ledger.sparkSession
    due = expected_entities_per_year(registry, cfg.expected_years).groupBy("fiscal_year").agg(F.count(F.lit(1)).alias("_due"))
    expected = _years_frame(spark, cfg.expected_years, "fiscal_year").join(due, "fiscal_year", "left").select(
        "fiscal_year", F.coalesce(F.col("_due"), F.lit(0)).cast("bigint").alias("expected")
    )
    observed = (
        ledger.filter(F.col("fiscal_year").isNotNull())
        .groupBy("fiscal_year")
        .agg(F.count_distinct("entity_id").alias("observed"))
    )
    joined = expected.join(observed, "fiscal_year", "full_outer")
    passed = F.coalesce(F.col("expected") == F.col("observed"), F.lit(False))
    return joined.select("fiscal_year", "expected", "observed", passed.alias("passed"))


def _unpivot(summary: DataFrame, names: list[str], label: str, value: str, label_type: str = "string") -> DataFrame:
    rows = F.array(*[F.struct(F.lit(n).cast(label_type).alias(label), F.col(f"_v{i}").alias(value)) for i, n in enumerate(names)])
    return summary.select(F.explode(rows).alias("r")).select("r.*")


def check_required_not_null(ledger: DataFrame) -> DataFrame:
    """Null counts of the eleven always-filled columns."""
    summary = ledger.agg(*[F.count_if(F.col(c).isNull()).alias(f"_v{i}") for i, c in enumerate(REQUIRED_COLUMNS)])
    out = _unpivot(summary, REQUIRED_COLUMNS, "column", "nulls")
    return out.withColumn("passed", F.col("nulls") == 0)


def check_account_types(ledger: DataFrame) -> DataFrame:
    """Exactly the four valid levels occur, no more and no fewer."""
    spark = ledger.sparkSession
    present = ledger.filter(F.col("account_type").isNotNull()).groupBy("account_type").agg(F.count(F.lit(1)).alias("_rows"))
    valid = spark.createDataFrame([(t, True) for t in VALID_ACCOUNT_TYPES], "account_type string, _valid boolean")
    joined = present.join(valid, "account_type", "full_outer")
    in_ledger = F.col("_rows").isNotNull()
    is_valid = F.coalesce(F.col("_valid"), F.lit(False))
    return joined.select(
        "account_type",
        in_ledger.alias("in_ledger"),
        is_valid.alias("valid"),
        F.coalesce(F.col("_rows"), F.lit(0)).cast("bigint").alias("rows"),
        (in_ledger == is_valid).alias("passed"),
    )


def check_total_accounts(ledger: DataFrame) -> DataFrame:
    """A row carries a total label exactly when its level is total."""
    is_label = F.coalesce(F.col("account").isin(*TOTAL_LABELS), F.lit(False))
    is_type = F.coalesce(F.col("account_type") == TYPE_TOTAL, F.lit(False))
    rules = [("rotulo_total_sem_tipo_total", is_label & ~is_type), ("tipo_total_sem_rotulo_total", is_type & ~is_label)]
    summary = ledger.agg(
        *[F.count_if(cond).alias(f"_n{i}") for i, (_, cond) in enumerate(rules)],
        *[F.array_sort(F.collect_set(F.when(cond, F.col("account")))).alias(f"_e{i}") for i, (_, cond) in enumerate(rules)],
    )
    rows = F.array(
        *[
            F.struct(F.lit(name).alias("rule"), F.col(f"_n{i}").alias("violations"), F.col(f"_e{i}").alias("examples"))
            for i, (name, _) in enumerate(rules)
        ]
    )
    return summary.select(F.explode(rows).alias("r")).select("r.*").withColumn("passed", F.col("violations") == 0)


def check_conditional_nulls(ledger: DataFrame) -> DataFrame:
    """The seven per-level null rules of the classification columns."""
    t = F.col("account_type")
    non_total = ~F.coalesce(t == TYPE_TOTAL, F.lit(False))
    in_function = F.coalesce(t.isin(*FUNCTION_LEVELS), F.lit(False))
    is_sub = F.coalesce(t == TYPE_SUBFUNCTION, F.lit(False))
    rules = [
        non_total & F.col("account_code").isNull(),
        in_function & F.col("function_code").isNull(),
        in_function & F.col("function_name").isNull(),
        is_sub & F.col("subfunction_code").isNull(),
        is_sub & F.col("subfunction_name").isNull(),
        ~is_sub & F.col("subfunction_code").isNotNull(),
        ~is_sub & F.col("subfunction_name").isNotNull(),
    ]
    summary = ledger.agg(*[F.count_if(r).alias(f"_v{i}") for i, r in enumerate(rules)])
    out = _unpivot(summary, [str(i + 1) for i in range(len(rules))], "rule", "violations", "int")
    return out.withColumn("passed", F.col("violations") == 0)


def check_broken_characters(ledger: DataFrame) -> DataFrame:
    """Rows per text column containing U+FFFD."""
    text_cols = [f.name for f in ledger.schema.fields if isinstance(f.dataType, T.StringType)]
    summary = ledger.agg(
        *[F.count_if(F.coalesce(F.instr(F.col(c), REPLACEMENT_CHAR) > 0, F.lit(False))).alias(f"_v{i}") for i, c in enumerate(text_cols)]
    )
    out = _unpivot(summary, text_cols, "column", "rows")
    return out.withColumn("passed", F.col("rows") == 0)


def children_reconciliation(ledger: DataFrame) -> DataFrame:
    """Per year, entity, stage and function code: the function row's amount against the sum of
    its children (subfunctions and residual). Children need not add up; this shows by how much.
    """
    keys = ["fiscal_year", "entity_id", "stage", "function_code"]
    scoped = ledger.filter(F.col("account_type").isin(*FUNCTION_LEVELS))
    for k in keys:
        scoped = scoped.filter(F.col(k).isNotNull())
    sums = scoped.groupBy(*keys).agg(
        F.sum(F.when(F.col("account_type") == TYPE_FUNCTION, F.col("amount"))).cast(MONEY_SUM).alias("function_amount"),
        F.sum(F.when(F.col("account_type") != TYPE_FUNCTION, F.col("amount"))).cast(MONEY_SUM).alias("children_amount"),
    )
    difference = F.col("function_amount") - F.col("children_amount")
    return sums.select(
        *keys,
        "function_amount",
        "children_amount",
        difference.alias("difference"),
        F.coalesce(difference == 0, F.lit(False)).alias("matches"),
    )


def repeated_rows(ledger: DataFrame) -> DataFrame:
    """Ledger rows that occur more than once, identical in all columns, with their count."""
    cols = list(ledger.columns)
    counted = ledger.groupBy(*cols).agg(F.count(F.lit(1)).alias("occurrences"))
    return counted.filter(F.col("occurrences") > 1)


@dataclass(frozen=True)
class CheckResult:
    step: int
    check: str
    passed: bool
    violations: int


def validation_suite(ledger: DataFrame, registry: DataFrame, cfg: QualityConfig = DEFAULT_QUALITY) -> list[CheckResult]:
    """Run the nine checks in order and stop after the first failing one."""
    checks = [
        ("check_columns", lambda: check_columns(ledger)),
        ("check_types", lambda: check_types(ledger)),
        ("check_years", lambda: check_years(ledger, cfg)),
        ("check_entity_coverage", lambda: check_entity_coverage(ledger, registry, cfg)),
        ("check_required_not_null", lambda: check_required_not_null(ledger)),
        ("check_account_types", lambda: check_account_types(ledger)),
        ("check_total_accounts", lambda: check_total_accounts(ledger)),
        ("check_conditional_nulls", lambda: check_conditional_nulls(ledger)),
        ("check_broken_characters", lambda: check_broken_characters(ledger)),
    ]
    results: list[CheckResult] = []
    for step, (name, build) in enumerate(checks, start=1):
        failing = build().agg(F.count_if(~F.col("passed")).alias("n")).first()["n"]
        results.append(CheckResult(step, name, failing == 0, int(failing)))
        if failing:
            break
    return results


def validation_report(ledger: DataFrame, registry: DataFrame, cfg: QualityConfig = DEFAULT_QUALITY) -> DataFrame:
    """The suite's report as a DataFrame: (step, check, passed, violations)."""
    results = validation_suite(ledger, registry, cfg)
    return ledger.sparkSession.createDataFrame(
        [(r.step, r.check, r.passed, r.violations) for r in results],
        "step int, check string, passed boolean, violations bigint",
    )


class ValidationError(RuntimeError):
    """Raised by ``validate_strict`` when a check fails."""


def validate_strict(ledger: DataFrame, registry: DataFrame, cfg: QualityConfig = DEFAULT_QUALITY) -> list[CheckResult]:
    """Run the suite and raise on the first failing check."""
    results = validation_suite(ledger, registry, cfg)
    failed = [r for r in results if not r.passed]
    if failed:
        raise ValidationError(f"{failed[0].check} failed with {failed[0].violations} failing rows")
    return results
