"""Small hand-built ledgers for the edge cases of measures, ranks, shares, labels and checks."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from orcaspark.config import AnalysisConfig
from orcaspark.operators import execution as ex
from orcaspark.operators import peers as pe
from orcaspark.operators import quality as q
from orcaspark.operators import subfunctions as sf
from orcaspark.operators.ordering import exact_median_by, row_number_by
from orcaspark.schema import LEDGER_COLUMNS, LEDGER_SCHEMA

CFG = AnalysisConfig(reference_year=2024, complete_years=(2023, 2024), focus_entity="0000009")
COMMITTED, PAID = "Despesas Empenhadas", "Despesas Pagas"
NAMES = [("10", "Saúde"), ("12", "Educação"), ("04", "Administração")]


def row(entity, stage, amount, year=2024, label="10 - Saúde", population=1000, institution=None, **extra):
    """One ledger row; the institutions and amounts are made up for the test."""
    values = {
        "fiscal_year": year,
        "institution": institution or f"Prefeitura Municipal de Cidade {entity} - AA",
        "entity_id": entity,
        "state": "AA",
        "population": population,
        "stage": stage,
        "account": label,
        "account_type": "função",
        "account_code": label[:2],
        "account_name": label[5:],
        "function_code": label[:2],
        "function_name": label[5:],
        "subfunction_code": None,
        "subfunction_name": None,
        "account_id": "id",
        "amount": None if amount is None else Decimal(str(amount)),
    }
    values.update(extra)
    return tuple(values[c] for c in LEDGER_COLUMNS)


def frame(spark, rows):
    return spark.createDataFrame(rows, LEDGER_SCHEMA)


def by_entity(df, *cols):
    return {r["entity_id"]: tuple(r[c] for c in cols) for r in df.collect()}


def test_measures(spark):
    ledger = frame(
        spark,
        [
            row("0000001", COMMITTED, 100),  # no paid row: paid 0, rate 0
            row("0000002", PAID, 50),  # committed absent: rate null
            row("0000003", COMMITTED, 0),
            row("0000003", PAID, 50),  # committed 0: rate null
            row("0000004", COMMITTED, -10),
            row("0000004", PAID, 50),  # committed negative: rate null
            row("0000005", COMMITTED, 100),
            row("0000005", PAID, 120),  # rate 1.2, listed as overpayment
            row("0000006", COMMITTED, 100),
            row("0000006", PAID, 30),
            row("0000006", PAID, 20),  # two paid rows add up
            row("0000007", COMMITTED, 100, population=None),  # null population: dropped
            row("0000008", COMMITTED, 100, population=0),
            row("0000008", PAID, 10, population=0),  # population 0: null per capita
            row("0000010", "Despesas Pagas ", 99),  # stage with a trailing blank: not paid
            row("0000010", COMMITTED, 10),
        ],
    )
    execution = ex.function_execution(ledger, CFG)
    got = by_entity(execution, "committed", "paid", "rate", "paid_per_capita")
    assert got["0000001"] == (Decimal("100.00"), Decimal("0.00"), 0.0, 0.0)
    assert got["0000002"][2] is None and got["0000003"][2] is None and got["0000004"][2] is None
    assert got["0000005"][2] == pytest.approx(1.2)
    assert got["0000006"][1] == Decimal("50.00")
    assert "0000007" not in got
    assert got["0000008"][3] is None
    assert got["0000010"][1] == Decimal("0.00")
    over = by_entity(ex.overpayment_review(execution), "excess", "rate_pct")
    assert set(over) == {"0000002", "0000003", "0000004", "0000005"}
    assert over["0000005"][0] == Decimal("20.00") and over["0000003"][1] is None
    ranks = by_entity(pe.function_rank_table(execution), "rate_rank")
    assert ranks["0000002"] == (None,) and ranks["0000005"] == (1,)


def test_competition_and_ordinal_ranks(spark):
    ledger = frame(
        spark,
        [row(e, COMMITTED, 100) for e in ("0000001", "0000002", "0000003")]
        + [row("0000001", PAID, 100), row("0000002", PAID, 100), row("0000003", PAID, 90)],
    )
    execution = ex.function_execution(ledger, CFG)
    assert by_entity(pe.function_rank_table(execution), "rate_rank") == {"0000001": (1,), "0000002": (1,), "0000003": (3,)}
    assert by_entity(ex.entity_ranking(execution, CFG), "rate_rank") == {"0000001": (1,), "0000002": (2,), "0000003": (3,)}


def test_peer_median_and_gap(spark):
    rates = {"0000001": 20, "0000002": 40, "0000003": 60, "0000004": 100, "0000009": 90}
    rows = []
    for e, paid in rates.items():
        rows += [row(e, COMMITTED, 100), row(e, PAID, paid)]
    rows += [row("0000009", COMMITTED, 100, label="04 - Administração"), row("0000009", PAID, 50, label="04 - Administração")]
    execution = ex.function_execution(frame(spark, rows), CFG)
    stats = {r["function_name"]: r for r in pe.peer_stats(execution, CFG).collect()}
    assert stats["Saúde"]["median_rate"] == pytest.approx(0.5)
    assert stats["Saúde"]["mean_rate"] == pytest.approx(0.55)
    assert "Administração" not in stats
    cmp = {r["function_name"]: r for r in pe.focus_vs_peers(execution, CFG).collect()}
    assert cmp["Saúde"]["rate_gap_points"] == pytest.approx(40.0)
    loo = {r["entity_id"]: r["peer_median_rate"] for r in pe.peer_comparison_all_entities(execution, CFG).collect() if r["function_name"] == "Saúde"}
    assert loo["0000009"] == pytest.approx(0.5) and loo["0000004"] == pytest.approx(0.5) and loo["0000001"] == pytest.approx(0.75)


def test_focus_without_peers_is_kept(spark):
    rows = [row("0000009", COMMITTED, 100), row("0000009", PAID, 80)]
    out = pe.focus_vs_peers(ex.function_execution(frame(spark, rows), CFG), CFG).collect()
    assert len(out) == 1 and out[0]["peer_median_rate_pct"] is None and out[0]["rate_gap_points"] is None


def test_shares_use_the_reported_parent(spark):
    parent = dict(function_code="10", function_name="Saúde")
    sub = dict(parent, account_type="subfunção", subfunction_code="301", subfunction_name="Atenção Básica", account_code="10.301", account_name="Atenção Básica")
    res = dict(parent, account_type="demais_subfunções", account_code="FU10", account_name="Demais Subfunções")
    rows = [
        row("0000009", PAID, 100),
        row("0000009", PAID, 30, label="10.301 - Atenção Básica", **sub),
        row("0000009", PAID, 20, label="FU10 - Demais Subfunções", **res),
    ]
    ledger = frame(spark, rows)
    shares = {r["account_code"]: r["share_pct"] for r in sf.subfunction_share(ledger, ex.function_execution(ledger, CFG), CFG).collect()}
    assert shares == {"10.301": pytest.approx(30.0), "FU10": pytest.approx(20.0)}


LABELS = {
    "Despesas Intraorçamentárias": ("total", None, "Despesas Intraorçamentárias", None, None, None, None),
    "01 - Legislativa": ("função", "01", "Legislativa", "01", "Legislativa", None, None),
    "01.031 - Ação Legislativa": ("subfunção", "01.031", "Ação Legislativa", "01", None, "031", "Ação Legislativa"),
    "FU12 - Demais Subfunções": ("demais_subfunções", "FU12", "Demais Subfunções", "12", "Educação", None, None),
    "10 - Saúde - Extra": ("função", "10", "Saúde - Extra", "10", "Saúde - Extra", None, None),
    "21 - Outra": ("função", "21", "Outra", "21", "Outra", None, None),
    "21.001 - Outra": ("subfunção", "21.001", "Outra", "21", None, "001", "Outra"),
    "FU21 - Outra": ("demais_subfunções", "FU21", "Outra", "21", None, None, None),
}
UNCLASSIFIED = ["1 - X", "10-X", "10.30 - X", "fu10 - X", " 10 - X", "10 - ", "１０ - X"]


def test_every_check_fails_on_its_corruption(spark):
    good = frame(
        spark,
        [
            row("0000001", COMMITTED, 100, year=y, **kw)
            for y in (2019, 2020, 2021, 2022, 2023, 2024, 2025)
            for kw in (
                {},
                dict(label="Despesas Exceto Intraorçamentárias", account_type="total", account_code=None, account_name="Despesas Exceto Intraorçamentárias", function_code=None, function_name=None),
                dict(label="10.301 - AB", account_type="subfunção", account_code="10.301", account_name="AB", subfunction_code="301", subfunction_name="AB"),
                dict(label="FU10 - Demais", account_type="demais_subfunções", account_code="FU10", account_name="Demais"),
            )
        ],
    )

    def failing(df):
        return df.filter(~F.col("passed")).count()

    checks = [q.check_years, q.check_required_not_null, q.check_account_types, q.check_total_accounts, q.check_conditional_nulls, q.check_broken_characters]
    for check in checks:
        assert failing(check(good)) == 0, check.__name__
    assert failing(q.check_years(good.filter(F.col("fiscal_year") != 2020))) == 1
    assert failing(q.check_required_not_null(good.withColumn("state", F.lit(None).cast("string")))) == 1
    assert failing(q.check_account_types(good.filter(F.col("account_type") != "demais_subfunções"))) == 1
    retyped = good.withColumn("account_type", F.when(F.col("account_type") == "total", "função").otherwise(F.col("account_type")))
    assert failing(q.check_total_accounts(retyped)) == 1
    for column, value in [("account_code", None), ("subfunction_code", "999")]:
        assert failing(q.check_conditional_nulls(good.withColumn(column, F.lit(value).cast("string")))) >= 1
    # A made-up broken decoding in one institution name.
    broken = good.withColumn("institution", F.concat(F.col("institution"), F.lit("�")))
    assert [r["column"] for r in q.check_broken_characters(broken).collect() if not r["passed"]] == ["institution"]


def test_positions_do_not_depend_on_partitioning(spark):
    df = spark.range(0, 5000).select((F.col("id") % 7).alias("g"), ((F.col("id") * 37) % 101).cast("double").alias("v"), F.col("id"))
    order = [F.col("v").asc(), F.col("id").asc()]
    numbered = df.withColumn("p", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
    window = {(r["g"], r["id"]): r["p"] for r in numbered.collect()}
    for parts in (1, 13):
        sorted_plan = row_number_by(df.repartition(parts), ["g"], order, "p")
        assert {(r["g"], r["id"]): r["p"] for r in sorted_plan.collect()} == window
    exact = {r["g"]: r["m"] for r in df.groupBy("g").agg(F.median("v").alias("m")).collect()}
    medians = {r["g"]: r["m"] for r in exact_median_by(df.repartition(5), ["g"], "v", "m", ["id"]).collect()}
    assert medians == pytest.approx(exact)


def test_strict_validation_raises_on_first_failure(spark, data_root):
    import os

    ledger = spark.read.parquet(os.path.join(data_root, "sf0.001", "ledger.parquet"))
    registry = spark.read.parquet(os.path.join(data_root, "sf0.001", "entity_registry.parquet"))
    swapped = ledger.select("institution", "fiscal_year", *ledger.columns[2:])
    with pytest.raises(q.ValidationError, match="check_columns"):
        q.validate_strict(swapped, registry)
    report = q.validation_report(swapped, registry).collect()
    assert [(r["step"], r["check"], r["passed"]) for r in report] == [(1, "check_columns", False)]


def test_leave_one_out_median_matches_brute_force(spark):
    import random
    import statistics

    rng = random.Random(11)
    rows = []
    for g in range(6):
        for member in range(rng.randint(1, 9)):
            # Some members own several values (and some own only nulls) in a group.
            for _ in range(rng.choice([1, 1, 1, 2, 3])):
                value = rng.choice([None, rng.randint(0, 20) / 4])
                rows.append((g, f"m{member}", value))
    df = spark.createDataFrame(rows, "g int, member string, v double")
    expected = {}
    for g, member, _ in rows:
        others = [v for gg, mm, v in rows if gg == g and mm != member and v is not None]
        expected[(g, member)] = statistics.median(others) if others else None
    got = {(r["g"], r["member"]): r["m"] for r in pe.leave_one_out_median(df, ["g"], "member", "v", "m").collect()}
    assert got.keys() == expected.keys()
    for key, value in expected.items():
        assert (got[key] is None) == (value is None) and (value is None or got[key] == pytest.approx(value)), key


def test_command_line_validation_exit_status(spark, data_root, scratch, capsys):
    import os

    from orcaspark.__main__ import main

    # The given tables are dirty, so validation stops at a failing check with status 1.
    assert main(["validate", os.path.join(data_root, "sf0.001")]) == 1
    assert "FAILED" in capsys.readouterr().out
    assert main(["consolidate", os.path.join(data_root, "sf0.001"), os.path.join(scratch, "ledger.parquet")]) == 0
    assert os.path.isdir(os.path.join(scratch, "ledger.parquet"))
    assert main(["query", "entity_ranking", os.path.join(data_root, "sf0.001"), "--rows", "3"]) == 0


def test_display_names_and_folder_years(spark):
    from orcaspark.functions.text import entity_display_name, parent_folder, year_of_folder

    # Made-up institution names.
    names = {
        "Prefeitura Municipal de Alfa - AA": "Alfa - AA",
        "Prefeitura Municipal do Beta - BB": "Beta - BB",
        "Prefeitura Municipal da Gama - CC ": "Gama - CC ",
        "Prefeitura Municipal De Delta - DD": "Prefeitura Municipal De Delta - DD",
        " Prefeitura Municipal de Eta - EE": " Prefeitura Municipal de Eta - EE",
        "Câmara Prefeitura Municipal de Zeta - FF": "Câmara Prefeitura Municipal de Zeta - FF",
        "Prefeitura Municipal de Ômega � - GG": "Ômega � - GG",
    }
    df = spark.createDataFrame([(k,) for k in names], "i string")
    assert {r["i"]: r["n"] for r in df.select("i", entity_display_name(F.col("i")).alias("n")).collect()} == names
    paths = {
        "/lake/zips/AA/2024/a.zip": 2024,
        "/lake/zips/AA/20x6/a.zip": None,
        "/lake/zips/AA/26/a.zip": None,
        "/lake/zips/AA/2026/extra/a.zip": None,
        "/lake/zips/AA/２０２４/a.zip": None,
    }
    df = spark.createDataFrame([(k,) for k in paths], "p string")
    got = {r["p"]: r["y"] for r in df.select("p", year_of_folder(parent_folder(F.col("p"))).alias("y")).collect()}
    assert got == paths


def test_landed_lines_count_fields_as_they_are_split(spark):
    from orcaspark.functions.text import strip_one_cr
    from orcaspark.sources.landed import HEADER_TEXT, parse_failures

    # Made-up lines: a very long quoted field, quotes inside a field, doubled quotes and an empty field.
    starts = {'"' + "x;" * 50_000 + '";b': 2, 'Fundo "A;B" x;c': 3, '"a ""b;c""";d': 2, '"";d': 2, '""': 1}
    lines = [start + ";1" * (8 - n + more) for start, n in starts.items() for more in (-1, 0, 1)]
    rows = [("/x/2023/a.csv", i, t) for i, t in enumerate(["", "", "", HEADER_TEXT, *lines], 1)]
    found = parse_failures(spark.createDataFrame(rows, "path string, line_no int, text string")).filter("reason = 'campos'")
    assert {r["line_no"] for r in found.collect()} == {i for i in range(5, 5 + len(lines)) if (i - 5) % 3 != 1}
    ends = spark.createDataFrame([("a\r\r",), ("a\r\u0085",), ("a",), ("",)], "t string")
    assert [r[0] for r in ends.select(strip_one_cr(F.col("t"))).collect()] == ["a\r", "a\r\u0085", "a", ""]


def test_percent_label_rounds_the_value_itself(spark):
    from orcaspark.functions.numbers import percent_label

    values = [97.35, 97.25, 1234.05, 0.0, -2.55]
    got = [r[0] for r in spark.createDataFrame([(v,) for v in values], "v double").select(percent_label(F.col("v"))).collect()]
    assert got == [f"{v:.1f}%".replace(".", ",") for v in values]
