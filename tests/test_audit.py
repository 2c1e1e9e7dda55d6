"""Audit samples, invented amounts, balanced subfunctions, span medians, report versions and linked names."""

from __future__ import annotations

import datetime
import os
import random
from collections import defaultdict
from decimal import Decimal

import pytest
import reference_model as model
from pyspark.sql import functions as F

from orcaspark.jobs import analysis, ingest, quality
from orcaspark.operators import audit, names, span_medians
from orcaspark.sources.tables import read_ledger


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request, data_root) -> str:
    return os.path.join(data_root, request.param)


def test_audit_samples_estimate_the_money(spark, tables):
    ledger = read_ledger(spark, tables)
    paid = ledger.filter("account_type = 'função' and stage = 'Despesas Pagas' and amount > 0")
    money = {r[0]: (float(r[1]), r[2]) for r in paid.groupBy("fiscal_year").agg(F.sum("amount"), F.count("*")).collect()}
    sample = quality.audit_sample(spark, tables)
    rows = sorted(map(tuple, sample.collect()), key=str)
    assert rows == sorted(map(tuple, audit.audit_sample(ledger.repartition(7)).collect()), key=str)
    assert rows != sorted(map(tuple, audit.audit_sample(ledger, seed=1).collect()), key=str)
    for year, (total, n) in money.items():
        own = [r for r in rows if r[0] == year]
        assert len(own) == min(200, n)
        assert abs(sum(r[-1] for r in own) - total) < 0.3 * total
    # Rows above their year's threshold are never left out.
    threshold = {r[0]: r[-2] for r in rows}
    large = sum(float(r["amount"]) > threshold[r["fiscal_year"]] for r in paid.select("fiscal_year", "amount").collect())
    assert large == sum(float(r[-3]) > r[-2] for r in rows)


def test_small_years_are_taken_whole_and_samples_are_fair(spark):
    schema = "fiscal_year int, institution string, entity_id string, state string, account string, account_id string, account_type string, stage string, amount decimal(18,2)"
    row = lambda year, amount: (year, "Made up", "1", None, "10 - Saúde", "x", "função", "Despesas Pagas", Decimal(amount))
    rows = [row(2020, 5)] * 3 + [row(2021, 1 + i % 40) for i in range(1000)]
    ledger = spark.createDataFrame(rows, schema).checkpoint()
    small = audit.audit_sample(ledger).filter("fiscal_year = 2020").collect()
    assert [(r.amount, r.threshold, r.estimate) for r in small] == [(5, 0.0, 5.0)] * 3
    runs = [audit.audit_sample(ledger, seed).filter("fiscal_year = 2021").withColumn("run", F.lit(seed)) for seed in range(25)]
    every = runs[0]
    for run in runs[1:]:
        every = every.unionByName(run)
    sums = [r[1] for r in every.groupBy("run").agg(F.sum("estimate")).collect()]
    total = sum(1 + i % 40 for i in range(1000))
    assert abs(sum(sums) / len(sums) - total) < 0.05 * total  # four standard errors of 25 runs


def test_invented_amounts_are_found(spark, monkeypatch):
    rng = random.Random(6)
    rows = []
    for entity in range(60):
        for _ in range(400):
            cents = rng.randrange(1, 10**7)
            rows.append((str(entity), 2020 + cents % 3, Decimal(cents - cents % 5 if entity >= 55 else cents) / 100))
    rows += [("few", 2020, Decimal(i)) for i in range(49)] + [("none", 2020, Decimal(0))] * 3
    ledger = spark.createDataFrame([*rows, *rows[::3]], "entity_id string, fiscal_year int, amount decimal(18,2)")
    found = {r.entity_id: r for r in audit.invented_amounts(ledger).collect()}
    assert {e for e, r in found.items() if r.suspicious} == {str(e) for e in range(55, 60)}
    assert (found["few"].amounts, found["few"].statistic, found["few"].adjusted_p) == (48, None, None)
    assert (found["none"].amounts, found["none"].suspicious) == (0, False)
    tested = sorted((audit.chance_of_digits(r.statistic), e) for e, r in found.items() if r.statistic is not None)
    for i, (_, entity) in enumerate(tested):
        least = min(len(tested) * p / j for j, (p, _) in enumerate(tested[i:], i + 1))
        assert found[entity].adjusted_p == pytest.approx(least if least >= 1e-9 else 0.0, rel=1e-9)
    monkeypatch.setattr(audit, "BLOCK", 7)
    assert {r.entity_id: r.adjusted_p for r in audit.invented_amounts(ledger).collect()} == {e: r.adjusted_p for e, r in found.items()}
    assert audit.chance_of_digits(16.919) == pytest.approx(0.05, abs=1e-5)  # a table value


def test_balanced_subfunctions_add_up_both_ways(spark, tables):
    rows = read_ledger(spark, tables).filter("stage = 'Despesas Pagas' and state is not null and function_code is not null").collect()
    whole, children = defaultdict(Decimal), defaultdict(Decimal)
    for r in rows:
        key = (r.fiscal_year, r.state, r.function_code)
        if r.account_type == "função":
            whole[key, r.entity_id] += r.amount
        elif r.account_type in ("subfunção", "demais_subfunções") and r.account_code is not None:
            children[key, r.entity_id, r.account_code] += r.amount
    got = analysis.balanced_subfunctions(spark, tables).collect()
    by_group = defaultdict(list)
    for r in got:
        by_group[r.fiscal_year, r.state, r.function_code].append(r)
        assert r.reported == max(children.get(((r.fiscal_year, r.state, r.function_code), r.entity_id, r.account_code), 0), 0)
    money = defaultdict(Decimal)
    for (key, entity, account), amount in children.items():
        if whole.get((key, entity), 0) > 0 and amount > 0:
            money[key] += amount
    assert set(by_group) == set(money)
    for key, own in by_group.items():
        total = {e: float(r) for (k, e), r in whole.items() if k == key and r > 0}
        columns, sums, reported = defaultdict(float), defaultdict(float), defaultdict(float)
        for r in own:
            sums[r.entity_id] += r.balanced
            columns[r.account_code] += r.balanced
            reported[r.account_code] += float(r.reported)
        assert sums == pytest.approx(total, rel=1e-6)
        assert len(own) == len(total) * len(columns)
        share = {a: x / float(money[key]) * sum(total.values()) for a, x in reported.items()}
        assert columns == pytest.approx(share, rel=1e-6)


def test_span_medians_within_rank_error_and_new_years_add_up(spark, tables, scratch):
    execution = analysis.function_execution(spark, tables).checkpoint()
    rows = [r for r in execution.collect() if r.entity_id != "7000001"]
    path = os.path.join(scratch, "summaries")
    span_medians.write_summaries(execution.filter("fiscal_year < 2024"), path)
    span_medians.write_summaries(execution.filter("fiscal_year >= 2024"), path)
    got = span_medians.medians_of_spans(spark, path).collect()
    years = sorted({r.fiscal_year for r in rows})
    expected = {(a, b, r.function_name) for a in years for b in years for r in rows if a <= r.fiscal_year <= b}
    assert {(r.first_year, r.last_year, r.function_name) for r in got} == expected and len(got) == len(expected)
    for r in got:
        own = [x for x in rows if r.first_year <= x.fiscal_year <= r.last_year and x.function_name == r.function_name]
        assert r.peers == len(own)
        for value, median in (("rate", r.median_rate), ("paid_per_capita", r.median_per_capita)):
            values = sorted(x[value] for x in own if x[value] is not None)
            if not values:
                assert median is None
                continue
            ranks = [i for i, v in enumerate(values, 1) if v == median]
            room = max(1, 0.01 * len(values))
            assert any(abs(i - 0.5 * len(values)) <= room for i in ranks), (median, len(values), ranks)


def test_reports_as_known(spark, tables):
    archives = spark.read.parquet(f"{tables}/report_archives.parquet").collect()
    usable, sums = defaultdict(list), {}
    for a in archives:
        lines = model.report_lines(a.content) if a.path.lower().endswith(".zip") and model.folder_year(a.path) else None
        if not lines or len(lines) < 4 or lines[3].removesuffix("\r") != model.HEADER:
            continue
        usable[a.path[len(model.ARCHIVE_ROOT) :].rsplit("/", 1)[0]].append((a.modification_time, a.path))
        parsed, _ = model.parse_landed([(a.path, i, t) for i, t in enumerate(lines, 1)])
        money = dict.fromkeys(("Despesas Empenhadas", "Despesas Pagas"), Decimal(0))
        for r in parsed:
            if r[7] in money and r[10] is not None and r[8] and r[8][:2].isdigit() and r[8][2:5] == " - " and len(r[8]) > 5:
                money[r[7]] += r[10]
        sums[a.path] = tuple(money.values())
    times = [t for own in usable.values() for t, _ in own]
    month, last, expected = min(times).date().replace(day=1), max(times).date().replace(day=1), set()
    while month <= last:
        after = (month + datetime.timedelta(days=32)).replace(day=1)
        for target, own in usable.items():
            here = [v for v in own if v[0].date() < after]
            path = max(here)[1] if here else None
            expected.add((month, target, path, len(here), *(sums[path] if path else (None, None))))
        month = after
    got = [tuple(r) for r in ingest.reports_as_known(spark, tables).collect()]
    assert len(got) == len(expected) and set(got) == expected


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_linked_names_equal_all_pairs(spark):
    rng = random.Random(3)
    made = lambda: "".join(rng.choice("abÉ ") for _ in range(rng.choice([0, 1, 2, 5, 8, 9, 10, 11, 14])))
    registry = [(str(i), f"Prefeitura de {made()}" if i % 2 else made()) for i in range(60)]
    written = []
    for code, name in registry:
        for _ in range(3):
            at = rng.randrange(len(name) + 1)
            name = rng.choice([name[:at] + "x" + name[at:], name[:at] + name[at + 1 :], name.upper(), f"  {name}"])
            written.append((name, rng.choice([code, "7"])))
    written += [(None, "1"), ("ab", None)]
    expected = {}
    for name, code in written:
        near = [] if name is None else [(edits(names.plain_name(name), names.plain_name(n)), c, n) for c, n in registry]
        best = min((d for d, _, _ in near if d <= 2), default=None)
        near = sorted((c, n) for d, c, n in near if d == best)
        agrees = code in [c for c, _ in near] if near else None
        expected[name, code] = (best, len(near), *(near[0] if near else (None, None)), agrees)
    frames = spark.createDataFrame(written, "written string, entity_id string"), spark.createDataFrame(registry, "entity_id string, institution string")
    got = {(r[0], r[1]): tuple(r)[2:] for r in names.linked_names(*frames).collect()}
    assert got == expected
