"""Chart tables, display labels, exports and the report bundle."""

from __future__ import annotations

import csv
import io
import os

import numpy as np
import pytest
from compare import assert_same, duck

from orcaspark.jobs import analysis as A
from orcaspark.jobs import reports as R
from orcaspark.plans import bundle as bu
from orcaspark.schema import LEDGER_SCHEMA
from orcaspark.sources import sinks


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_chart_tables_match_sql(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    assert_same(R.ranking_chart_data(spark, tables), R.RANKING_CHART_DATA_SQL, tables)
    assert_same(R.trend_chart_data(spark, tables), R.TREND_CHART_DATA_SQL, tables)


def pct_label(x):
    return None if x is None else f"{np.rint(x * 10) / 10:.1f}".replace(".", ",") + "%"


def money_label(x):
    return None if x is None else "R$ " + f"{np.rint(float(x)):,.0f}".replace(",", ".")


def number_label(x):
    return None if x is None else f"{np.rint(x * 100) / 100:,.2f}".translate(str.maketrans(",.", ".,"))


def test_published_report_text(spark):
    # Published report values: the 2024 leader and the 2024 focus city.
    rows = [(5577035959.33, 5485862857.97, 1367336), (5085158644.86, 4699868969.77, 960667)]
    df = spark.createDataFrame(rows, "c double, p double, pop bigint").selectExpr(
        "p / c AS rate", "p / c * 100 AS rate_pct", "p / pop AS paid_per_capita"
    )
    got = [r["text"] for r in sinks.report_lines(df).collect()]
    assert got == ["0,983652;98,37;4012,08", "0,924233;92,42;4892,3"]
    edge = spark.createDataFrame([(1.015,), (0.125,), (100.0,)], "x double")
    assert [r["text"] for r in sinks.report_lines(edge).collect()] == ["1,01", "0,12", "100,0"]


def test_position_chart_and_labels_match_formatting(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    con = duck(tables)
    comparison = con.execute(A.FOCUS_VS_PEERS_SQL).fetchall()
    cols = [d[0] for d in con.description]
    comp = [dict(zip(cols, r)) for r in comparison if r[cols.index("fiscal_year")] == 2024]
    positions = con.execute(A.FOCUS_POSITIONS_SQL).fetchall()
    pcols = [d[0] for d in con.description]
    pos = [dict(zip(pcols, r)) for r in positions]
    expected = []
    for c in comp:
        for p in pos:
            if p["function_name"] != c["function_name"]:
                continue
            order = ["Saúde", "Educação"].index(c["function_name"]) + 1
            for metric, value, median, rank, fmt in (
                ("taxa", c["rate_pct"], c["peer_median_rate_pct"], p["rate_rank"], pct_label),
                ("per_capita", c["paid_per_capita"], c["peer_median_per_capita"], p["per_capita_rank"], money_label),
            ):
                label = None if fmt(value) is None or rank is None else f"{fmt(value)}\n{rank}º/{p['entities']}"
                expected.append((order, c["function_name"], metric, value, median, rank, p["entities"], label, fmt(median)))
    got = [tuple(r) for r in R.position_chart_data(spark, tables).collect()]

    def key(r):
        return (r[0], r[2], r[1])

    assert len(got) == len(expected)
    for g, e in zip(sorted(got, key=key), sorted(expected, key=key)):
        assert g[:3] == e[:3] and g[5:] == e[5:]
        assert g[3] == pytest.approx(e[3]) and (g[4] is None) == (e[4] is None)

    card = con.execute(A.FOCUS_SCORECARD_SQL).fetchall()
    ccols = [d[0] for d in con.description]
    expected_labels = sorted(
        (
            d["function_code"],
            d["function_name"],
            d["entity_name"],
            d["state"],
            pct_label(d["rate_pct"]),
            money_label(d["paid"]),
            number_label(d["paid_per_capita"]),
            None if d["rate_rank"] is None else f"{d['rate_rank']}º/{d['entities']}",
        )
        for d in (dict(zip(ccols, r)) for r in card)
    )
    assert sorted(tuple(r) for r in R.report_display_labels(spark, tables).collect()) == expected_labels


def test_ledger_csv_export_lines_and_round_trip(spark, data_root, scratch):
    tables = os.path.join(data_root, "odd")
    ledger = spark.read.parquet(os.path.join(tables, "ledger.parquet"))
    lines = [r["text"] for r in sinks.csv_lines(ledger).collect()]
    assert lines.count(",".join(ledger.columns)) == 1
    body = [line for line in lines if line != ",".join(ledger.columns)]
    assert len(body) == ledger.count()
    parsed = sorted(tuple(next(csv.reader(io.StringIO(line)))) for line in body)

    def text(v):
        return "" if v is None else str(v)

    expected = sorted(tuple(text(v) for v in r) for r in ledger.collect())
    assert parsed == expected
    out = os.path.join(scratch, "csv")
    sinks.write_csv(ledger, out)
    back = sinks.read_csv(spark, out, LEDGER_SCHEMA)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, ledger.collect()), key=repr)


def test_report_bundle_writes_ordered_files(spark, data_root, scratch):
    tables = os.path.join(data_root, "sf0.01")
    ledger = spark.read.parquet(os.path.join(tables, "ledger.parquet"))
    out = os.path.join(scratch, "reports")
    manifest = {r["report"]: (r["file"], r["rows"]) for r in bu.report_bundle(ledger, out).collect()}
    assert set(manifest) == {"entity_ranking", "function_ranking", "focus_vs_peers", "focus_scorecard", "subfunction_share"}
    with open(os.path.join(out, "entity_ranking.csv"), encoding="utf-8") as fh:
        text = fh.read().splitlines()
    assert text[0] == "rate_rank;entity_name;state;entity_id;population;committed;paid;rate;rate_pct;paid_per_capita"
    assert len(text) - 1 == manifest["entity_ranking"][1]
    assert [int(line.split(";")[0]) for line in text[1:]] == list(range(1, len(text)))
    export = {r["rate_rank"]: r["text"] for r in R.locale_report_export(spark, tables).collect()}
    assert export[0] == text[0] and [export[i] for i in range(1, len(text))] == text[1:]


def test_reproduce_all_stops_at_first_failure(spark, data_root):
    stages = R.reproduce_all(spark, os.path.join(data_root, "sf0.01")).orderBy("step").collect()
    assert [s["stage"] for s in stages][:1] == ["ingest"]
    assert all(s["passed"] for s in stages[:-1])
    assert stages[-1]["passed"] == (stages[-1]["stage"] == "report_bundle")


def test_report_writer_replaces_an_older_file(spark, scratch):
    df = spark.createDataFrame([(1, 0.5)], "k int, rate double")
    path = os.path.join(scratch, "r.csv")
    from pyspark.sql import functions as F

    assert bu.write_report(df, [F.col("k").asc()], path) == 1
    with open(path, encoding="utf-8") as fh:
        assert fh.read().splitlines() == ["k;rate", "1;0,5"]
    assert bu.write_report(df.withColumn("k", F.col("k") + 1), [F.col("k").asc()], path) == 1
    with open(path, encoding="utf-8") as fh:
        assert fh.read().splitlines() == ["k;rate", "2;0,5"]
