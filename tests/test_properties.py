"""Properties: number parsing and report formatting agree with plain Python on random input;
approximate peer medians stay within their stated rank error."""

from __future__ import annotations

import os
import re
from decimal import Decimal

import numpy as np
from compare import duck
from hypothesis import given, settings
from hypothesis import strategies as st

from orcaspark.functions.numbers import parse_br_decimal, parse_br_integer, report_decimal_text
from orcaspark.jobs import analysis as A

NUMBER_TEXT = st.one_of(
    st.from_regex(r"-?[0-9]{1,3}(\.[0-9]{3}){0,4},[0-9]{1,3}", fullmatch=True),
    st.from_regex(r"-?[0-9]{1,18}(,[0-9]{0,2})?", fullmatch=True),
    st.text(alphabet="0123456789.,-R$ NA", max_size=12),
)


def py_decimal(text):
    plain = text.replace(".", "").replace(",", ".")
    if not re.fullmatch(r"-?[0-9]+(\.[0-9]{1,2})?", plain):
        return None
    value = Decimal(plain)
    return value.quantize(Decimal("0.01")) if abs(value) < Decimal(10) ** 16 else None


def py_integer(text):
    plain = text.replace(".", "").replace(",", ".")
    if not re.fullmatch(r"-?[0-9]+", plain):
        return None
    value = int(plain)
    return value if -(2**63) <= value < 2**63 else None


@settings(max_examples=8, deadline=None)
@given(st.lists(NUMBER_TEXT, min_size=1, max_size=60))
def test_brazilian_numbers_parse_like_python(spark, texts):
    from pyspark.sql import functions as F

    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select("t", parse_br_decimal(F.col("t")).alias("d"), parse_br_integer(F.col("t")).alias("i")).collect()
    for r in got:
        assert r["d"] == py_decimal(r["t"]), r["t"]
        assert r["i"] == py_integer(r["t"]), r["t"]


def py_report_text(x, digits):
    rounded = np.rint(x * 10**digits) / 10**digits + 0.0  # report text never shows a negative zero
    text = f"{Decimal(rounded).quantize(Decimal(1).scaleb(-digits)):f}"
    text = text.rstrip("0")
    text = text + "0" if text.endswith(".") else text
    return text.replace(".", ",")


@settings(max_examples=8, deadline=None)
@given(st.lists(st.floats(min_value=-1e9, max_value=1e9, allow_nan=False), min_size=1, max_size=60))
def test_report_text_matches_python(spark, values):
    from pyspark.sql import functions as F

    df = spark.createDataFrame([(v,) for v in values], "x double")
    for digits in (2, 6):
        for r in df.select("x", report_decimal_text(F.col("x"), digits).alias("s")).collect():
            assert r["s"] == py_report_text(r["x"], digits), (r["x"], digits)


def test_approx_peer_medians_within_rank_error(spark, data_root):
    tables = os.path.join(data_root, "sf0.1")
    con = duck(tables)
    rows = con.execute(
        f"WITH {A.EXECUTION_CTE} SELECT fiscal_year, function_name, list(rate ORDER BY rate) FILTER (WHERE rate IS NOT NULL), "
        "list(paid_per_capita ORDER BY paid_per_capita) FILTER (WHERE paid_per_capita IS NOT NULL), COUNT(*) "
        "FROM function_execution WHERE entity_id <> '7000001' GROUP BY ALL"
    ).fetchall()
    exact = {(y, f): (rates or [], ppcs or [], n) for y, f, rates, ppcs, n in rows}
    got = A.approx_peer_stats(spark, tables).collect()
    assert len(got) == len(exact)
    for r in got:
        rates, ppcs, n = exact[(r["fiscal_year"], r["function_name"])]
        assert r["peers"] == n
        for values, approx in ((rates, r["approx_median_rate"]), (ppcs, r["approx_median_per_capita"])):
            if not values:
                assert approx is None
                continue
            size = len(values)
            tolerance = max(1, 0.01 * size)
            ranks = [i + 1 for i, v in enumerate(values) if v == approx]
            assert ranks and any(abs(k - 0.5 * size) <= tolerance for k in ranks)
