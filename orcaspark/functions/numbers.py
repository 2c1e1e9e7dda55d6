"""Numbers: safe ratios, Brazilian number parsing, report rounding and display formats.

Report rounding scales, rounds half to even and unscales (``rint(x * 10^n) / 10^n``), so 1.015
rounds to 1.01 and 0.125 to 0.12, as the published reports do. Display formats use
``format_number`` (Java ``DecimalFormat``), never ``format_string``, which rounds 2.5 up.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MAX_DECIMAL_DIGITS = 18


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as double; null when the denominator is 0 or null."""
    den = denominator.cast("double")
    return F.when(den != 0, numerator.cast("double") / den)


def ratio_if_positive(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as double, only when the denominator is above 0."""
    den = denominator.cast("double")
    return F.when(den > 0, numerator.cast("double") / den)


def _br_to_plain(text: Column) -> Column:
    # Drop every '.', then ',' becomes the decimal point.
    return F.translate(text, ",.", ".")


def parse_br_decimal(text: Column, precision: int = 18, scale: int = 2) -> Column:
    """'1.234,56' as decimal(precision, scale); null when empty or not a number of at most
    ``scale`` decimals that fits the type."""
    plain = _br_to_plain(text)
    pattern = rf"^-?[0-9]+(\.[0-9]{{1,{scale}}})?$"
    return F.when(plain.rlike(pattern), plain.try_cast(T.DecimalType(precision, scale)))


def parse_br_integer(text: Column) -> Column:
    """'1.234' as bigint; null when empty or not a whole number."""
    plain = _br_to_plain(text)
    return F.when(plain.rlike(r"^-?[0-9]+$"), plain.try_cast(T.LongType()))


def round_half_even(x: Column, digits: int) -> Column:
    """Report rounding: scale, round half to even, unscale."""
    factor = float(10**digits)
    return F.rint(x.cast("double") * factor) / factor


def _trim_zeros_keep_one(text: Column) -> Column:
    # '100.00' -> '100.0', '97.70' -> '97.7', '0.983652' unchanged.
    trimmed = F.regexp_replace(text, r"(\.[0-9]*?)0+$", "$1")
    return F.regexp_replace(trimmed, r"\.$", ".0")


def report_decimal_text(x: Column, digits: int) -> Column:
    """Report cell text of a fractional number: rounded, decimal comma, no thousands mark,
    trailing zeros trimmed but one decimal kept ('97,7', '100,0', '0,983652')."""
    rounded = round_half_even(x, digits).cast(T.DecimalType(38, digits)).cast("string")
    return F.translate(_trim_zeros_keep_one(rounded), ".", ",")


def report_money_text(x: Column) -> Column:
    """Report cell text of an exact money value (already at two decimals)."""
    text = x.cast(T.DecimalType(38, 2)).cast("string")
    return F.translate(_trim_zeros_keep_one(text), ".", ",")


def percent_label(pct: Column, digits: int = 1) -> Column:
    """'97,4%': one decimal, decimal comma, no thousands mark."""
    return F.concat(F.translate(F.format_number(pct, digits), ".,", ","), F.lit("%"))


def currency_label(value: Column) -> Column:
    """'R$ 1.315': whole reais with '.' every three digits."""
    whole = F.format_number(value, 0)
    return F.concat(F.lit("R$ "), F.translate(whole, ",", "."))


def number_label(value: Column, digits: int = 2) -> Column:
    """'1.234,56': Brazilian grouping and decimal comma."""
    text = F.format_number(value, digits)
    return F.translate(text, ",.", ".,")


def rank_label(rank: Column, total: Column) -> Column:
    """'5º/26'."""
    return F.concat(rank.cast("string"), F.lit("º/"), total.cast("string"))
