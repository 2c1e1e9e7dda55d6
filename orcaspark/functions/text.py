"""Text expressions: display names, paths and line handling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading municipal-government prefix dropped from institution names for display.
DISPLAY_PREFIX = r"^Prefeitura Municipal d[eoa] "

REPLACEMENT_CHAR = "�"


def entity_display_name(institution: Column) -> Column:
    """Institution without a leading 'Prefeitura Municipal de/do/da ' (case-sensitive)."""
    return F.regexp_replace(institution, DISPLAY_PREFIX, "")


def strip_one_cr(text: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.when(F.endswith(text, F.lit("\r")), F.left(text, F.length(text) - 1)).otherwise(text)


def parent_folder(path: Column) -> Column:
    """Name of the immediate parent folder of a file path."""
    return F.regexp_extract(path, r"/([^/]*)/[^/]*$", 1)


def year_of_folder(folder: Column) -> Column:
    """The folder as an int when it is exactly four ASCII digits, else null."""
    return F.when(folder.rlike("^[0-9]{4}$"), folder.cast("int"))


def strip_prefix(path: Column, prefix: str) -> Column:
    """``path`` without a literal leading ``prefix``; null when it does not start with it."""
    return F.when(path.startswith(prefix), F.substring(path, len(prefix) + 1, 1 << 30))


def has_replacement_char(text: Column) -> Column:
    """True when the text holds U+FFFD; false for null."""
    return F.coalesce(F.instr(text, REPLACEMENT_CHAR) > 0, F.lit(False))


def ends_with_ignore_case(text: Column, suffix: str) -> Column:
    """True when the text ends with ``suffix``, ignoring case."""
    return F.lower(text).endswith(suffix.lower())
