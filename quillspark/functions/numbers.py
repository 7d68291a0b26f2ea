"""Lenient and strict number parsing for exported text cells."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A metric is an optional minus sign and digits with at most one decimal point, possibly
# led or trailed by characters other than digits, '-' and '.' (such as '%', '<' or '(').
LENIENT_CELL = r"^[^0-9.\-]*+(-?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++))[^0-9.\-]*+$"
# These patterns end with \z, as $ would also match before a final line feed.
# A plain decimal: optional minus, digits, optional point followed by digits.
PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?\z"
# A plain integer: optional minus and digits.
PLAIN_INTEGER = r"^-?[0-9]+\z"


def lenient_number(text: Column) -> Column:
    """Metric cell text -> double.

    Every character other than a digit, '-', ',' or '.' becomes a space, commas are
    removed and the result trimmed; what is left must be an optional '-' then digits with
    at most one '.', else the value is null. ``12.5%`` gives 12.5, ``<0.01%`` 0.01,
    ``(5.0)`` 5.0, ``1 2`` and ``1e5`` null. Percentages are not divided by 100.

    Evaluated as one anchored regular expression on the text without commas: other
    characters may only lead or trail the number, since inside it they would leave a gap.
    """
    number = F.regexp_extract(F.replace(text, F.lit(","), F.lit("")), LENIENT_CELL, 1)
    return F.when(number != "", number.try_cast("double"))


def plain_decimal(text: Column, precision: int = 10, scale: int = 2) -> Column:
    """Plain decimal text (``-12.50``) -> decimal; anything else, '' included, -> null."""
    return F.when(text.rlike(PLAIN_DECIMAL), text.try_cast(f"decimal({precision},{scale})"))


def plain_integer(text: Column) -> Column:
    """Plain integer text -> bigint; anything else -> null."""
    return F.when(text.rlike(PLAIN_INTEGER), text.try_cast("bigint"))


def currency(text: Column, precision: int = 10, scale: int = 2) -> Column:
    """Currency text such as ``$1,234.00`` -> decimal. ``Free`` and '' give null; no trimming."""
    return plain_decimal(F.translate(text, "$,", ""), precision, scale)


def trimmed_id(text: Column) -> Column:
    """Identifier text trimmed of white space, as bigint when it is all digits."""
    t = F.regexp_replace(text, r"^\s+|\s+$", "")
    return F.when(t.rlike(r"^[0-9]+\z"), t.try_cast("bigint"))


def optional_int(text: Column) -> Column:
    """Integer text or an integer-valued decimal (``3.0``) -> bigint; null, '' or other -> null."""
    d = F.when(text.rlike(r"^-?[0-9]+(\.[0-9]*)?\z"), text.try_cast("decimal(38,9)"))
    return F.when(d == F.floor(d), d.try_cast("bigint"))
