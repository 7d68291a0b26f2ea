"""Date parsing and calendar helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day zero of spreadsheet serial dates.
SERIAL_EPOCH = "1899-12-30"


def us_date(text: Column) -> Column:
    """``m/d/yyyy`` with one- or two-digit month and day -> date; invalid dates -> null."""
    return F.when(text.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"), F.try_to_date(text, "M/d/yyyy"))


def us_short_date(text: Column) -> Column:
    """``m/d/yy`` where yy means 20yy -> date; invalid dates -> null."""
    parts = F.regexp_extract_all(text, F.lit(r"([0-9]+)"), 1)
    iso = F.concat(F.lit("20"), parts[2], F.lit("-"), parts[0], F.lit("-"), parts[1])
    return F.when(text.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}\z"), F.try_to_date(iso, "yyyy-M-d"))


def iso_date(text: Column) -> Column:
    """``yyyy-mm-dd`` -> date; invalid dates -> null."""
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(text, "yyyy-MM-dd"))


def serial_date(text: Column) -> Column:
    """Spreadsheet serial day count (days since 1899-12-30) -> date."""
    days = F.when(text.rlike(r"^[0-9]{1,6}\z"), text.try_cast("int"))
    return F.date_add(F.lit(SERIAL_EPOCH).cast("date"), days)


def sheet_date(text: Column) -> Column:
    """Date as typed in a promotion sheet: m/d/yyyy, m/d/yy, ISO or a serial day; else null."""
    return F.coalesce(us_date(text), us_short_date(text), iso_date(text), serial_date(text))


def period_start(cell: Column) -> Column:
    """Start date of a report period cell shaped ``Label=[m/d/yy - m/d/yy]``.

    Spaces are ignored; the date must follow ``=[`` directly; yy means 20yy.
    """
    pat = r"=\[([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})(?![0-9])"
    squeezed = F.replace(cell, F.lit(" "), F.lit(""))
    m = F.regexp_extract(squeezed, pat, 1)
    d = F.regexp_extract(squeezed, pat, 2)
    y = F.regexp_extract(squeezed, pat, 3)
    iso = F.concat(F.lit("20"), y, F.lit("-"), m, F.lit("-"), d)
    return F.when(squeezed.rlike(pat), F.try_to_date(iso, "yyyy-M-d"))


def path_date(path: Column) -> Column:
    """The last ``yyyyMMdd`` date named in a file path."""
    digits = F.regexp_extract(path, r"([0-9]{8})[^0-9]*$", 1)
    return F.when(digits != "", F.try_to_date(digits, "yyyyMMdd"))


def month_index(d: Column) -> Column:
    """Months since year 0, so that differences are whole calendar months."""
    return F.year(d) * 12 + F.month(d)
