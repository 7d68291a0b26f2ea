"""Scalar cleaners on hand-picked values, including the awkward ones."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from quillspark.functions import csv_cells, dates, emails, flags, links, numbers, text


def one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "raw,want",
    [
        ("12.5%", 12.5), ("-3.20%", -3.2), ("1,234.5%", 1234.5), ("<0.01%", 0.01), ("(5.0)", 5.0), ("+12%", 12.0),
        ("5.4681", 5.4681), (",$5", 5.0), ("5.", 5.0), (".5", 0.5), ("—", None), ("-", None), ("", None),
        ("1 2", None), ("1e5", None), ("-$5", None), ("1.2.3", None), ("--5", None), ("5-", None), (None, None),
    ],
)
def test_lenient_number(spark, raw, want):
    assert one(spark, numbers.lenient_number, raw) == want


@pytest.mark.parametrize(
    "raw,want",
    [("$1,234.00", decimal.Decimal("1234.00")), ("$95.00", decimal.Decimal("95.00")), ("Free", None), ("", None), (" $5", None)],
)
def test_currency(spark, raw, want):
    assert one(spark, numbers.currency, raw) == want


@pytest.mark.parametrize("raw,want", [("3", 3), ("3.0", 3), ("3.5", None), ("", None), (None, None), ("x", None)])
def test_optional_int(spark, raw, want):
    assert one(spark, numbers.optional_int, raw) == want


@pytest.mark.parametrize("raw,want", [(" 1000001", 1000001), ("12a", None), ("", None)])
def test_trimmed_id(spark, raw, want):
    assert one(spark, numbers.trimmed_id, raw) == want


def test_strip_html(spark):
    assert one(spark, text.strip_html, "<p>a</p>&amp;") == "a&amp;"
    assert one(spark, text.strip_html, "1 < 2 > 0") == "1  0"
    assert one(spark, text.strip_html, "<a\nb>x") == "<a\nb>x"
    assert one(spark, text.strip_html, None) is None


def test_slugify(spark):
    assert one(spark, text.slugify, "Café: A Love Story!") == "cafe-a-love-story"
    assert one(spark, text.slugify, None) == ""
    assert one(spark, text.slugify, "  --Ünïcödé  ") == "unicode"


@pytest.mark.parametrize(
    "raw,want",
    [("1/5/2019", dt.date(2019, 1, 5)), ("01/05/2019", dt.date(2019, 1, 5)), ("2/30/2019", None), ("TBD", None), ("", None)],
)
def test_us_date(spark, raw, want):
    assert one(spark, dates.us_date, raw) == want


@pytest.mark.parametrize(
    "raw,want",
    [
        ("4/23/20", dt.date(2020, 4, 23)), ("2020-06-13", dt.date(2020, 6, 13)), ("43600", dt.date(2019, 5, 15)),
        ("2/30/2019", None), ("TBD", None), ("", None),
    ],
)
def test_sheet_date(spark, raw, want):
    assert one(spark, dates.sheet_date, raw) == want


@pytest.mark.parametrize(
    "cell,want",
    [
        ("Viewing=[9/1/19 - 9/30/19]", dt.date(2019, 9, 1)), ("Viewing=[ 10/1/22 - 10/31/22]", dt.date(2022, 10, 1)),
        ("Viewing=[2/30/19 - 3/1/19]", None), ("Viewing=[]", None), (None, None), ("Viewing=[3/1/2018 - x]", None),
    ],
)
def test_period_start(spark, cell, want):
    assert one(spark, dates.period_start, cell) == want


def test_csv_cells(spark):
    got = one(spark, csv_cells.csv_cells, 'a,,"b,""c""\nd",,"",x"y')
    assert got == ["a", "", 'b,"c"\nd', "", "", 'x"y']
    assert one(spark, csv_cells.csv_cells, "") == [""]
    assert one(spark, csv_cells.csv_cells, ",a") == ["", "a"]
    assert one(spark, csv_cells.csv_cells, ",,") == ["", "", ""]


def test_flags(spark):
    assert one(spark, flags.present_flag, "false") == "Y"
    assert one(spark, flags.present_flag, None) == "N"
    assert one(spark, flags.yes_only_flag, "yes") == "N"
    assert one(spark, flags.yes_no_or_null, "maybe") is None
    assert one(spark, flags.yes_no_or_keep, "maybe") == "maybe"
    assert one(spark, flags.true_false_or_keep, "true") == "Y"


def test_book_links(spark):
    def links_of(raw):
        return [tuple(x) for x in one(spark, links.book_site_links, raw)]

    assert links_of(None) == [("", "")]
    assert links_of('{"6": [{"name": "Apple", "url": "u6"}], "1": [{"name": "Kobo", "url": "u1"}]}') == [("Apple", "u6")]
    assert links_of('{"1": [{"url": "u"}, {"name": "Kobo"}]}') == [(None, None), ("Kobo", None)]
    assert links_of('[{"name": "Kobo", "url": "u7"}]') == [("Kobo", "u7")]
    assert links_of("{}") == []
    assert links_of('{"6": []}') == []
    assert links_of('{"9": [{"name": "Kobo", "url": "u"}]}') == [(None, None)]


def test_newsletter_links(spark):
    def links_of(raw):
        return [tuple(x) for x in one(spark, links.newsletter_links, raw)]

    assert links_of(None) == [("", "")]
    assert links_of('{"6": [{"name": "Apple", "url": "u"}]}') == [("", "")]
    assert links_of('{"1": [{"url": "u"}, {"name": "Kobo", "url": ""}]}') == [("Kobo", "")]
    assert links_of('{"1": []}') == []


@pytest.mark.parametrize(
    "raw,ok",
    [("  A@Example.COM ", True), ("a@b", False), ("a@@b.com", False), ("@b.com", False), ("a b@c.com", False), ("a@.com", False), ("a@b.", False)],
)
def test_email_validity(spark, raw, ok):
    assert one(spark, lambda c: emails.is_valid_email(emails.normalize_email(c)), raw) == ok


def test_month_starts_example(spark):
    from quillspark.operators.calendar import missing_months

    loaded = spark.createDataFrame([(dt.date(2018, 2, 1),), (dt.date(2018, 3, 15),), (dt.date(2018, 2, 1),)], "date date")
    got = [r.date for r in missing_months(spark, loaded, "2018-01-01", "2018-05-01").orderBy("date").collect()]
    assert got == [dt.date(2018, 1, 1), dt.date(2018, 3, 1), dt.date(2018, 4, 1)]
    assert missing_months(spark, loaded, "2018-05-01", "2018-05-20").count() == 0


def test_a_final_line_feed_is_other_text(spark):
    for parse, text in (
        (numbers.plain_decimal, "12"), (numbers.plain_integer, "12"), (numbers.currency, "$12.50"), (numbers.optional_int, "3.0"),
        (dates.us_date, "1/2/2020"), (dates.us_short_date, "1/2/20"), (dates.iso_date, "2020-01-02"), (dates.serial_date, "43500"),
    ):
        assert one(spark, parse, text) is not None
        assert one(spark, parse, text + "\n") is None


def test_quotes_inside_a_cell(spark):
    assert one(spark, csv_cells.csv_cells, '"abc"def,x') == ['"abc"def', "x"]
    assert one(spark, csv_cells.csv_cells, 'a "b,c" d,"e""f"') == ['a "b,c" d', 'e"f']


def test_slugs_fold_every_character(spark):
    """Against Python's own Unicode normalization, for all characters that it decomposes."""
    import re
    import unicodedata

    chars = [c for c in map(chr, range(128, 0x110000)) if unicodedata.decomposition(c) or unicodedata.combining(c)]
    titles = [f"x{c}y {c}" for c in chars]

    def slug(title: str) -> str:
        plain = "".join(c for c in unicodedata.normalize("NFKD", title.lower()) if not unicodedata.combining(c))
        return re.sub("[^a-z0-9]+", "-", plain).strip("-")

    got = spark.createDataFrame([(t,) for t in titles], "title string").select("title", text.slugify(F.col("title"))).collect()
    assert [t for t, found in got if found != slug(t)] == []
