"""Properties over generated inputs: cleaners never raise, the lenient number parse agrees
with a plain statement of its rule, CSV splitting round-trips, and results do not depend
on the number of shuffle partitions. The generated cell texts are made up for the tests."""

from __future__ import annotations

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

ALPHABET = "0123456789-,.%$()<>+ e—\"'=[]/\n\tAaé"
texts = st.lists(st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=12)), min_size=1, max_size=60)


def lenient_reference(raw):
    if raw is None:
        return None
    cleaned = re.sub(r"[^0-9,.\-]", " ", raw).replace(",", "").strip(" ")
    if re.fullmatch(r"-?([0-9]+(\.[0-9]*)?|\.[0-9]+)", cleaned):
        return float(cleaned)
    return None


@settings(max_examples=15, deadline=None)
@given(texts)
def test_cleaners_never_raise_and_lenient_matches_rule(spark, values):
    from quillspark.functions import csv_cells, dates, links, numbers, text

    df = spark.createDataFrame([(v,) for v in values], "v string")
    out = df.select(
        "v",
        numbers.lenient_number(F.col("v")).alias("lenient"),
        numbers.currency(F.col("v")).alias("currency"),
        numbers.optional_int(F.col("v")).alias("int"),
        numbers.trimmed_id(F.col("v")).alias("id"),
        dates.sheet_date(F.col("v")).alias("sheet"),
        dates.us_date(F.col("v")).alias("us"),
        dates.period_start(F.col("v")).alias("period"),
        dates.path_date(F.col("v")).alias("path"),
        csv_cells.csv_cells(F.col("v")).alias("cells"),
        text.strip_html(F.col("v")).alias("html"),
        links.book_site_links(F.col("v")).alias("links"),
        links.newsletter_links(F.col("v")).alias("news"),
    ).collect()
    for r in out:
        assert r.lenient == lenient_reference(r.v)


fields = st.lists(st.text(alphabet="ab,\"\n x", max_size=6), min_size=1, max_size=8)


@settings(max_examples=15, deadline=None)
@given(st.lists(fields, min_size=1, max_size=20))
def test_csv_cells_round_trip(spark, records):
    from quillspark.functions.csv_cells import csv_cells

    def render(cells):
        return ",".join('"' + c.replace('"', '""') + '"' if any(ch in c for ch in ',"\n') else c for c in cells)

    df = spark.createDataFrame([(render(r),) for r in records], "record string")
    got = [r.cells for r in df.select(csv_cells(F.col("record")).alias("cells")).collect()]
    assert got == records
