"""Retailer link lists stored as raw JSON in book and newsletter documents.

A book's field is either an object keyed by site id (``"6"`` is preferred, then ``"1"``)
or a bare list of ``{name, url}`` entries. Newsletter documents only use key ``"1"``.
Parsing uses Spark's VARIANT type, so both shapes are resolved without a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ENTRY = "array<struct<name: string, url: string>>"
LINK = "struct<retailer: string, product_uri: string>"


def _entries(list_variant: Column) -> Column:
    return F.try_variant_get(list_variant, "$", ENTRY)


def _as_links(entries: Column, keep_nameless: bool) -> Column:
    if not keep_nameless:
        entries = F.filter(entries, lambda e: e["name"].isNotNull())
    return F.transform(
        entries,
        lambda e: F.when(
            e["name"].isNotNull(), F.struct(e["name"].alias("retailer"), e["url"].alias("product_uri"))
        ).otherwise(F.struct(F.lit(None).cast("string").alias("retailer"), F.lit(None).cast("string").alias("product_uri"))),
    )


def _placeholder(retailer, uri) -> Column:
    return F.array(F.struct(F.lit(retailer).cast("string").alias("retailer"), F.lit(uri).cast("string").alias("product_uri")))


def book_site_links(raw: Column) -> Column:
    """A book's ``retailer_site_links`` -> array of (retailer, product_uri).

    Null gives one ('', ''). An object gives its list under "6", else under "1"; an object
    with neither key gives nothing when empty and one (null, null) otherwise. A bare list is
    itself the list. Nameless entries become (null, null). An empty list gives nothing.
    """
    v = F.try_parse_json(raw)
    obj = F.try_variant_get(v, "$", "map<string, variant>")
    arr = F.try_variant_get(v, "$", "array<variant>")
    chosen = F.when(F.map_contains_key(obj, F.lit("6")), obj["6"]).when(F.map_contains_key(obj, F.lit("1")), obj["1"])
    listed = F.coalesce(_as_links(_entries(chosen), True), F.array().cast(f"array<{LINK}>"))
    return (
        F.when(raw.isNull(), _placeholder("", ""))
        .when(obj.isNotNull() & (F.map_contains_key(obj, F.lit("6")) | F.map_contains_key(obj, F.lit("1"))), listed)
        .when(obj.isNotNull() & (F.size(obj) == 0), F.array().cast(f"array<{LINK}>"))
        .when(obj.isNotNull(), _placeholder(None, None))
        .when(arr.isNotNull(), F.coalesce(_as_links(_entries(v), True), F.array().cast(f"array<{LINK}>")))
        .otherwise(F.array().cast(f"array<{LINK}>"))
    )


def newsletter_links(raw: Column) -> Column:
    """A newsletter's ``retailer_links`` -> array of named (retailer, product_uri).

    Null, or anything without an object key "1", gives one ('', ''). Otherwise the named
    entries under "1"; nameless entries are skipped, so the list may be empty.
    """
    v = F.try_parse_json(raw)
    obj = F.try_variant_get(v, "$", "map<string, variant>")
    has_one = F.coalesce(F.map_contains_key(obj, F.lit("1")), F.lit(False))
    listed = F.coalesce(_as_links(_entries(obj["1"]), False), F.array().cast(f"array<{LINK}>"))
    return F.when(has_one, listed).otherwise(_placeholder("", ""))


def named_entry_count(raw: Column) -> Column:
    """Number of named entries in a book's chosen link list (0 for null or none)."""
    links = book_site_links(raw)
    return F.when(raw.isNull(), F.lit(0)).otherwise(F.size(F.filter(links, lambda l: l["retailer"].isNotNull())))
