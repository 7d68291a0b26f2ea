"""Y/N flag encodings used by the title links feed."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def present_flag(value: Column) -> Column:
    """'Y' when the field is present at all (even ``false`` or ''), else 'N'."""
    return F.when(value.isNotNull(), F.lit("Y")).otherwise(F.lit("N"))


def yes_only_flag(value: Column) -> Column:
    """'Y' only for exactly ``Yes``; anything else, null included, gives 'N'."""
    return F.when(value == "Yes", F.lit("Y")).otherwise(F.lit("N"))


def yes_no_or_null(value: Column) -> Column:
    """``Yes`` -> 'Y', ``No`` -> 'N', anything else -> null."""
    return F.when(value == "Yes", F.lit("Y")).when(value == "No", F.lit("N"))


def yes_no_or_keep(value: Column) -> Column:
    """``Yes`` -> 'Y', ``No`` -> 'N', anything else unchanged."""
    return F.when(value == "Yes", F.lit("Y")).when(value == "No", F.lit("N")).otherwise(value)


def true_false_or_keep(value: Column) -> Column:
    """``true`` -> 'Y', ``false`` -> 'N', anything else unchanged."""
    return F.when(value == "true", F.lit("Y")).when(value == "false", F.lit("N")).otherwise(value)
