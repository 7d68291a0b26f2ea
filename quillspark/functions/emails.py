"""Subscriber address normalization and validation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# local@domain: one '@', no white space, a non-empty local part and a dot inside the domain.
VALID_EMAIL = r"^[^@\s]+@[^@\s]+\.[^@\s]+\z"


def normalize_email(email: Column) -> Column:
    """Trim surrounding white space and lower-case."""
    return F.lower(F.regexp_replace(email, r"(?U)^\s+|\s+$", ""))


def is_valid_email(norm: Column) -> Column:
    """True when a normalized address has the local@domain shape."""
    return F.coalesce(norm.rlike("(?U)" + VALID_EMAIL), F.lit(False))
