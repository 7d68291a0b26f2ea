"""Text cleaners: HTML tags, slugs, spreadsheet guards, token lists, null spellings."""

from __future__ import annotations

import re
import sys
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tags that open and close on one line; entities and script bodies are left alone.
TAG = "<[^>\n]*>"
# Whole-cell spellings of a missing value written by the document export.
NULL_TOKENS = ["nan", "None"]


def strip_html(text: Column) -> Column:
    """Remove every ``<...>`` span without a line feed or another ``>``; null stays null."""
    return F.regexp_replace(text, TAG, "")


def strip_formula_quotes(text: Column) -> Column:
    """Remove every ``=`` and ``"`` that spreadsheets put around long ids (``="978..."``)."""
    return F.translate(text, '="', "")


def split_trim(text: Column, sep: str = ",") -> Column:
    """Split a list on ``sep`` and trim Unicode white space around each token; empty tokens stay."""
    return F.transform(F.split(text, sep), lambda t: F.regexp_replace(t, r"(?U)^\s+|\s+$", ""))


def scrub_null_token(text: Column) -> Column:
    """Null, or a whole value spelled ``nan`` or ``None``, -> ''."""
    return F.when(text.isNull() | text.isin(*NULL_TOKENS), F.lit("")).otherwise(text)


@cache
def _folds() -> tuple[str, str, str, list[str]]:
    """How characters lose their accents (Unicode NFKD without combining marks).

    Returns the characters that become one letter or digit, what they become, the characters that vanish, and
    those that become several, each followed by what it becomes.
    """
    single, vanish, several = {}, [], []
    for char in map(chr, range(128, sys.maxunicode + 1)):
        if unicodedata.decomposition(char) or unicodedata.combining(char):
            plain = "".join(c for c in unicodedata.normalize("NFKD", char) if not unicodedata.combining(c))
            plain = re.sub("[^a-z0-9]+", "-", plain)
            if not plain:
                vanish.append(char)
            elif plain != "-" and len(plain) == 1:
                single[char] = plain
            elif plain != "-":
                several.append(char + plain)
    return "".join(single), "".join(single.values()), "".join(vanish), several


def slugify(title: Column) -> Column:
    """Title -> URL slug: folded to ASCII letters and digits, other runs become one '-'.

    ``Café: A Love Story!`` gives ``cafe-a-love-story``; a null title gives ''.
    """
    single, plain, vanish, several = _folds()
    text = F.translate(F.lower(title), single + vanish, plain)
    replaced = F.aggregate(
        F.split(F.lit(" ".join(several)), " "), text, lambda t, pair: F.replace(t, F.substring(pair, 1, 1), F.substring(pair, 2, 100))
    )
    folded = F.when(text.rlike(f"[{''.join(pair[0] for pair in several)}]"), replaced).otherwise(text)
    dashed = F.regexp_replace(folded, "[^a-z0-9]+", "-")
    return F.coalesce(F.regexp_replace(dashed, "^-+|-+$", ""), F.lit(""))
