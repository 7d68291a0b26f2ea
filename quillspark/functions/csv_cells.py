"""Splitting raw CSV records held as text into their cells."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field after a comma: commas and line feeds after an odd number of quotes belong to it.
# Possessive quantifiers keep matching linear and free of deep backtracking on long quoted cells.
CSV_FIELD = r',((?:[^",]++|"[^"]*+(?:"|\z))*+)'


def unquote(cell: Column) -> Column:
    """Drop a field's enclosing quotes and turn each doubled quote into one."""
    quoted = cell.startswith('"') & cell.endswith('"') & (F.length(cell) >= 2)
    inner = F.replace(cell.substr(F.lit(2), F.length(cell) - 2), F.lit('""'), F.lit('"'))
    return F.when(quoted, inner).otherwise(cell)


def csv_cells(record: Column) -> Column:
    """CSV record text -> array of its fields in order; an empty field is '', never null."""
    # With a comma before it, the first field is found like all others, even if it is empty.
    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(CSV_FIELD), 1), unquote)
