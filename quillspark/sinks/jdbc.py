"""JDBC targets: batched inserts and truncating reloads of operational databases."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Rows per insert batch for the promotion grid target.
PROMO_BATCH_ROWS = 20000


def jdbc_batch_insert(
    df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None, batch_rows: int = PROMO_BATCH_ROWS
) -> None:
    """Append rows to a database table, ``batch_rows`` rows per insert batch."""
    (
        df.write.format("jdbc")
        .options(url=url, dbtable=table, batchsize=str(batch_rows), **(properties or {}))
        .mode("append")
        .save()
    )


def jdbc_reload(
    df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None, column_types: str | None = None
) -> None:
    """Replace all rows of a database table, keeping its definition (truncate, then load).

    ``column_types`` (``"a VARCHAR(13), b DATE"``) declares types when the table is created.
    """
    opts = {"url": url, "dbtable": table, "truncate": "true", **(properties or {})}
    if column_types:
        opts["createTableColumnTypes"] = column_types
    df.write.format("jdbc").options(**opts).mode("overwrite").save()
