"""Reading lookup queries from operational databases over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The lookups the catalog jobs read, pushed down to the database as distinct queries.
CROSSWALK_QUERY = "SELECT DISTINCT isbn13, primary_isbn13 FROM pricing"
ACTIVE_CATALOG_QUERY = "SELECT DISTINCT asin, reference_id FROM catalog_asins WHERE activate = 1"
LOADED_MONTHS_QUERY = "SELECT DISTINCT date FROM loaded_months"


def jdbc_query_scan(
    spark: SparkSession,
    url: str,
    query: str | None = None,
    table: str | None = None,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Run ``query`` in the database (or read ``table``) and return the rows.

    A numeric ``partition_column`` with bounds splits a table read into parallel range
    queries; a plain query is read by one connection.
    """
    reader = spark.read.format("jdbc").option("url", url)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if query is not None:
        return reader.option("query", query).load()
    reader = reader.option("dbtable", table)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", lower_bound)
            .option("upperBound", upper_bound)
            .option("numPartitions", num_partitions)
        )
    return reader.load()
