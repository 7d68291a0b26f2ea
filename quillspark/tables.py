"""Loading the landed input tables by name from a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


#: Session setting: the number of tasks that rows are dealt to before they are parsed or cleaned.
PARSE_TASKS = "quillspark.parse.tasks"


def spread(df: DataFrame) -> DataFrame:
    """Deal ``df`` to the number of tasks that the session setting ``quillspark.parse.tasks`` names.

    Rows stay in their scan's splits if it is unset, which is right for inputs of many splits. Set it
    where a table is one or two files, whose rows would all be parsed in as many tasks.
    """
    tasks = df.sparkSession.conf.get(PARSE_TASKS, None)
    return df if tasks is None else df.repartition(int(tasks))
