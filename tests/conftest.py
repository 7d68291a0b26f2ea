"""Shared fixtures: one local Spark session and the test data folder.

The folder holding sf0.001, sf0.01 and sf0.1 comes from ``TEST_DATA_DIR``.
"""

from __future__ import annotations

import os
import tempfile

import pytest


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    checkpoint = tempfile.mkdtemp(prefix="quillspark-test-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("quillspark-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", checkpoint)
        .config("spark.sql.warehouse.dir", os.path.join(checkpoint, "warehouse"))
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


@pytest.fixture(scope="session")
def duck001(sf001):
    from tests.oracle import duck

    return duck(sf001)


@pytest.fixture(scope="session")
def duck_odd(odd_dir):
    from tests.oracle import duck

    return duck(odd_dir)


@pytest.fixture()
def tmp_tables(tmp_path, spark):
    """Write small DataFrames as ``<name>.parquet`` tables into a fresh folder."""

    def write(tables: dict) -> str:
        for name, df in tables.items():
            df.write.parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)

    return write


@pytest.fixture(scope="session")
def schemas(spark, sf001):
    """Schemas of the landed tables, so that test rows have exactly their types."""
    names = [
        "traffic_lines", "loaded_months", "book_docs", "newsletter_books", "pricing", "catalog_asins", "kep_titles",
        "promo_sheets", "campaign_reports", "subscriber_exports", "deliveries",
    ]
    return {n: spark.read.parquet(os.path.join(sf001, f"{n}.parquet")).schema for n in names}


def make_df(spark, schema, rows: list[dict]):
    """A DataFrame with ``schema`` from dicts; absent fields are null."""
    names = [f.name for f in schema.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)
