import os
from contextlib import contextmanager
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward_rows import EDGE_CASE_ROWS
from tests.table_builder import build_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "2g")
        # The suite runs thousands of tiny queries, so favour fast JIT compilation over peak throughput.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m -Xmn256m",
        )
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        # Results must not depend on the time zone, so use one far from UTC with a DST change during the outbreak.
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(tables):
    """Return a data directory large enough for statistical checks, including the edge-case rows."""
    return tables(
        on_top_of=str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"), **EDGE_CASE_ROWS
    )


@pytest.fixture(scope="session")
def tables(tmp_path_factory, small_dir):
    """Return a factory that builds a data directory from per-table rows; ``on_top_of`` names a dataset to extend."""

    def build_data_dir(on_top_of=None, **rows_by_table):
        return build_tables(
            tmp_path_factory.mktemp("tables"),
            on_top_of or small_dir,
            bool(on_top_of),
            rows_by_table,
        )

    return build_data_dir


@pytest.fixture(scope="session")
def awkward_dir(tables, small_dir):
    return tables(on_top_of=small_dir, **EDGE_CASE_ROWS)


@pytest.fixture
def out_dir(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def settings(spark):
    """Provide a context manager that temporarily overrides the Spark session config."""
    return partial(_override_spark_conf, spark)


@contextmanager
def _override_spark_conf(spark, values):
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
