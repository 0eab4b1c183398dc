import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from feedlens.session import build_session
from tests import odd_rows
from tests.support import LARGE_SCALE_CONF, with_settings, write_data_dir

# Test runtime is dominated by job startup and code compilation, not data processing.
TEST_SPARK_SETTINGS = {
    "spark.driver.defaultJavaOptions": "-Xms4g -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    "spark.buffer.pageSize": "1m",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "feedlens tests",
        master="local[*]",
        settings={
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"-Dderby.stream.error.file={tmp_dir / 'derby.log'}",
            **TEST_SPARK_SETTINGS,
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
            # Results must not depend on the session time zone, so test with an unusual one.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """Return the directory containing the sample tables at several scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return write_data_dir(tmp_path_factory.mktemp("odd"), **odd_rows.TABLES)


@pytest.fixture(params=["sample_dir", "odd_dir"])
def any_data_dir(request):
    """Run a test on the sample tables, then on edge cases with query plans for large, skewed data."""
    if request.param == "odd_dir":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(request.param)


@pytest.fixture
def as_if_large(spark):
    with with_settings(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture(params=["small", "as_if_large"])
def at_both_sizes(request, spark):
    """Run a test with the query plans for small data, then with those for large, skewed data."""
    with with_settings(
        spark, LARGE_SCALE_CONF if request.param == "as_if_large" else {}
    ):
        yield


@pytest.fixture
def plans_behind(monkeypatch, capsys):
    """Provide a function that returns the plans of all intermediate writes, then a DataFrame's own."""
    original_parquet = DataFrameWriter.parquet

    def explain_and_write(writer, *args, **kwargs):
        writer._df.explain("formatted")
        original_parquet(writer, *args, **kwargs)

    def get_plans(df):
        df.explain("formatted")
        return capsys.readouterr().out

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    return get_plans
