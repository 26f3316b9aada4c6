import os
from functools import cache
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from firstday.plans.matrix import ModelMatrix
from tests import fleet
from tests.running import SMALL_SLICE_CONF


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.python.unix.domain.socket.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def dirty_dir(tmp_path_factory) -> str:
    """Synthetic fleet data with frequent quality issues of every kind, skewed so one asset has a third of the rows."""
    return fleet.write_tables(
        tmp_path_factory.mktemp("dirty"), fleet.generate_dirty_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return fleet.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def short_slices(spark):
    for key, value in SMALL_SLICE_CONF.items():
        spark.conf.set(key, value)
    yield
    spark.conf.unset("spark.firstday.minSliceRows")
    spark.conf.set("spark.sql.shuffle.partitions", "8")


@pytest.fixture(scope="module")
def matrices_built_once():
    """Cache `ModelMatrix.read`, since nearly every training job starts by building the same matrix."""
    cached_read = cache(ModelMatrix.read)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            ModelMatrix,
            "read",
            lambda spark, data_dir, extra=(): cached_read(
                spark, data_dir, tuple(extra)
            ),
        )
        yield
