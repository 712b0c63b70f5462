"""Shared Spark session and test data fixtures."""

import os
from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from pricewright import build_session
from pricewright.cars import CAR_COLUMNS
from pricewright.operators import medians, skew
from pricewright.session import session_defaults
from tests import made_up


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Local Spark session. The time zone is deliberately far from UTC, since results must not depend on it."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.driver.memory": "6g",
            # On tables this small, the optimising JIT compiler costs more time than it saves.
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.buffer.pageSize": "1m",
            "spark.sql.leafNodeDefaultParallelism": "2",
            "spark.sql.ui.explainMode": "simple",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Directory of the smallest shared sample dataset (scale factor 0.001)."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.001",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def larger_dir(sample_dir) -> str:
    """Directory of the next larger sample dataset (scale factor 0.01)."""
    return f"{os.path.dirname(sample_dir)}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Directory of small synthetic tables with edge cases and skewed keys."""
    data_dir = tmp_path_factory.mktemp("awkward")
    made_up.write_tables(data_dir)
    return str(data_dir)


@pytest.fixture
def exports_dir(tmp_path) -> str:
    """Directory with one synthetic CSV export of 104 data lines, three of them malformed."""
    (tmp_path / "exports").mkdir()
    (tmp_path / "exports/a.csv").write_text(
        "\n".join(
            made_up.build_export_lines(
                made_up.generate_listings(100), list(CAR_COLUMNS)
            )
        )
    )
    return str(tmp_path / "exports")


@contextmanager
def as_if_huge(spark: SparkSession) -> Iterator[None]:
    """Lower the size thresholds so that small tables exercise the large-table code paths."""
    spark_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.files.maxPartitionBytes": "6000",
        "spark.sql.files.openCostInBytes": "1",
    }
    with pytest.MonkeyPatch.context() as patch, session_defaults(spark, spark_conf):
        patch.setattr(skew, "BROADCAST_BYTES", 0)
        patch.setattr(skew, "HEAVY_ROWS", 25)
        patch.setattr(medians, "BUCKETS_PER_PASS", 4096)
        yield


@pytest.fixture(params=["small", "huge"])
def either_size(request, spark) -> Iterator[None]:
    """Run a test on both the broadcast code paths and the salted, partitioned ones."""
    if request.param == "small":
        yield
    else:
        with as_if_huge(spark):
            yield
