import os
from pathlib import Path

import pytest

from salesmart.plans.silver import StoredSilver, from_exports
from salesmart.plans.warehouse import Warehouse
from salesmart.session import build_session
from tests.marketplace import build_edge_case_exports, write_exports

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    java_options = [
        "-XX:+IgnoreUnrecognizedVMOptions",
        "-XX:+UseParallelGC",
        "-XX:+UseTransparentHugePages",
        "-XX:ReservedCodeCacheSize=512m",
        f"-Dderby.stream.error.file={base_dir / 'derby.log'}",
    ]
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": " ".join(java_options),
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(base_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(base_dir / "catalog"),
            # Use a large UTC offset with daylight saving to expose time zone dependencies.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing sample exports at three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder of sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(samples) -> str:
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_exports(tmp_path_factory.mktemp("odd"), build_edge_case_exports())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_exports(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def odd_silver(spark, odd_dir, tmp_path_factory) -> StoredSilver:
    """Build silver tables from the edge-case exports. Shared across tests; treat as read-only."""
    silver = StoredSilver(spark, tmp_path_factory.mktemp("silver"))
    silver.replace(from_exports(spark, odd_dir))
    return silver


@pytest.fixture(scope="session")
def odd_warehouse(spark, odd_silver, tmp_path_factory) -> Warehouse:
    """Build the star schema from the edge-case exports. Shared across tests; treat as read-only."""
    warehouse = Warehouse(spark, tmp_path_factory.mktemp("gold"))
    warehouse.load(odd_silver)
    return warehouse
