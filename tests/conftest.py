from __future__ import annotations

import os
import shlex

import pytest

from tests import awkward_inputs
from tripstrata import cli
from tripstrata.plans.warehouse import Warehouse
from tripstrata.session import build_session, local_settings, overriding
from tripstrata.settings import BROADCAST_BYTES, SKEW_THRESHOLD_ROWS
from tripstrata.sources.landing import LandingFolder

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session with task retries and a time zone that observes DST. Results must not depend on the zone."""
    session_dir = tmp_path_factory.mktemp("session")
    session = build_session(
        {
            **local_settings(4),
            "spark.master": "local[4, 2]",
            "spark.driver.memory": "4g",
            # Share the codegen cache across all tests and their sessions.
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(session_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(session_dir / "catalog"),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def tight_size_limits(spark):
    """Force large-scale code paths on small inputs: shuffle joins, skew handling and multiple partitions."""
    settings = {
        BROADCAST_BYTES.name: "0",
        SKEW_THRESHOLD_ROWS.name: "8",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with overriding(spark, settings):
        yield


@pytest.fixture(params=["default", "tight"])
def any_size_limits(request):
    if request.param == "tight":
        request.getfixturevalue("tight_size_limits")


def get_data_dir(name: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the input tables in {name}",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return awkward_inputs.write(
        tmp_path_factory.mktemp("awkward"), awkward_inputs.tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return awkward_inputs.write(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(awkward_inputs.tables(), ())
    )


@pytest.fixture
def warehouse(spark) -> Warehouse:
    return Warehouse.scratch(spark)


@pytest.fixture
def landing_path(tmp_path):
    path = tmp_path / "landing"
    path.mkdir()
    return path


@pytest.fixture
def landing(spark, landing_path) -> LandingFolder:
    return LandingFolder(spark, landing_path)


@pytest.fixture
def shell(spark, warehouse, capsys):
    """Provide a function that runs a CLI command on the warehouse and returns its exit code and captured output."""

    def run_command(command: str) -> tuple[int, str]:
        exit_code = cli.main(
            ["--warehouse", warehouse.root, *shlex.split(command)], spark
        )
        return exit_code, "".join(capsys.readouterr())

    return run_command
