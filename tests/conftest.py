import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from quayside.schemas import TableSpec
from quayside.session import build_session
from quayside.warehouse import Warehouse, publishing
from quayside.warehouse.folder import Folder
from tests.odd_rows import make_edge_case_tables
from tests.tables import write_export


def pytest_make_parametrize_id(val):
    return val.name if isinstance(val, TableSpec) else None


@pytest.fixture(scope="session")
def spark():
    settings = {
        # Retry failed tasks, as a cluster would.
        "spark.master": "local[*,2]",
        # All tests share one JVM, and decoding a 20 MB body alone uses most of the default 1 GB heap.
        "spark.driver.memory": "2g",
        "spark.sql.shuffle.partitions": "8",
    }
    session = build_session("tests", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """Return the directory containing the sample exports sf0.001, sf0.01 and sf0.1."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def odd_export(spark, tmp_path_factory) -> Path:
    return write_export(tmp_path_factory.mktemp("odd"), make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_export(spark, tmp_path_factory) -> Path:
    return write_export(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def settings_for_test(spark):
    """Yield a function that overrides Spark session settings for the duration of the test."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def new_process():
    """Return a function that simulates a restart by clearing the writes tracked for this process."""
    return publishing._PROCESS_WRITES.clear


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@pytest.fixture
def crash_before_publishing(monkeypatch):
    """Return a context manager in which writes to a given table crash after writing data files, before the commit."""

    @contextmanager
    def simulate_crash(spec, raised=SimulatedCrash):
        original_publish = Folder.publish_json

        def publish_or_crash(folder, name, content):
            if folder.location.endswith(f"/{spec.layer}/{spec.name}"):
                raise SimulatedCrash(spec.name)
            return original_publish(folder, name, content)

        with monkeypatch.context() as patch, pytest.raises(raised, match=spec.name):
            patch.setattr(Folder, "publish_json", publish_or_crash)
            yield

    return simulate_crash
