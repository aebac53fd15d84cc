import os
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import pytest

from pacelake.session import build_session
from pacelake.warehouse import Warehouse
from tests.builders import InputFolderBuilder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession in a time zone far from UTC to expose time-zone-dependent results."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark settings for one test and restore them afterwards."""
    original_settings = {}

    def override_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_data_dir(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def folder(spark, tmp_path):
    """Create an input folder with empty tables for the test to populate."""
    return InputFolderBuilder.empty(spark, tmp_path / "input")


@pytest.fixture
def stop_at_commit(monkeypatch):
    """Allow `successes` commits, inject a failure just before or after the next, and expect the block to raise."""
    original_commit = Warehouse.commit

    @contextmanager
    def inject_failure(successes, after_it=False):
        call_counter = count()

        def commit_or_fail(self):
            should_fail = next(call_counter) >= successes
            if after_it or not should_fail:
                original_commit(self)
            if should_fail:
                raise InterruptedError("stopped by the test")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(Warehouse, "commit", commit_or_fail)
            yield

    return inject_failure
