import os
from contextlib import contextmanager
from functools import partial
from itertools import count

import pytest

from saleday.session import build_session
from saleday.sources import scratch
from saleday.sources.folders import Folder
from tests.marketplace import make_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        # Use a zone with a large UTC offset and daylight saving to expose time zone dependencies.
        "spark.sql.session.timeZone": "Australia/Adelaide",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return a function that maps a scale factor, such as 'sf0.01', to its data directory."""
    return partial(os.path.join, os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def make_tables(spark, tmp_path_factory):
    """Return a factory that writes rows as marketplace tables and returns their directory."""
    return lambda **tables: write_tables(tmp_path_factory.mktemp("tables"), **tables)


@pytest.fixture(scope="session")
def awkward_dir(make_tables):
    return make_tables(**make_edge_case_tables(seed=1))


@pytest.fixture
def setting(spark):
    """Return a context manager that temporarily overrides a Spark session config value."""

    @contextmanager
    def override_conf(key: str, value: str):
        original_value = spark.conf.get(key)
        spark.conf.set(key, value)
        try:
            yield
        finally:
            spark.conf.set(key, original_value)

    return override_conf


@pytest.fixture
def no_broadcast(setting):
    """Disable automatic broadcast joins, since most tables would be too large on a cluster."""
    with setting("spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield


@pytest.fixture
def stopped_at(monkeypatch):
    """Return a context manager that fails a job just before its nth commit or folder publish."""

    @contextmanager
    def inject_failure(fail_at: int):
        original_publish = Folder.publish
        attempts = count(1)

        def publish_or_fail(folder, staging_name, name):
            if next(attempts) >= fail_at:
                raise RuntimeError("power cut")
            original_publish(folder, staging_name, name)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="power cut"
        ):
            patch.setattr(Folder, "publish", publish_or_fail)
            yield

    return inject_failure


@pytest.fixture
def on_scratch_write(monkeypatch):
    """Register a callback that receives each DataFrame before it is written to scratch space."""

    def register_callback(callback) -> None:
        original_write = scratch._write

        def write_with_callback(df, scope):
            callback(df)
            return original_write(df, scope)

        monkeypatch.setattr(scratch, "_write", write_with_callback)

    return register_callback
