import os
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from gradeloom import build_session
from tests.building import build_arrow_table, generate_edge_case_records, write_records


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_records(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_records(seed=7)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_records(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def out_dir(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture(scope="session")
def table(spark) -> Callable[..., DataFrame]:
    """``table(name, *rows)`` builds a DataFrame with the named table's schema; omitted trailing columns are null."""
    return lambda name, *rows: spark.createDataFrame(build_arrow_table(name, rows))


@pytest.fixture
def configured(spark) -> Iterator[Callable[[dict], None]]:
    """``configured(settings)`` overrides session settings for the rest of the test."""
    original_settings = {}

    def override_settings(settings: dict) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in reversed(original_settings.items()):
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def many_partitions(configured) -> None:
    """Disable AQE partition coalescing so that small inputs span multiple partitions, as large ones would."""
    configured({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture
def before_writes(monkeypatch) -> Callable[[Callable[[DataFrame], None]], None]:
    """``before_writes(hook)`` calls ``hook`` with each DataFrame about to be written, for the rest of the test."""
    original_init = DataFrameWriter.__init__

    def install_hook(hook: Callable[[DataFrame], None]) -> None:
        def patched_init(self: DataFrameWriter, df: DataFrame) -> None:
            hook(df)
            original_init(self, df)

        monkeypatch.setattr(DataFrameWriter, "__init__", patched_init)

    return install_hook


@pytest.fixture
def stopped_at(monkeypatch) -> Callable[..., AbstractContextManager]:
    """``with stopped_at(path_fragment):`` injects a failure into writes to matching paths and expects it to be raised.

    The data files are left behind without a ``_SUCCESS`` marker, unless ``finished`` is set.
    """
    original_parquet = DataFrameWriter.parquet

    @contextmanager
    def inject_failure(path_fragment: str, finished: bool = False) -> Iterator[None]:
        def failing_write(writer: DataFrameWriter, path: str) -> None:
            if path_fragment not in path:
                return original_parquet(writer, path)
            original_parquet(
                writer.option(
                    "mapreduce.fileoutputcommitter.marksuccessfuljobs", finished
                ),
                path,
            )
            raise RuntimeError("simulated stop")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="simulated stop"
        ):
            patch.setattr(DataFrameWriter, "parquet", failing_write)
            yield

    return inject_failure
