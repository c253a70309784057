"""Shared fixtures for the Spark session, sample datasets and per-test input tables."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from almoner.relational import joins
from almoner.session import build_session
from almoner.sources.scratch import remove_scratch
from tests.building import write_tables
from tests.hostile import write_fuzzed_tables

# The tests run thousands of tiny queries that finish before full JIT optimization would pay off.
_FAST_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": _FAST_JIT_OPTIONS,
            "spark.sql.codegen.cache.maxEntries": "3000",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    remove_scratch(session)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return _get_sample_path("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    return _get_sample_path("sf0.1")


@pytest.fixture(scope="session")
def hostile_dir(sample_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of sample tables fuzzed with nulls, edge cases and duplicate rows."""
    return write_fuzzed_tables(sample_dir, tmp_path_factory.mktemp("hostile"))


@pytest.fixture
def tables(tmp_path: Path) -> Callable[..., str]:
    """Provide a function that writes input tables from partial rows and returns their directory."""
    return partial(write_tables, tmp_path / "input")


@pytest.fixture
def out_dir(tmp_path: Path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Provide a function that overrides Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def nothing_is_small(configure: Callable, monkeypatch: pytest.MonkeyPatch) -> None:
    """Disable small-table optimizations so that every join uses its large-table strategy."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(joins, "MAX_MAP_BYTES", -1)


def _get_sample_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], name))
