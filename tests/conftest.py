from __future__ import annotations

import os
from pathlib import Path

import pytest

from idlewatt.session import build_session
from tests.awkward import generate_edge_case_tables
from tests.builders import make_small_fleet, write_tables

ROOT = Path(__file__).resolve().parent.parent


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-Xms2g -XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.executorEnv.PYTHONPATH": str(ROOT),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Realistic tables: about 120 plants over three years."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Small edge-case tables with frequent nulls, duplicates, ties and malformed values."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """An empty copy of every table."""
    return write_tables(
        tmp_path_factory.mktemp("empty"),
        **dict.fromkeys(generate_edge_case_tables(1), []),
    )


@pytest.fixture(scope="session")
def fleet_dir(tmp_path_factory) -> str:
    """Three plants over five days, small enough to compute expected results by hand."""
    return write_tables(tmp_path_factory.mktemp("fleet"), **make_small_fleet())
