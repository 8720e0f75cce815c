"""Shared fixtures for the Spark session and test datasets."""

from __future__ import annotations

import contextlib
import os
from pathlib import Path

import pytest

from oddsmill.session import build_session
from oddsmill.sources.warehouse import Warehouse
from tests.awkward import write_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark():
    """Create a local session in a DST time zone, to catch results that depend on the zone."""
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


class DataSets(dict):
    """Map dataset names to directories. Looking up a missing dataset skips the test."""

    def __missing__(self, name: str) -> str:
        pytest.skip(
            f"Set TEST_DATA_DIR to the folder with sf0.01 and sf0.1 for the {name} tables."
        )


@pytest.fixture(scope="session")
def data_sets(tmp_path_factory) -> DataSets:
    """Return the edge-case and empty datasets, plus realistic ones at two scales if configured."""
    data_dirs = DataSets(
        awkward=write_edge_case_tables(tmp_path_factory.mktemp("awkward"), seed=1),
        empty=write_tables(tmp_path_factory.mktemp("empty")),
    )
    if root := os.environ.get("TEST_DATA_DIR"):
        data_dirs.update(
            realistic=str(Path(root, "sf0.01")), large=str(Path(root, "sf0.1"))
        )
    return data_dirs


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    """Return an empty warehouse."""
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session config for the duration of the test."""
    with contextlib.ExitStack() as cleanup:

        def override_conf(settings: dict[str, object]) -> None:
            for key, value in settings.items():
                previous_value = spark.conf.get(key, None)
                if previous_value is None:
                    cleanup.callback(spark.conf.unset, key)
                else:
                    cleanup.callback(spark.conf.set, key, previous_value)
                spark.conf.set(key, value)

        yield override_conf
