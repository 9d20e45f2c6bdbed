"""Fixtures shared by all tests."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest

from recordflow.plans.warehouse import Warehouse
from recordflow.session import build_session
from tests.odd_rows import copy_with_edge_case_rows
from tests.support import collect_dicts


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.driver.memory": "6g",
        # Keep the working directory off the workers' sys.path, so tasks must ship their own code.
        "spark.executorEnv.PYTHONSAFEPATH": "1",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root, tmp_path_factory) -> str:
    """Copy the sample tables and add edge-case rows, preferring the variant with extra nulls."""
    source = data_root / "odd" if (data_root / "odd").is_dir() else data_root / "sf0.01"
    return copy_with_edge_case_rows(source, tmp_path_factory.mktemp("tables"))


@pytest.fixture(scope="module")
def results(request, spark, data_dir) -> Iterator[dict[Callable, Future]]:
    """Run each ``query`` of the module's selected tests concurrently and yield futures of rows."""
    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    queries = [item.callspec.params["query"] for item in selected_tests]
    with ThreadPoolExecutor(4) as pool:
        yield {
            query: pool.submit(
                lambda query_fn: collect_dicts(query_fn(spark, data_dir)), query
            )
            for query in queries
        }
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
