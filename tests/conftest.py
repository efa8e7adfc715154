import os
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from claimdock.session import session_builder
from claimdock.sources.location import Location
from tests.awkward_data import EdgeCaseData, write_tables
from tests.support import records

MAX_CONCURRENT_QUERIES = 6
SAMPLES = {"sample": "sf0.001", "larger sample": "sf0.01", "largest sample": "sf0.1"}


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Yield a session in a time zone with DST; results must not depend on the time zone."""
    session = (
        session_builder("claimdock-tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.warehouse.dir", tmp_path_factory.mktemp("catalog"))
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


class _Datasets(dict):
    """Resolves sample paths lazily, so that tests on synthetic data run without the samples."""

    def __missing__(self, name: str) -> str:
        if "TEST_DATA_DIR" not in os.environ:
            pytest.skip("TEST_DATA_DIR does not name the folder of the samples")
        return str(Path(os.environ["TEST_DATA_DIR"]) / SAMPLES[name])


@pytest.fixture(scope="session")
def datasets(spark, tmp_path_factory) -> dict[str, str]:
    """Map each sample or synthetic dataset name to its folder of exported tables."""
    synthetic_datasets = {
        "awkward": EdgeCaseData(seed=1, loadable=True).tables(),
        "unloadable": EdgeCaseData(seed=2, loadable=False).tables(),
        "empty": {},
    }
    return _Datasets(
        {
            name: write_tables(tmp_path_factory.mktemp(name), synthetic_datasets[name])
            for name in synthetic_datasets
        }
    )


@pytest.fixture
def folder(spark, tmp_path) -> Location:
    """Return an empty folder whose path has characters that Spark could treat as a glob pattern."""
    return Location(spark, f"{tmp_path}/a [b] {{c}}")


@pytest.fixture(scope="module")
def result_of(
    request, spark, datasets
) -> Iterator[Callable[[Callable, str], list[dict]]]:
    """Yield a function that returns the result rows of a query on a dataset.

    Small queries leave most cores idle, so the queries for all of the module's tests parametrized
    with ``query`` and ``dataset`` are submitted up front and run concurrently.
    """

    def run_query(query: Callable, dataset: str) -> list[dict]:
        return records(query(spark, datasets[dataset]))

    cases = [
        (item.callspec.params["query"], item.callspec.params["dataset"])
        for item in request.session.items
        if item.module is request.module and "result_of" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(MAX_CONCURRENT_QUERIES)
    futures = {case: pool.submit(run_query, *case) for case in dict.fromkeys(cases)}
    yield lambda query, dataset: futures[query, dataset].result()
    pool.shutdown(cancel_futures=True)
