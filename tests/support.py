"""Helpers for comparing results."""

import math
import uuid
from collections.abc import Callable, Iterable, Mapping
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession

from claimdock.sources.dataset import SCHEMAS
from claimdock.sources.frames import create_local_df


def records(df: DataFrame) -> list[dict]:
    """Collect a DataFrame's rows as dictionaries."""
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: Column | str) -> list[tuple]:
    """Collect the selected columns as a sorted list of tuples."""
    return sorted(tuple(row.values()) for row in records(df.select(*columns)))


def count_rows_read(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run the job and return the number of rows its tasks read from files."""
    context = spark.sparkContext
    tag = uuid.uuid4().hex
    context.addJobTag(tag)
    try:
        job()
    finally:
        context.removeJobTag(tag)
    jvm_context = context._jsc.sc()
    jvm_context.listenerBus().waitUntilEmpty()
    jobs = map(
        context.statusTracker().getJobInfo,
        jvm_context.statusTracker().getJobIdsForTag(tag),
    )
    total = 0
    for stage_id in {stage_id for info in jobs for stage_id in info.stageIds}:
        try:
            total += jvm_context.statusStore().lastStageAttempt(stage_id).inputRecords()
        except Py4JJavaError as error:
            # In long sessions the status store evicts skipped stages first. They read no rows.
            if "No stage with id" not in str(error):
                raise
    return total


def make_landed_claims(spark: SparkSession, claim_specs: Iterable[tuple]) -> DataFrame:
    """Build a claim feed from (day of January 2025, claim ID, member ID, paid amount) tuples."""
    claims = [
        {
            "claim_id": claim_id,
            "member_id": member_id,
            "provider_id": "P1",
            "paid_amount": amount,
        }
        | {"load_date": datetime(2025, 1, day)}
        for day, claim_id, member_id, amount in claim_specs
    ]
    return create_local_df(spark, claims, SCHEMAS["claim_feed"])


def read_table(data_dir: str, name: str) -> list[dict]:
    """Read an exported table's rows without Spark."""
    return pq.read_table(Path(data_dir) / f"{name}.parquet").to_pylist()


def run_sql(data_dir: str, sql: str) -> list[dict]:
    """Run a DuckDB query against the exported tables and return its rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        return connection.sql(sql).to_arrow_table().to_pylist()


def assert_same_rows(
    actual: DataFrame | Iterable[Mapping], expected: Iterable[Mapping]
) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    actual_rows = sorted(
        records(actual) if isinstance(actual, DataFrame) else actual, key=_non_float_key
    )
    expected_rows = sorted(expected, key=_non_float_key)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert row.keys() == expected_row.keys()
        mismatched_cols = [
            name for name in row if not _values_match(row[name], expected_row[name])
        ]
        assert (
            not mismatched_cols
        ), f"{mismatched_cols} differ: got {row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def _non_float_key(row: Mapping) -> str:
    return repr([row[name] for name in sorted(row) if not isinstance(row[name], float)])


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-12)
    return type(actual) is type(expected) and actual == expected
