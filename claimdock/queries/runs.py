"""Queries that update the run log and use it to monitor loads."""

from pyspark.sql import DataFrame, SparkSession

from claimdock.queries.shared import create_run_log
from claimdock.reports import operations
from claimdock.sources.dataset import Dataset


def run_log_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start a run for each pending start call and return the updated run log."""
    dataset = Dataset(spark, data_dir)
    run_log = create_run_log(dataset)
    run_log.start_all(dataset["run_calls"])
    return run_log.read()


def run_log_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """End the runs referenced by pending end calls and return the updated run log."""
    dataset = Dataset(spark, data_dir)
    run_log = create_run_log(dataset)
    run_log.end_all(dataset["run_calls"])
    return run_log.read()


def recent_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most recent runs with their status and duration."""
    return operations.get_latest_runs(Dataset(spark, data_dir)["run_log"])


def run_sla_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate run outcomes, durations and row counts by group and month."""
    return operations.compute_sla_metrics(Dataset(spark, data_dir)["run_log"])


def stuck_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return runs still open after the 12-hour timeout, each with the next successful run."""
    return operations.find_abandoned_runs(Dataset(spark, data_dir)["run_log"])


def overlapping_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return runs that used their group's layers concurrently with another run."""
    return operations.find_overlapping_runs(Dataset(spark, data_dir)["run_log"])


def failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each group's streaks of consecutive failures and their time to recovery."""
    return operations.find_consecutive_failures(Dataset(spark, data_dir)["run_log"])


def failure_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize failed runs by activity and error message pattern."""
    return operations.summarize_failure_patterns(Dataset(spark, data_dir)["run_log"])


def run_duration_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return successful runs that took much longer than recent runs in the same group."""
    return operations.find_slow_runs(Dataset(spark, data_dir)["run_log"])
