"""Convert run start and end calls into run log rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, struct

from claimdock.operators.ordered import number_rows, assign_range_blocks
from claimdock.runs import RUNNING, SUCCEEDED

CALL_ORDER = ("called_at", "call_id")


def is_start_call() -> Column:
    """Return whether a call starts a run. Calls with a null ``job_name`` are ignored."""
    return (col("call_kind") == "start") & isnotnull("job_name")


def is_end_call() -> Column:
    """Return whether a call ends a run."""
    return (col("call_kind") == "end") & isnotnull("run_id")


def closing_status() -> Column:
    """Return the status set by an end call, defaulting to ``SUCCEEDED``."""
    return coalesce("status", lit(SUCCEEDED))


def opened_runs(calls: DataFrame, last_run_id: int) -> DataFrame:
    """Build a ``RUNNING`` log row per start call, numbered in order from ``last_run_id + 1``."""
    starts = calls.filter(is_start_call()).select(*CALL_ORDER, "job_name", "group_name")
    return number_rows(
        assign_range_blocks(starts, *CALL_ORDER), CALL_ORDER, "run_id", last_run_id
    ).select(
        "run_id",
        "job_name",
        "group_name",
        col("called_at").alias("start_time"),
        lit(None).cast("timestamp_ntz").alias("end_time"),
        lit(RUNNING).alias("status"),
        lit(None).cast("string").alias("error_activity"),
        lit(None).cast("string").alias("error_message"),
        lit(None).cast("bigint").alias("rows_processed"),
    )


def closed_runs(run_log: DataFrame, calls: DataFrame) -> DataFrame:
    """Return the log rows that match an end call, with all outcome fields from the latest call."""
    outcome = struct(
        *CALL_ORDER,
        closing_status().alias("status"),
        "error_activity",
        "error_message",
        "rows_processed",
    )
    latest = (
        calls.filter(is_end_call())
        .groupBy("run_id")
        .agg(F.max(outcome).alias("outcome"))
    )
    return (
        run_log.join(latest, "run_id")
        .select("run_id", "job_name", "group_name", "start_time", "outcome.*")
        .withColumnRenamed("called_at", "end_time")
        .drop("call_id")
    )
