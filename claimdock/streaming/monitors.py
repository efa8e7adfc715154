"""Streaming operational metrics for claim ingestion and run status."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, lit, struct
from pyspark.sql.streaming import DataStreamWriter

from claimdock.entities import CLAIM
from claimdock.functions.casts import is_cast_failure, to_amount
from claimdock.functions.values import MONEY_TOTAL, any_of, sum_money
from claimdock.operators.run_calls import (
    CALL_ORDER,
    is_end_call,
    closing_status,
    is_start_call,
)
from claimdock.operators.stage import is_valid
from claimdock.runs import RUNNING
from claimdock.sources.location import Location
from claimdock.sources.scratch import materialized
from claimdock.sources.table import Table
from claimdock.streaming.source import write_batches


class LandingMonitor:
    """Track volume and data quality of ingested claims per source system and time window.

    There is no watermark, so late-arriving rows are always counted. The state is one small row per
    source system and window.
    """

    def __init__(self, location: Location, window: str = "10 minutes") -> None:
        self.window = window
        self.table = Table(
            location,
            f"""window_start timestamp_ntz, source_system string, record_count bigint,
            no_key_count bigint, invalid_count bigint, unreadable_count bigint,
            billed_total {MONEY_TOTAL}""",
            key=["window_start", "source_system"],
        )

    def writer(self, claims_df: DataFrame) -> DataStreamWriter:
        """Return a writer that upserts metrics for the windows updated by each micro-batch."""
        has_key = isnotnull("claim_id")
        has_cast_failure = any_of(
            is_cast_failure(field) for field in CLAIM.converted_fields
        )
        metrics_df = claims_df.groupBy(
            F.window("load_date", self.window), "source_system"
        ).agg(
            count("*").alias("record_count"),
            count_if(~has_key).alias("no_key_count"),
            count_if(has_key & ~is_valid(CLAIM)).alias("invalid_count"),
            count_if(has_cast_failure).alias("unreadable_count"),
            sum_money(to_amount(col("billed_amount"))).alias("billed_total"),
        )
        updates_df = metrics_df.withColumn("window_start", col("window.start"))
        return write_batches(updates_df, self._store).outputMode("update")

    def _store(self, batch_df: DataFrame, batch_id: str) -> None:
        self.table.upsert(batch_df, batch_id=batch_id)


class RunStatusMonitor:
    """Maintain run counts per group and status from a stream of start and end calls.

    Each logged run's status and the call that set it are also stored. A newer end call moves the
    run from one status count to another, and an older one arriving out of order is ignored.
    """

    def __init__(self, location: Location) -> None:
        self.counts = Table(
            location / "counts", "group_name string, status string, run_count long"
        )
        self._runs = Table(
            location / "runs",
            "run_id long, group_name string, status string, called_at timestamp_ntz, call_id long",
            key=["run_id"],
            bucketed=True,
        )

    def start_from(self, run_log_df: DataFrame) -> None:
        """Initialize run state and counts from a run log, before any calls are applied."""
        self._runs.replace(
            run_log_df.withColumns({name: lit(None) for name in CALL_ORDER})
        )
        by_status = run_log_df.groupBy("group_name", "status")
        self.counts.replace(by_status.agg(count("*").alias("run_count")))

    def writer(self, calls_df: DataFrame) -> DataStreamWriter:
        """Return a writer that applies each micro-batch of calls to the run state and counts."""
        return write_batches(calls_df, self._apply)

    def _apply(self, calls_df: DataFrame, batch_id: str) -> None:
        # Commit the counts first: status transitions are derived from the pre-batch run state.
        if self._runs.has_batch(batch_id):
            return
        with materialized(self._moves(calls_df)) as transitions_df:
            if not self.counts.has_batch(batch_id):
                self.counts.replace(
                    self._counts_after(calls_df, transitions_df), batch_id=batch_id
                )
            self._runs.upsert(transitions_df, batch_id=batch_id)

    def _moves(self, df: DataFrame) -> DataFrame:
        """Return runs with a newer end call in ``df``, with their ``status`` and ``old_status``."""
        end_call = struct(*CALL_ORDER, closing_status().alias("status"))
        latest_df = (
            df.filter(is_end_call())
            .groupBy("run_id")
            .agg(F.max(end_call).alias("ending"))
        )
        return (
            self._runs.read()
            .join(latest_df, "run_id")
            .filter(col("ending") > struct(*CALL_ORDER, "status"))
            .select(
                "run_id", "group_name", col("status").alias("old_status"), "ending.*"
            )
        )

    def _counts_after(
        self, calls_df: DataFrame, transitions_df: DataFrame
    ) -> DataFrame:
        return (
            self.counts.read()
            .union(
                calls_df.filter(is_start_call()).select(
                    "group_name", lit(RUNNING), lit(1)
                )
            )
            .union(transitions_df.select("group_name", "status", lit(1)))
            .union(transitions_df.select("group_name", "old_status", lit(-1)))
            .groupBy("group_name", "status")
            .agg(F.sum("run_count").alias("run_count"))
            .filter("run_count > 0")
        )
