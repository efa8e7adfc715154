"""The audit log: one row per run, opened before any work starts and closed even on failure."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress
from dataclasses import asdict, dataclass
from datetime import datetime
from typing import TypeVar

from pyspark.sql import DataFrame

from claimdock.concurrency import named_lock
from claimdock.errors import WriteConflictError
from claimdock.operators.run_calls import closed_runs, opened_runs
from claimdock.plans.phases import LoadResult
from claimdock.runs import FAILED, RUNNING, SUCCEEDED, Run, utc_now
from claimdock.sources.dataset import SCHEMAS
from claimdock.sources.frames import create_local_df
from claimdock.sources.location import Location
from claimdock.sources.table import Table

MAX_WRITE_ATTEMPTS = 5

Result = TypeVar("Result")


@dataclass
class RunRecord:
    """A run's audit log record, updated by the job as it progresses."""

    run_id: int
    job_name: str
    group_name: str | None
    start_time: datetime
    end_time: datetime | None = None
    status: str = RUNNING
    error_activity: str | None = None
    error_message: str | None = None
    rows_processed: int | None = None

    @property
    def run(self) -> Run:
        """The run id and timestamp recorded on the rows this run writes."""
        return Run(self.run_id, self.start_time)

    def add(self, entity_name: str, result: LoadResult) -> None:
        """Add a load's extracted count to ``rows_processed`` and record its failed phase, if any."""
        self.rows_processed = (self.rows_processed or 0) + result.counts.get(
            "extracted", 0
        )
        if result.failed_phase:
            self.fail(f"{entity_name} {result.failed_phase}", result.error)

    def fail(self, activity: str, message: str) -> None:
        """Mark the run as failed, keeping the first failed activity and appending each message."""
        self.status = FAILED
        self.error_activity = self.error_activity or activity
        self.error_message = "\n".join(
            filter(None, [self.error_message, f"{activity}: {message}"])
        )


class RunLog:
    """The persisted audit log. Safe for use by concurrent runs."""

    def __init__(
        self, location: Location, clock: Callable[[], datetime] = utc_now
    ) -> None:
        self.table = Table(
            location, SCHEMAS["run_log"], key=["run_id"], id_column="run_id"
        )
        self._spark = location.spark
        self._clock = clock

    def read(self) -> DataFrame:
        """Return the log, with one row per run."""
        return self.table.read()

    @contextmanager
    def audited(
        self, job_name: str, group_name: str | None = None
    ) -> Iterator[RunRecord]:
        """Open a run and close it on exit, as failed if the job records a failure or raises."""
        record = self.start(job_name, group_name)
        try:
            yield record
        except BaseException as error:
            record.fail(job_name, f"{type(error).__name__}: {error}")
            raise
        finally:
            if record.status == RUNNING:
                record.status, record.error_activity, record.error_message = (
                    SUCCEEDED,
                    "",
                    "",
                )
            record.end_time = max(self._clock(), record.start_time)
            self._write(lambda: self._store(record))

    def start(self, job_name: str, group_name: str | None = None) -> RunRecord:
        """Open a run with the next run id."""
        start_args = (job_name, group_name, self._clock())
        return self._write(
            lambda: self._store(RunRecord(self.table.last_id() + 1, *start_args))
        )

    def end(
        self,
        run_id: int,
        status: str = SUCCEEDED,
        rows_processed: int | None = None,
        error_activity: str | None = None,
        error_message: str | None = None,
    ) -> None:
        """Close a run by id, overwriting any earlier outcome. An unknown id is a no-op."""
        end_call = {
            "call_kind": "end",
            "called_at": self._clock(),
            "run_id": run_id,
            "status": status,
            "rows_processed": rows_processed,
            "error_activity": error_activity,
            "error_message": error_message,
        }
        self.end_all(create_local_df(self._spark, [end_call], SCHEMAS["run_calls"]))

    def start_all(self, calls_df: DataFrame) -> int:
        """Open a run for each start call in ``calls_df`` and return the number opened."""
        return self._write(
            lambda: self.table.append(opened_runs(calls_df, self.table.last_id()))
        )

    def end_all(self, calls_df: DataFrame) -> int:
        """Close the runs referenced by end calls in ``calls_df`` and return the number closed."""
        return self._write(
            lambda: self.table.upsert(closed_runs(self.table.read(), calls_df))
        )

    def _store(self, record: RunRecord) -> RunRecord:
        record_df = create_local_df(self._spark, [asdict(record)], self.table.schema)
        self.table.upsert(record_df, rereadable=True)
        return record

    def _write(self, operation: Callable[[], Result]) -> Result:
        """Run an atomic read-modify-write, retrying on conflicts with other applications."""

        def attempt_write() -> Result:
            with named_lock(self.table.location.path), self.table.pinned():
                return operation()

        for _ in range(MAX_WRITE_ATTEMPTS - 1):
            with suppress(WriteConflictError):
                return attempt_write()
        return attempt_write()
