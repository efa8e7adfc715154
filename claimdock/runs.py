"""Run IDs, timestamps and statuses."""

from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

RUNNING = "Running"
SUCCEEDED = "Succeeded"
FAILED = "Failed"

RUN_TIMEOUT = timedelta(hours=12)


@dataclass(frozen=True)
class Run:
    """Audit values for rows a run writes. The fixed timestamp keeps task retries deterministic."""

    id: int | None
    now: datetime


def utc_now() -> datetime:
    """Return the current time as stored in tables: timezone-naive UTC, truncated to seconds."""
    return datetime.now(timezone.utc).replace(tzinfo=None, microsecond=0)
