from datetime import datetime

import pytest

from claimdock.concurrency import concurrently
from claimdock.plans.phases import LoadResult
from claimdock.plans.run_log import RunLog
from tests.support import records

# This timestamp falls in the DST gap of the test time zone.
NOW = datetime(2025, 3, 9, 2, 30)
OUTCOME_COLUMNS = (
    "status",
    "error_activity",
    "error_message",
    "rows_processed",
    "end_time",
)


@pytest.fixture
def log(folder) -> RunLog:
    return RunLog(folder, clock=lambda: NOW)


def collect_outcomes(log: RunLog) -> dict[int, tuple]:
    return {
        run["run_id"]: tuple(run[name] for name in OUTCOME_COLUMNS)
        for run in records(log.read())
    }


def test_audited_run_is_logged_on_entry_and_closed_on_exit(log):
    with log.audited("job", "GROUP") as record:
        assert collect_outcomes(log) == {1: ("Running", None, None, None, None)}
        record.add("Claim", LoadResult({"extracted": 7}))
    assert collect_outcomes(log) == {1: ("Succeeded", "", "", 7, NOW)}


def test_error_activity_is_first_failure_and_message_lists_all_failures(log):
    with log.audited("job") as record:
        record.add("Claim", LoadResult({}, "landing", "no file"))
        record.add("Member", LoadResult({"extracted": 2}, "load", "key in use"))
    message = "Claim landing: no file\nMember load: key in use"
    assert collect_outcomes(log) == {1: ("Failed", "Claim landing", message, 2, NOW)}


def test_unexpected_error_marks_run_failed_and_is_reraised(log):
    with pytest.raises(OSError), log.audited("job"):
        raise OSError("storage is gone")
    assert collect_outcomes(log) == {
        1: ("Failed", "job", "job: OSError: storage is gone", None, NOW)
    }


def test_end_overwrites_all_outcome_columns_and_ignores_unknown_ids(log):
    run_id = log.start("job").run_id
    log.end(run_id, "Failed", 5, "load", "full")
    log.end(run_id)
    log.end(run_id + 1, "Failed")
    assert collect_outcomes(log) == {run_id: ("Succeeded", None, None, None, NOW)}


def test_concurrent_runs_get_unique_consecutive_ids(spark, folder, log):
    def run_job() -> None:
        with RunLog(folder).audited("job"):
            pass

    concurrently(spark, [run_job] * 5)
    assert {
        run_id: outcome[0] for run_id, outcome in collect_outcomes(log).items()
    } == dict.fromkeys(range(1, 6), "Succeeded")
