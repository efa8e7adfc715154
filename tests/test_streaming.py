"""Tests for stream recovery after interrupted writes and late data handling, using synthetic rows."""

from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from claimdock.entities import CLAIM, KEY, PROVIDER
from claimdock.operators.load import route_rows
from claimdock.plans.bulk import KEY_TAKEN
from claimdock.plans.folder_landing import FolderLanding
from claimdock.plans.phases import store_classified
from claimdock.session import settings
from claimdock.sources.dataset import SCHEMAS
from claimdock.sources.frames import create_local_df
from claimdock.sources.inbox import Inbox
from claimdock.sources.location import Location
from claimdock.sources.table import Table
from claimdock.streaming.landing import land_arriving_files
from claimdock.streaming.monitors import LandingMonitor, RunStatusMonitor
from claimdock.streaming.records import (
    StreamingDeduplicator,
    StreamingQuarantine,
    StreamingWarehouse,
)
from claimdock.streaming.source import replay, run_available
from tests.support import make_landed_claims, count_rows_read, collect_sorted_tuples

NEWER_ROWS = [(5, "FIXED", "M1", "2"), (5, "BROKEN", None, "4"), (5, "TIED", "M1", "6")]
LATE_ROWS = [(1, "FIXED", None, "1"), (1, "BROKEN", "M1", "3"), (5, "TIED", "M1", "5")]
REPEATED_ROW = [(1, "FIXED", "M1", "2.00")]


@pytest.fixture
def run_with_stops(spark, folder, monkeypatch):
    """Run a stream, injecting a failure after each table's first write and restarting each time."""
    original_publish = Table._publish
    interrupted_paths = set()

    def publish_and_fail_once(table: Table, version) -> None:
        original_publish(table, version)
        if table.location.path not in interrupted_paths:
            interrupted_paths.add(table.location.path)
            raise InterruptedError("the application was lost")

    def run(writer) -> None:
        with monkeypatch.context() as patch, settings(
            spark, {"spark.sql.shuffle.partitions": 2}
        ):
            patch.setattr(Table, "_publish", publish_and_fail_once)
            while True:
                try:
                    return run_available(writer, folder / "checkpoint")
                except StreamingQueryException as error:
                    assert "the application was lost" in str(error)

    yield run
    assert interrupted_paths


@pytest.fixture
def stream(spark, tmp_path, run_with_stops):
    input_path = f"{tmp_path}/arrived"

    def process_batches(batches, build_writer) -> None:
        for batch_df in batches:
            batch_df.coalesce(1).write.mode("append").parquet(input_path)
            run_with_stops(
                build_writer(
                    spark.readStream.schema(batch_df.schema).parquet(input_path)
                )
            )

    return process_batches


@pytest.fixture
def claims(spark):
    return [
        make_landed_claims(spark, NEWER_ROWS),
        make_landed_claims(spark, LATE_ROWS + REPEATED_ROW),
    ]


def test_deduplicator_emits_each_version_once(folder, stream, claims):
    job = StreamingDeduplicator(folder / "versions", CLAIM)
    stream(claims, job.writer)
    assert collect_sorted_tuples(job.table.read(), "paid_amount") == [
        (paid,) for paid in range(1, 7)
    ]


def test_late_rows_do_not_override_newer_quarantine_state(folder, stream, claims):
    job = StreamingQuarantine(folder / "hold", CLAIM)
    stream(claims, job.writer)
    assert collect_sorted_tuples(job.table.read(), "claim_id", "paid_amount") == [
        ("BROKEN", 4)
    ]


def test_batch_without_holds_or_releases_does_not_rewrite_quarantine(
    spark, folder, stream
):
    job = StreamingQuarantine(folder / "hold", CLAIM)
    stream([make_landed_claims(spark, NEWER_ROWS)], job.writer)
    original_files = job.table.read().inputFiles()
    stream([make_landed_claims(spark, [(6, "TIED", "M1", "7")])], job.writer)
    assert job.table.read().inputFiles() == original_files
    stream([make_landed_claims(spark, [(6, "BROKEN", "M1", "8")])], job.writer)
    assert job.table.is_blank()


def test_warehouse_skips_stale_updates_and_rejects_invalid_rows_once(
    folder, stream, claims
):
    job = StreamingWarehouse(folder / "claim", CLAIM)
    stream(claims, job.writer)
    assert collect_sorted_tuples(
        job.table.read(), "claim_id", "paid_amount", F.day("landed_at")
    ) == [
        ("BROKEN", 3, 1),
        ("FIXED", 2, 5),
        ("TIED", 6, 5),
    ]
    assert collect_sorted_tuples(job.table.read(), "claim_sk") == [(1,), (2,), (3,)]
    rejected_rows = collect_sorted_tuples(job.set_aside.read(), "paid_amount", "reason")
    assert rejected_rows == [("1", "MemberID; "), ("4", "MemberID; ")]


def test_batch_is_shuffled_once_and_each_route_scans_only_its_rows(
    spark, folder, monkeypatch, capsys
):
    job = StreamingWarehouse(folder / "claim", CLAIM)
    rows_read_per_route = []
    job.table.compact(buckets=3)
    job._apply(
        make_landed_claims(spark, [(1, f"C{n}", "M1", "1") for n in range(20)]),
        "1",
        None,
    )

    def store_and_inspect(classified_df, *bucket_args):
        classified_df.explain()
        changes_df, counts = store_classified(classified_df, *bucket_args)
        changes_df.groupBy(KEY).count().explain()
        rows_read_per_route.extend(
            count_rows_read(spark, df.collect) for df in route_rows(changes_df)
        )
        return changes_df, counts

    monkeypatch.setattr(
        "claimdock.streaming.records.store_classified", store_and_inspect
    )
    job._apply(
        make_landed_claims(spark, [(2, f"C{n}", "M1", "2") for n in range(50)]),
        "2",
        None,
    )
    assert rows_read_per_route == [0, 30, 20]
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1


def test_handles_null_duplicate_truncated_and_conflicting_ids_and_noop_batches(
    spark, folder, stream
):
    tape_job = StreamingWarehouse(folder / "claim", CLAIM, "TAPE")
    tape_job._apply(make_landed_claims(spark, [(1, "TAKEN", "M1", "0")]), "tape", None)
    job = StreamingWarehouse(folder / "claim", CLAIM)
    long_id = "x" * 70
    batches = [
        [(2, "C1", "M1", "1")] * 2
        + [(2, long_id + "a", "M1", "2"), (2, long_id + "b", "M1", "3")],
        [(3, "C1", "M1", "4")],
        [(3, None, "M1", "5")] + [(3, "TAKEN", "M1", "6")] * 2,
        [],
        [(4, "C1", "M1", "7"), (1, long_id + "c", "M1", "8")],
    ]
    stream([make_landed_claims(spark, batch) for batch in batches], job.writer)
    stored_rows = collect_sorted_tuples(job.table.read(), "claim_id", "paid_amount")
    assert stored_rows == [("C1", 7), ("TAKEN", 0), (long_id + "b", 3)]
    rejected_rows = collect_sorted_tuples(job.set_aside.read(), "paid_amount", "reason")
    assert rejected_rows == [("5", "ClaimID; "), ("6", KEY_TAKEN), ("6", KEY_TAKEN)]


def test_late_rows_are_counted_once_in_their_event_time_window(folder, stream, claims):
    job = LandingMonitor(folder / "monitor")
    stream(claims, job.writer)
    counts = collect_sorted_tuples(
        job.table.read(), F.day("window_start"), "record_count", "invalid_count"
    )
    assert counts == [(1, 3, 1), (5, 4, 1)]


def test_run_is_counted_once_under_latest_status(spark, folder, stream):
    def make_run_calls(*call_specs: tuple):
        rows = [
            {"call_id": day, "called_at": datetime(2025, 1, day), "call_kind": kind}
            | {"run_id": 1, "job_name": "job", "status": status}
            for day, kind, status in call_specs
        ]
        return create_local_df(spark, rows, SCHEMAS["run_calls"])

    job = RunStatusMonitor(folder / "board")
    active_run = {"run_id": 1, "group_name": "CLAIMS", "status": "Running"}
    job.start_from(create_local_df(spark, [active_run], SCHEMAS["run_log"]))
    stream(
        [
            make_run_calls((5, "end", "Failed"), (6, "start", None)),
            make_run_calls((4, "end", None)),
        ],
        job.writer,
    )
    counts = collect_sorted_tuples(
        job.counts.read(), "status", "group_name", "run_count"
    )
    assert counts == [("Failed", "CLAIMS", 1), ("Running", None, 1)]


def test_each_new_file_is_ingested_once_using_its_own_header(
    spark, tmp_path, folder, run_with_stops
):
    landing = FolderLanding(folder / "landing", PROVIDER)
    inbox = Inbox(spark, tmp_path)
    (tmp_path / "in/old").mkdir(parents=True)
    (tmp_path / "in/old/skipped.csv").write_text("ProviderID\nP0\n")
    for name, text in [
        ("a 1.csv", 'ProviderID\nP1\n"P2\n'),
        ("b.csv", "Note,ProviderID\nx,P3\n"),
    ]:
        (tmp_path / "in" / name).write_text(text)
        run_with_stops(land_arriving_files(inbox, "in", landing))
    landed_rows = collect_sorted_tuples(landing.src.read(), "file_name", "provider_id")
    assert landed_rows == [("a 1.csv", "P1"), ("b.csv", "P3")]
    assert collect_sorted_tuples(
        landing.rejects.read(), "line_text", "reject_reason"
    ) == [('"P2', "bad_syntax")]


def test_batch_from_new_checkpoint_is_not_skipped_as_duplicate(spark, tmp_path, folder):
    landing = FolderLanding(folder / "landing", PROVIDER)
    inbox = Inbox(spark, tmp_path)
    for name in ("P1", "P2"):
        (inbox.root / name / "file.csv").write_line(f"ProviderID\n{name}")
        run_available(
            land_arriving_files(inbox, name, landing), folder / f"checkpoint-{name}"
        )
    assert collect_sorted_tuples(landing.src.read(), "provider_id") == [
        ("P1",),
        ("P2",),
    ]


@pytest.mark.parametrize("files", [1, 6])
def test_replay_emits_each_row_once_across_micro_batches(spark, tmp_path, files):
    spark.range(60, numPartitions=files).write.parquet(f"{tmp_path}/table")
    batches = []

    def collect_batch(batch_df, _) -> None:
        batches.append([row.id for row in batch_df.collect()])

    table_location = Location(spark, f"{tmp_path}/table")
    replay(
        table_location,
        "id bigint",
        lambda df: df.writeStream.foreachBatch(collect_batch),
    )
    assert len(batches) == 3 and sorted(sum(batches, [])) == list(range(60))
