"""Test reports on small synthetic inputs, with expected rows hand-derived from the requirements."""

from datetime import date, datetime, timedelta

import pytest

from claimdock.entities import CLAIM
from claimdock.queries import feed, runs, steps, warehouse
from tests.awkward_data import write_tables
from tests.brute_force import compute_alternate_key
from tests.support import collect_sorted_tuples

MONDAY = datetime(2025, 1, 6)


@pytest.fixture
def report(spark, tmp_path):
    return lambda query, **tables: query(spark, write_tables(tmp_path, tables))


def make_warehouse_row(
    claim_sk: int, claim_id: str, source_system: str = "CSV-IMPORT", **overrides
) -> dict:
    row = {"claim_sk": claim_sk, "claim_id": claim_id, "source_system": source_system}
    return (
        row
        | {"alternate_key": compute_alternate_key(CLAIM, row), "row_hash": b"some"}
        | overrides
    )


def test_orphan_details_report_parent_claim_location_across_all_files(report):
    file_specs = [
        ("inbox/claim/", "Claim", "ClaimID", ["ARRIVING", "HELD", "REJECTED,"]),
        (
            "inbox/diagnosis/",
            "ClaimDiagnosis",
            "ClaimID",
            ["STORED", "HELD", "ARRIVING"],
        ),
        ("inbox/adjustment/", "ClaimAdjustment", "ClaimID", ["LOST", "REJECTED"]),
        ("inbox/fixes/", "ClaimAdjustment", "Note,ClaimID", ["x,LOST", "x,"]),
    ]
    files = [
        {
            "file_id": n,
            "folder_path": folder,
            "entity_name": entity_name,
            "header_text": header,
        }
        | {"file_name": "file.csv", "arrived_at": MONDAY}
        for n, (folder, entity_name, header, _) in enumerate(file_specs)
    ]
    lines = [
        {"file_id": n, "line_text": text}
        for n, spec in enumerate(file_specs)
        for text in spec[-1]
    ]
    result_df = report(
        warehouse.orphan_claim_details,
        landing_files=files,
        landing_lines=lines,
        dw_claim=[make_warehouse_row(1, "STORED")],
        hold_claim=[{"claim_id": "HELD"}],
    )
    assert collect_sorted_tuples(result_df, "*") == [
        ("ClaimAdjustment", "LOST", 2, "unknown"),
        ("ClaimAdjustment", "REJECTED", 1, "unknown"),
        ("ClaimDiagnosis", "ARRIVING", 1, "arriving"),
        ("ClaimDiagnosis", "HELD", 1, "held"),
    ]


def test_member_without_plan_is_not_reported_as_unknown(report):
    roster = [
        (0, "COVERED", "GOLD", "2024-06-01", "2024-06-01"),
        (7, "COVERED", None, "2025-01-01", None),
        (0, "JOINED", "GOLD", "2024-06-02", None),
        (0, "LEFT", "GOLD", None, None),
        (7, "LEFT", "GOLD", None, "2024-05-31"),
        (0, "PLANLESS", None, None, None),
        (0, "TORN", "GOLD", None, None),
        (0, "TORN", "BASIC", None, None),
    ]
    columns = ("member_id", "plan_code", "coverage_start_date", "coverage_end_date")
    members = [
        dict(zip(columns, row), load_date=MONDAY + timedelta(day))
        for day, *row in roster
    ]
    claims = [
        make_warehouse_row(
            n, f"C{n}", member_id=member, service_from_date=date(2024, 6, 1)
        )
        for n, member in enumerate(
            ["COVERED", "JOINED", "LEFT", "PLANLESS", "STRANGER", "TORN"]
        )
    ]
    result_df = report(
        warehouse.claims_outside_coverage, dw_claim=claims, member_feed=members
    )
    assert collect_sorted_tuples(result_df, "member_id", "finding") == [
        ("JOINED", "before_coverage"),
        ("LEFT", "after_coverage"),
        ("PLANLESS", "no_plan"),
        ("STRANGER", "unknown_member"),
        ("TORN", "conflicting_rows"),
    ]


def test_claim_id_conflict_requires_exact_match(report):
    existing_id, similar_id = ("x" * 64 + suffix for suffix in "ab")
    landed_rows = [
        {
            "claim_id": claim_id,
            "member_id": "M",
            "provider_id": "P",
            "load_date": MONDAY,
        }
        for claim_id in (existing_id, similar_id, "UNHASHED", "FINE")
    ]
    claims = [
        make_warehouse_row(1, existing_id, "TAPE"),
        make_warehouse_row(2, "UNHASHED", row_hash=None),
        make_warehouse_row(3, "FINE"),
    ]
    result_df = report(feed.load_blockers, claim_feed=landed_rows, dw_claim=claims)
    assert collect_sorted_tuples(result_df, "claim_sk", "claim_id", "reason") == [
        (1, existing_id, "claim_id_taken"),
        (2, "UNHASHED", "missing_hash"),
    ]


def test_adjacent_runs_do_not_overlap_and_simultaneous_starts_are_not_already_running(
    report,
):
    interval_minutes = {1: (0, 10), 2: (0, 5), 3: (5, 20), 4: (20, 30), 5: (7, 7)}
    log_rows = [
        {
            "run_id": run_id,
            "group_name": "G",
            "start_time": MONDAY + timedelta(minutes=start),
        }
        | {"end_time": MONDAY + timedelta(minutes=end)}
        for run_id, (start, end) in interval_minutes.items()
    ]
    result_df = report(runs.overlapping_runs, run_log=log_rows)
    counts = collect_sorted_tuples(
        result_df, "run_id", "overlap_count", "already_running"
    )
    assert counts == [(1, 2, 0), (2, 1, 0), (3, 1, 1)]


def test_batched_write_respects_rows_per_file(spark, tmp_path):
    data_dir = write_tables(tmp_path, {"claim_feed": [{"load_date": MONDAY}] * 25})
    assert collect_sorted_tuples(
        steps.batched_write(spark, data_dir, rows_per_file=10), "*"
    ) == [(25, 0)]
