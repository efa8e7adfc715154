"""Tests for loading files into the storage layers. All claims are synthetic."""

from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import input_file_name, lit, translate

from claimdock.entities import CLAIM, Entity, Field
from claimdock.errors import UniqueKeyError
from claimdock.plans import phases
from claimdock.plans.layers import Layers
from claimdock.runs import Run
from claimdock.sources.inbox import Inbox
from claimdock.sources.location import Location
from tests.support import records

HEADER = ",".join(field.header for field in CLAIM.landed_fields)
FIRST_FILE = """
C001,M1,P1,2024-01-05,2024-01-06,100,150.00,PAID,2024-02-01,FILE
C001,M1,P1,20240105,01/06/2024,100.00,150,PAID,2024/02/01,OTHER
C002,,P1,2024-01-05,2024-01-05,10,20,PAID,2024-02-01,FILE
C003,,,2024-01-05,2024-01-05,10,20,DENIED,2024-02-01,FILE
,M4,P1,2024-01-05,2024-01-05,10,20,PAID,2024-02-01,FILE
C005,M5,P2,2024-02-30,2024-01-05 junk,1e3,12.345,PENDING,,FILE
C006,M6,P2,2024-01-05,2024-01-05,50,,PAID,2024-02-01,FILE
C007,M7,P3,2024-01-05,2024-01-05,70,80,PAID,2024-02-01,FILE
C008,M8,P3,2024-01-05T10:00:00,2024-01-05 10:00:00,0.5,90,PAID,2024-02-01,FILE
"""
SECOND_FILE = """
C001,M1,P1,2024-01-05,2024-01-06,100.0,150,PAID,2024-02-01,FILE
C002,M2,P1,2024-01-05,2024-01-05,10,20,PAID,2024-02-01,FILE
C006,M6,P2,2024-01-05,2024-01-05,,50,PAID,2024-02-01,FILE
C007,M7,P3,2024-01-05,2024-01-05,,80,DENIED,2024-02-01,FILE
C008,M8,,2024-01-05,2024-01-05,0.5,90,PAID,2024-02-01,FILE
C009,M9,P4,2024-01-09,2024-01-05,-5,10,PAID,2024-02-01,FILE
"""
VALID_AND_HELD = "\nC1,M1,P1,,,1,,,,\nC2,,P1,,,1,,,,"


def run(run_id: int) -> Run:
    return Run(run_id, datetime(2025, 1, run_id))


def load_text(
    layers: Layers, text: str, run_id: int = 1, **options
) -> phases.LoadResult:
    (layers.location / f"inbox/{run_id}.csv").write_line(HEADER + text)
    inbox = Inbox(layers.location.spark, layers.location.path)
    return phases.load_file(
        layers, inbox, "inbox", f"{run_id}.csv", run(run_id), **options
    )


def collect_by_claim_id(table) -> dict[str, dict]:
    return {row["claim_id"]: row for row in records(table.read())}


@pytest.fixture
def layers(folder) -> Layers:
    return Layers(folder, CLAIM)


@pytest.fixture(scope="module")
def history(spark, tmp_path_factory) -> list[dict]:
    """Snapshot counts, quarantine and warehouse after each load: file 1, then file 2 twice."""
    location = Location(spark, tmp_path_factory.mktemp("history"))
    snapshots = []
    for run_id, text in enumerate([FIRST_FILE, SECOND_FILE, SECOND_FILE], start=1):
        layers = Layers(location, CLAIM)
        counts = load_text(layers, text, run_id).counts
        snapshots.append(
            {
                "counts": counts,
                "hold": collect_by_claim_id(layers.hold),
                "dw": collect_by_claim_id(layers.dw),
            }
        )
    return snapshots


def test_each_phase_reports_row_counts(history):
    metrics = (
        "landed",
        "extracted",
        "retried",
        "staged",
        "held",
        "inserted",
        "updated",
        "unchanged",
    )
    assert [[snapshot["counts"][name] for name in metrics] for snapshot in history] == [
        [9, 7, 0, 5, 2, 5, 0, 0],
        [6, 6, 1, 5, 2, 2, 1, 2],
        [6, 6, 1, 5, 2, 0, 0, 5],
    ]


def test_unparseable_values_load_as_null_and_source_system_comes_from_caller(history):
    claim = history[0]["dw"]["C005"]
    assert [claim[name] for name in CLAIM.columns[3:7]] == [
        None,
        None,
        None,
        Decimal("12.35"),
    ]
    assert claim["source_system"] == "CSV-IMPORT"


def test_hold_reason_lists_missing_fields_until_claim_is_corrected(history):
    reasons = [
        {claim_id: row["hold_reason"] for claim_id, row in snapshot["hold"].items()}
        for snapshot in history
    ]
    assert reasons[0] == {"C002": "MemberID; ", "C003": "MemberID; ProviderID; "}
    assert reasons[1] == {"C003": "MemberID; ProviderID; ", "C008": "ProviderID; "}
    assert history[1]["hold"]["C003"]["insert_date"] == run(2).now


@pytest.mark.parametrize(
    "claim_id",
    ["C001", "C005", "C006", "C008"],
    ids=["equal", "absent", "same hash", "invalid"],
)
def test_existing_claim_is_not_updated(history, claim_id):
    assert history[1]["dw"][claim_id] == history[0]["dw"][claim_id]


def test_update_overwrites_with_null_and_preserves_key_and_start_date(history):
    before = history[0]["dw"]["C007"]
    after = history[1]["dw"]["C007"]
    changed = {name: value for name, value in after.items() if value != before[name]}
    assert changed.pop("row_hash")
    assert changed == {
        "paid_amount": None,
        "claim_status": "DENIED",
        "last_updated_date": run(2).now,
        "run_id": 2,
    }


def test_implausible_values_load_and_surrogate_keys_have_no_gaps(history):
    dw_claims = history[1]["dw"]
    assert dw_claims["C009"]["paid_amount"] == -5
    assert dw_claims["C009"]["service_to_date"] == date(2024, 1, 5)
    assert sorted(row["claim_sk"] for row in dw_claims.values()) == [
        1,
        2,
        3,
        4,
        5,
        6,
        7,
    ]


def test_file_load_is_idempotent(history):
    assert history[2]["dw"] == history[1]["dw"]


def test_rejected_files_leave_raw_quarantine_and_warehouse_unchanged(layers):
    load_text(layers, VALID_AND_HELD)
    before = [
        collect_by_claim_id(table) for table in (layers.raw, layers.hold, layers.dw)
    ]
    rejection_cases = {
        f"\n{'C' * 21},M1,P1,,,,,,,": ("landing", "too_wide"),
        '\n"C3,M1,P1,,,,,,,\nC4': ("landing", "bad_syntax, field_count"),
        "\nC3,M1,P1,,,1,,,,\nC3,M1,P1,,,2,,,,": ("extract", "'C3'"),
    }
    for run_id, (text, (phase, expected_error)) in enumerate(
        rejection_cases.items(), start=2
    ):
        result = load_text(layers, text, run_id)
        assert result.failed_phase == phase and expected_error in result.error
    assert [
        collect_by_claim_id(table) for table in (layers.raw, layers.hold, layers.dw)
    ] == before


def test_header_only_file_retries_quarantined_rows(layers):
    strict_layers = Layers(layers.location, CLAIM.requiring(["PaidAmount"]))
    load_text(strict_layers, "\nC1,M1,P1,,,1,,,,\nC2,M2,P1,,,,,,,")
    lenient_layers = Layers(layers.location, CLAIM)
    counts = load_text(lenient_layers, "", 2).counts
    assert [counts[name] for name in ("landed", "retried", "held", "inserted")] == [
        0,
        1,
        0,
        1,
    ]
    assert collect_by_claim_id(lenient_layers.dw)["C2"]["claim_sk"] == 2


def test_duplicate_natural_key_across_sources_fails_unless_entity_allows_it(layers):
    load_text(layers, VALID_AND_HELD)
    result = load_text(layers, VALID_AND_HELD, 2, source_system="PORTAL")
    assert result.failed_phase == "load" and "'C1'" in result.error
    assert (layers.dw.read().count(), layers.hold.read().count()) == (1, 2)

    lenient_layers = Layers(
        layers.location, replace(CLAIM, unique_across_sources=False)
    )
    assert phases.load(lenient_layers, run(2))["inserted"] == 1


def test_natural_key_can_be_reused_after_row_is_rekeyed(layers):
    load_text(layers, VALID_AND_HELD)
    layers.dw.upsert(layers.dw.read().withColumn("claim_id", lit("RENAMED")))
    assert (
        load_text(layers, VALID_AND_HELD, 2, source_system="PORTAL").counts["inserted"]
        == 1
    )


def test_null_row_hash_in_warehouse_fails_load(layers):
    load_text(layers, VALID_AND_HELD)
    layers.dw.replace(layers.dw.read().withColumn("row_hash", lit(None)))
    with pytest.raises(UniqueKeyError, match="without a fingerprint"):
        phases.load(layers, run(2))


def test_null_member_violates_not_null_constraint_when_no_fields_are_required(folder):
    layers = Layers(folder, CLAIM.requiring([]))
    result = load_text(layers, VALID_AND_HELD)
    assert (result.failed_phase, result.error) == (
        "load",
        "1 rows break 'member_id not null'",
    )
    assert not layers.dw.exists()


def test_overlong_source_system_is_rejected_as_parameter_and_in_staged_rows(layers):
    result = load_text(layers, VALID_AND_HELD, source_system="S" * 51)
    assert result.failed_phase == "extract" and "within 50 characters" in result.error
    phases.extract(layers, run(2), source_system="S" * 50)
    layers.raw.replace(layers.raw.read().withColumn("source_system", lit("S" * 51)))
    assert "source_system within 50 characters" in phases.load_raw(layers, run(2)).error


def test_update_cannot_create_duplicate_natural_key(layers):
    load_text(layers, "\nC1,M1,P1,,,1,,,,\nC2,M1,P1,,,1,,,,")
    swapped_id = translate("claim_id", "12", "21")
    layers.dw.replace(layers.dw.read().withColumn("claim_id", swapped_id))
    assert "'C1'" in load_text(layers, "\nC1,M1,P1,,,2,,,,", 2).error
    assert (
        load_text(layers, "\nC1,M1,P1,,,2,,,,\nC2,M1,P1,,,2,,,,", 3).counts["updated"]
        == 2
    )


@pytest.mark.parametrize(
    ("key_width", "keys", "stored"),
    [
        (None, [f"{'x' * 80}{suffix},1" for suffix in "ab"], 2),
        (75, [f"{'x' * 80}{suffix},1" for suffix in "ab"], 1),
        (None, ["a~b,c", "a,b~c"], 1),
    ],
    ids=["long", "cut", "separator"],
)
def test_key_collision_never_overwrites_another_record(folder, key_width, keys, stored):
    fields = (Field("ClaimID", "claim_id", width=100), Field("MemberID", "member_id"))
    entity = Entity("Visit", fields, ("claim_id", "member_id"), (), "visit_sk")
    layers = Layers(
        folder, replace(entity, key_width=key_width) if key_width else entity
    )
    _, second_result = (
        load_text(layers, f"\n{key},,,,,,,,", n) for n, key in enumerate(keys, start=1)
    )
    assert second_result.error == (
        None if stored == 2 else "1 keys belong to other records"
    )
    assert sorted(collect_by_claim_id(layers.dw)) == [
        key.split(",")[0] for key in keys[:stored]
    ]


def test_concurrent_write_conflict_fails_load_without_data_loss(layers):
    load_text(layers, VALID_AND_HELD)
    layers.stg.replace(layers.stg.read().withColumn("row_hash", lit(b"changed")))
    with layers.exclusive():
        concurrent_dw = Layers(layers.location, CLAIM).dw
        concurrent_dw.upsert(
            concurrent_dw.read().withColumn("claim_status", lit("THEIRS"))
        )
        result = phases.run_phases({"load": lambda: phases.load(layers, run(2))})
    assert "another job wrote" in result.error
    assert collect_by_claim_id(layers.dw)["C1"]["claim_status"] == "THEIRS"


def test_new_rows_are_written_in_bounded_batches(folder):
    layers = Layers(folder, replace(CLAIM, batch_rows=2))
    layers.dw.compact(buckets=1)
    load_text(layers, FIRST_FILE)
    rows_per_file_df = layers.dw.read().groupBy(input_file_name()).count()
    assert sorted(row_count for _, row_count in rows_per_file_df.collect()) == [1, 2, 2]


def test_incremental_cutoff_is_inclusive(layers):
    load_text(layers, VALID_AND_HELD)
    cutoffs = (None, run(1).now, datetime(2025, 1, 1, 0, 0, 1))
    assert [phases.extract(layers, run(2), since=c)["extracted"] for c in cutoffs] == [
        2,
        2,
        0,
    ]


@pytest.mark.parametrize("stopped_at", ["stg", "hold"])
def test_staging_can_be_rerun_after_interruption(layers, monkeypatch, stopped_at):
    def raise_interrupted(*_):
        raise InterruptedError

    load_text(layers, VALID_AND_HELD)
    monkeypatch.setattr(layers.tables()[stopped_at], "replace", raise_interrupted)
    with pytest.raises(InterruptedError):
        load_text(layers, "\nC3,M1,,,,,,,,", 2)

    reopened_layers = Layers(layers.location, CLAIM)
    assert phases.stage(reopened_layers, run(2))["held"] == 2
    assert collect_by_claim_id(reopened_layers.hold).keys() == {"C2", "C3"}
