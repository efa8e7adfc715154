"""Check queries that SQL cannot express against pure-Python reference implementations."""

import re
import string
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from decimal import Decimal
from functools import cache
from operator import itemgetter

import pytest

from claimdock.entities import CLAIM, ENTITIES
from claimdock.queries import feed, groups, loads, recovery, warehouse
from claimdock.queries.shared import CLAIM_FILE
from tests.brute_force import COUNTS, Target, find_clusters, read_amount, read_file
from tests.support import assert_same_rows, read_table

DATASETS = ("sample", "awkward", "empty")


def parametrize_datasets(query, datasets=DATASETS):
    return pytest.mark.parametrize(
        ("query", "dataset"), [(query, name) for name in datasets]
    )


def make_initial_target(data_dir: str, entity_name: str) -> Target | None:
    if entity_name == "Claim":
        return Target(
            CLAIM, read_table(data_dir, "hold_claim"), read_table(data_dir, "dw_claim")
        )
    return Target(ENTITIES[entity_name]) if entity_name in ENTITIES else None


def load_file(data_dir: str, target: Target | None, folder: str, name: str) -> dict:
    for file in read_table(data_dir, "landing_files"):
        if target and (file["folder_path"], file["file_name"]) == (folder, name):
            lines = read_table(data_dir, "landing_lines")
            file_lines = [
                line["line_text"]
                for line in lines
                if line["file_id"] == file["file_id"]
            ]
            return target.run(read_file(target.entity, file["header_text"], file_lines))
    return dict.fromkeys(COUNTS) | {"failed_phase": "landing"}


def load_entry(data_dir: str, entry: dict, target: Target | None = None) -> dict:
    target = target or make_initial_target(data_dir, entry["source_table_name"])
    return load_file(
        data_dir, target, entry["source_folder_path"], entry["source_file_name"]
    )


def entries_by_group(data_dir: str) -> dict[str, list[dict]]:
    entries = [
        entry
        for entry in read_table(data_dir, "source_table_load")
        if entry["is_active"]
    ]
    entries.sort(key=lambda entry: (entry["load_order"], entry["source_table_load_id"]))
    return {
        group["group_name"]: [
            entry for entry in entries if entry["group_id"] == group["group_id"]
        ]
        for group in read_table(data_dir, "table_group")
    }


def next_run_id(data_dir: str) -> int:
    return (
        max((run["run_id"] for run in read_table(data_dir, "run_log")), default=0) + 1
    )


def read_deliveries(data_dir: str) -> list[tuple]:
    rows_by_day = defaultdict(list)
    for row in read_table(data_dir, "claim_feed"):
        rows_by_day[row["load_date"].date()].append(row)
    return sorted(rows_by_day.items())


@parametrize_datasets(loads.claim_delivery_replay)
def test_replay_preserves_state_across_deliveries(query, dataset, datasets, result_of):
    target = make_initial_target(datasets[dataset], "Claim")
    expected = []
    for day, landed_rows in read_deliveries(datasets[dataset]):
        report = target.run(landed_rows)
        total_paid = sum(
            (row["paid_amount"] or 0 for row in target.dw.values()), Decimal(0)
        )
        row_counts = {"hold_rows": len(target.hold), "warehouse_rows": len(target.dw)}
        expected.append(
            {"delivery": day, **report, **row_counts, "warehouse_paid": total_paid}
        )
    if expected:
        assert {run["failed_phase"] for run in expected} == {
            None,
            "landing",
            "extract",
            "load",
        }
    assert_same_rows(result_of(query, dataset), expected)


@parametrize_datasets(groups.concurrent_group_loads)
def test_concurrent_loads_match_sequential_loads(query, dataset, datasets, result_of):
    data_dir = datasets[dataset]
    entries_by_target = defaultdict(list)
    key_columns = ("source_table_name", "target_schema_name", "target_table_name")
    for entry in sum(entries_by_group(data_dir).values(), []):
        entries_by_target[tuple(entry[name] for name in key_columns)].append(entry)
    expected = []
    for target_key, entries in entries_by_target.items():
        if target := make_initial_target(data_dir, target_key[0]):
            reports = [load_entry(data_dir, entry, target) for entry in entries * 2]
            expected.append(
                dict(zip(key_columns, target_key))
                | {
                    name: sum(r[name] or 0 for r in reports)
                    for name in ("inserted", "updated")
                }
                | {
                    "failed_loads": sum(
                        bool(report["failed_phase"]) for report in reports
                    )
                }
                | {"loads": len(reports), "stored_rows": len(target.dw)}
                | {"lost_rows": 0, "unclosed_runs": 0}
            )
    assert_same_rows(result_of(query, dataset), expected)


@parametrize_datasets(groups.concurrent_branch_loads, ["sample"])
def test_concurrent_branch_loads_are_serializable(query, dataset, datasets, result_of):
    data_dir = datasets[dataset]
    reports = result_of(query, dataset)
    files, lines = (
        read_table(data_dir, name) for name in ("branch_files", "branch_lines")
    )
    assert {report["source_table_name"] for report in reports} == {
        f["entity_name"] for f in files
    }
    for report in reports:
        entity_files = [
            f for f in files if f["entity_name"] == report["source_table_name"]
        ]
        serial_outcomes = []
        for load_order in (entity_files, entity_files[::-1]):
            target = make_initial_target(data_dir, report["source_table_name"])
            updated = 0
            for file in load_order:
                file_lines = [
                    line["line_text"]
                    for line in lines
                    if line["file_id"] == file["file_id"]
                ]
                landed_rows = read_file(target.entity, file["header_text"], file_lines)
                updated += target.run(landed_rows)["updated"]
            serial_outcomes.append((updated, len(target.dw)))
        assert (report["updated"], report["stored_rows"]) in serial_outcomes
        assert (
            report["failed_loads"]
            == report["lost_rows"]
            == report["unclosed_runs"]
            == 0
        )


@parametrize_datasets(groups.group_load)
def test_group_load_reports_each_active_entity(query, dataset, datasets, result_of):
    data_dir = datasets[dataset]
    get_target = cache(
        lambda entity_name, *_: make_initial_target(data_dir, entity_name)
    )
    get_target_key = itemgetter(
        "source_table_name", "target_schema_name", "target_table_name"
    )
    expected = [
        {name: entry[name] for name in ("source_table_load_id", "source_table_name")}
        | {"run_id": next_run_id(data_dir), "load_position": position}
        | load_entry(data_dir, entry, get_target(*get_target_key(entry)))
        for position, entry in enumerate(
            entries_by_group(data_dir).get("CLAIMS", []), start=1
        )
    ]
    assert_same_rows(result_of(query, dataset), expected)


@parametrize_datasets(groups.group_load_failures)
def test_run_is_closed_in_every_failure_scenario(query, dataset, datasets, result_of):
    data_dir = datasets[dataset]
    group_entries = entries_by_group(data_dir)
    runs = {run["run_id"]: run for run in result_of(query, dataset)}
    assert len(runs) == len(groups.TROUBLED_GROUPS)
    for run_id, name in enumerate(groups.TROUBLED_GROUPS, start=next_run_id(data_dir)):
        run = runs[run_id]
        failure_flags = [
            bool(load_entry(data_dir, e)["failed_phase"])
            for e in group_entries.get(name, [])
        ]
        succeeded = name in group_entries and not any(failure_flags)
        assert (run["group_name"], run["status"]) == (
            name,
            "Succeeded" if succeeded else "Failed",
        )
        assert run["entities_loaded"] == failure_flags.count(False)
        assert run["entities_failed"] == failure_flags.count(True)
        assert [len(run[n]) == 0 for n in ("error_activity", "error_message")] == [
            succeeded
        ] * 2
        assert run["start_time"] <= run["end_time"]


@parametrize_datasets(loads.phase_counts, ["awkward", "unloadable"])
def test_phase_counts(query, dataset, datasets, result_of):
    target = make_initial_target(datasets[dataset], "Claim")
    assert result_of(query, dataset) == [
        load_file(datasets[dataset], target, *CLAIM_FILE)
    ]


@parametrize_datasets(recovery.claim_load_rerun, ["sample", "awkward", "unloadable"])
def test_reruns_leave_warehouse_unchanged(query, dataset, datasets, result_of):
    target = make_initial_target(datasets[dataset], "Claim")
    expected = []
    raw_by_key = {
        row["alternate_key"]: row for row in read_table(datasets[dataset], "raw_claim")
    }
    for run_no, batch in enumerate([raw_by_key, raw_by_key, {}], start=1):
        report = target.stage_and_load(batch)
        report["load_failed"] = report.pop("failed_phase", None) is not None
        expected.append({"run_no": run_no, **report, "warehouse_rows": len(target.dw)})
    assert expected[0]["load_failed"] == (dataset == "unloadable")
    assert_same_rows(result_of(query, dataset), expected)


@parametrize_datasets(warehouse.duplicate_claim_clusters, [*DATASETS, "larger sample"])
def test_duplicate_claims_cluster_by_normalized_id_or_service_key(
    query, dataset, datasets, result_of
):
    claims = {row["claim_sk"]: row for row in read_table(datasets[dataset], "dw_claim")}
    to_upper = str.maketrans(string.ascii_lowercase, string.ascii_uppercase)
    edges = []
    for sk, claim in claims.items():
        cleaned_id = claim["claim_id"].strip(" ").translate(to_upper)
        edges.append(
            (sk, re.sub("[0-9]+", lambda match: str(int(match[0])), cleaned_id))
        )
        service_columns = (
            "member_id",
            "provider_id",
            "service_from_date",
            "billed_amount",
        )
        if None not in (service_key := tuple(claim[name] for name in service_columns)):
            edges.append((sk, service_key))
    expected = [
        {
            "claim_sk": sk,
            "claim_id": claims[sk]["claim_id"],
            "cluster_sk": min(cluster),
            "cluster_size": len(cluster),
            "cluster_paid": sum(
                (claims[n]["paid_amount"] or 0 for n in cluster), Decimal(0)
            ),
        }
        for cluster in find_clusters(edges)
        for sk in cluster
    ]
    assert_same_rows(result_of(query, dataset), expected)


@parametrize_datasets(feed.member_id_clusters, [*DATASETS, "larger sample"])
def test_member_ids_are_linked_by_shared_claims(query, dataset, datasets, result_of):
    pairs = [
        (r["member_id"], r["claim_id"])
        for r in read_table(datasets[dataset], "claim_feed")
    ]
    valid_pairs = [
        p
        for p in pairs
        if p[0] != "UNKNOWN" and all((text or "").strip(" ") for text in p)
    ]
    expected = [
        {"member_id": member, "cluster_id": min(cluster), "cluster_size": len(cluster)}
        for cluster in find_clusters(valid_pairs)
        for member in cluster
    ]
    assert_same_rows(result_of(query, dataset), expected)


@parametrize_datasets(feed.approx_feed_cardinality, [*DATASETS, "larger sample"])
def test_cardinalities_are_within_five_percent(query, dataset, datasets, result_of):
    estimates = {row["delivery"]: row for row in result_of(query, dataset)}
    seen_claim_ids = set()
    for day, rows in read_deliveries(datasets[dataset]):
        estimate = estimates.pop(day)
        assert estimate["record_count"] == len(rows)
        distinct_ids = {
            f"{n}s": {r[f"{n}_id"] for r in rows}
            for n in ("claim", "member", "provider")
        }
        seen_claim_ids |= distinct_ids["claims"]
        for name, values in {**distinct_ids, "claims_to_date": seen_claim_ids}.items():
            assert estimate[name] == pytest.approx(len(values - {None}), rel=0.05)
    assert not estimates


@parametrize_datasets(feed.approx_amount_quantiles, [*DATASETS, "larger sample"])
def test_quantiles_are_observed_amounts_within_rank_tolerance(
    query, dataset, datasets, result_of
):
    amounts = {
        (day, name): sorted(
            a for row in rows if (a := read_amount(row[name])) is not None
        )
        for day, rows in read_deliveries(datasets[dataset])
        for name in ("paid_amount", "billed_amount")
    }
    estimates = result_of(query, dataset)
    assert Counter(
        (e["delivery"], e["column_name"], e["percent"]) for e in estimates
    ) == Counter(
        (*key, percent)
        for key in amounts
        if amounts[key]
        for percent in (1, 25, 50, 75, 99)
    )
    for estimate in estimates:
        values = amounts[estimate["delivery"], estimate["column_name"]]
        amount = estimate["amount"]
        target_rank = len(values) * estimate["percent"] / 100
        tolerance = 0.005 * len(values) + 1
        min_rank = bisect_left(values, amount) + 1
        max_rank = bisect_right(values, amount)
        assert estimate["value_count"] == len(values)
        assert (
            min_rank <= max_rank
            and min_rank - tolerance <= target_rank <= max_rank + tolerance
        )
