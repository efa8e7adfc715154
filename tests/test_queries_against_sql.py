"""Check each query's results against its reference SQL."""

import pytest

from claimdock.queries import (
    administration,
    administration_sql,
    batch_sql,
    feed,
    feed_sql,
    groups_sql,
    loads,
    loads_sql,
    recovery,
    runs,
    runs_sql,
    steps,
    steps_sql,
    streams,
    streams_sql,
    warehouse,
    warehouse_sql,
)
from claimdock.queries.catalog import QUERIES
from tests.support import assert_same_rows, read_table, run_sql

SQL_MODULES = (
    *(groups_sql, loads_sql, administration_sql, steps_sql, feed_sql),
    *(batch_sql, warehouse_sql, runs_sql, streams_sql),
)
SQL = {
    query: getattr(module, name.upper())
    for name, query in QUERIES.items()
    for module in SQL_MODULES
    if name.upper() in vars(module)
} | {
    recovery.claim_load_restart: loads_sql.CLAIM_UPSERT,
    steps.hold_reinject: steps_sql.BATCH_WITH_RETRIES,
    steps.layer_overwrite: steps_sql.BATCH_WITH_RETRIES,
    steps.hold_reason: steps_sql.HOLD_REASONS,
    feed.approx_hot_keys: feed_sql.HOT_KEYS,
}

QUERIES_REJECTING_INPUT = [
    loads.claim_file_landing,
    loads.claim_extract_incremental,
    loads.claim_upsert,
    loads.claim_initial_load,
    loads.claim_file_load,
    loads.layer_counts,
    loads.diagnosis_file_load,
    recovery.claim_load_restart,
    administration.configured_entity_load,
    administration.claim_load_constraints,
    steps.surrogate_keys,
]
EMPTY_INPUT_QUERIES = [
    loads.claim_file_landing,
    loads.folder_landing,
    loads.claim_extract,
    loads.claim_upsert,
    loads.layer_counts,
    loads.claim_backfill,
    administration.claim_mart_build,
    administration.warehouse_rekey,
    feed.approx_hot_keys,
    feed.claim_status_snapshots,
    warehouse.claims_monthly_rollup,
    warehouse.provider_scorecard,
    warehouse.warehouse_publish,
    runs.run_log_start,
    runs.recent_runs,
    streams.stream_file_landing,
    streams.stream_claim_dedupe,
]
CASES = [
    *[(query, dataset) for query in SQL for dataset in ("sample", "awkward")],
    *[(query, "unloadable") for query in QUERIES_REJECTING_INPUT],
    *[(query, "empty") for query in EMPTY_INPUT_QUERIES],
]


@pytest.mark.parametrize(("query", "dataset"), CASES)
def test_query_matches_reference_sql(query, dataset, datasets, result_of):
    expected = run_sql(datasets[dataset], SQL[query])
    assert (
        expected or dataset != "awkward"
    ), "the made-up data must give every query work to do"
    assert_same_rows(result_of(query, dataset), expected)


@pytest.mark.parametrize("dataset", ["sample", "awkward"])
@pytest.mark.parametrize("query", [streams.stream_claim_upsert])
def test_streamed_warehouse_has_latest_rows_and_stable_keys(
    query, dataset, datasets, result_of
):
    rows = result_of(query, dataset)
    surrogate_keys = {row["alternate_key"]: row.pop("claim_sk") for row in rows}
    assert_same_rows(
        rows, run_sql(datasets[dataset], streams_sql.STREAMED_WAREHOUSE_CONTENT)
    )

    existing_rows = read_table(datasets[dataset], "dw_claim")
    assert all(
        surrogate_keys.pop(row["alternate_key"].hex()) == row["claim_sk"]
        for row in existing_rows
    )
    next_sk = max(row["claim_sk"] for row in existing_rows) + 1
    assert sorted(surrogate_keys.values()) == list(
        range(next_sk, next_sk + len(surrogate_keys))
    )
