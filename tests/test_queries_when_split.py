"""Check that results are unchanged with multiple partitions and skewed keys, as on large data."""

import pytest

from claimdock.operators import skew
from claimdock.queries import feed, loads, runs, warehouse
from claimdock.reports import operations
from claimdock.session import settings
from tests.support import assert_same_rows, run_sql
from tests.test_queries_against_sql import SQL

SPLITTING_QUERIES = [
    loads.claim_extract,
    loads.claim_upsert,
    feed.check_unique,
    feed.key_variants,
    warehouse.provider_scorecard,
    warehouse.member_paid_to_date,
    warehouse.audit_sample,
    runs.run_log_start,
    runs.stuck_runs,
    runs.overlapping_runs,
    runs.failure_streaks,
    runs.run_duration_outliers,
]


@pytest.fixture(scope="module", autouse=True)
def as_if_large(spark):
    conf_overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with settings(spark, conf_overrides), pytest.MonkeyPatch.context() as patch:
        patch.setattr(skew, "HOT_KEY_ROWS", 2)
        patch.setattr(skew, "MAX_HOT_KEYS", 1)
        patch.setattr(operations, "RUNS_PER_SLICE", 11)
        yield


@pytest.mark.parametrize("dataset", ["awkward"])
@pytest.mark.parametrize("query", SPLITTING_QUERIES)
def test_query_matches_reference_sql(query, dataset, datasets, result_of):
    assert_same_rows(result_of(query, dataset), run_sql(datasets[dataset], SQL[query]))
