"""Tests for the physical plan properties that determine query scalability."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from claimdock.entities import CLAIM
from claimdock.operators.extract import extract_batch
from claimdock.operators.load import classify_by_hash
from claimdock.operators.stage import retried_rows, stage_rows
from claimdock.plans import phases
from claimdock.plans.deliveries import catch_up
from claimdock.plans.layers import Layers
from claimdock.plans.run_log import RunLog
from claimdock.queries import feed, loads, runs, steps, warehouse
from claimdock.queries.shared import STANDALONE_RUN, create_claim_layers
from claimdock.session import settings
from claimdock.sources.dataset import Dataset
from tests.support import make_landed_claims, collect_sorted_tuples


@pytest.fixture
def data(spark, datasets) -> Dataset:
    return Dataset(spark, datasets["sample"])


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df) -> str:
        conf_overrides = {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.maxMetadataStringLength": 1000,
        }
        with settings(spark, conf_overrides):
            df.explain()
        return capsys.readouterr().out

    return explain


def test_extract_deduplicates_and_checks_key_uniqueness_in_one_shuffle(data, plan_of):
    plan = plan_of(extract_batch(data["claim_feed"], CLAIM, STANDALONE_RUN.now))
    assert plan.count("Exchange") == 1 and "partial_min" in plan


def test_staging_needs_no_shuffle(data, plan_of):
    assert "Exchange" not in plan_of(
        stage_rows(data["raw_claim"], CLAIM, STANDALONE_RUN)
    )


def test_change_detection_prunes_warehouse_business_columns(data, plan_of):
    staged_df = stage_rows(data["raw_claim"], CLAIM, STANDALONE_RUN)
    plan = plan_of(classify_by_hash(staged_df, data["dw_claim"], CLAIM))
    (read_schema,) = re.findall(r"dw_claim\.parquet.*ReadSchema: (.*)", plan)
    assert not [name for name in CLAIM.columns if name in read_schema]


def test_preexisting_warehouse_reads_without_shuffle_or_join_after_insert_only_load(
    data, plan_of
):
    layers = create_claim_layers(data, "dw")
    layers.raw.replace(
        data["raw_claim"].join(data["dw_claim"], "claim_id", "left_anti")
    )
    assert phases.load_raw(layers, STANDALONE_RUN).counts["inserted"]
    assert not re.search("Exchange|Join", plan_of(layers.dw.read()))


def test_warehouse_written_by_library_is_not_shuffled(data, plan_of):
    layers = create_claim_layers(data)
    raw_df = data["raw_claim"]
    for batch_df in (
        raw_df.limit(50),
        raw_df.withColumn("claim_status", lit("CHANGED")),
    ):
        layers.raw.replace(batch_df)
        counts = phases.load_raw(layers, STANDALONE_RUN).counts
    assert counts["inserted"] and counts["updated"]
    assert "Exchange" not in plan_of(layers.dw.read())
    classified_df = classify_by_hash(layers.stg.read(), layers.dw.read(), CLAIM)
    assert plan_of(classified_df).count("Exchange") == 1


def test_backlog_is_staged_once_and_joined_without_shuffle(
    spark, folder, tmp_path, plan_of
):
    # Synthetic claims.
    claims = [
        (day, f"C{n}", "M1" if n else None, str(day))
        for day in (1, 2)
        for n in range(3)
    ]
    layers = Layers(folder, CLAIM)
    layers.dw.compact(buckets=3)
    catch_up(make_landed_claims(spark, claims), layers, RunLog(folder / "log"))
    assert collect_sorted_tuples(layers.dw.read(), "claim_id", "paid_amount") == [
        ("C1", 2),
        ("C2", 2),
    ]

    raw_df, hold_df, dw_df = (
        table.read() for table in (layers.raw, layers.hold, layers.dw)
    )
    classified_df = classify_by_hash(
        stage_rows(raw_df, CLAIM, STANDALONE_RUN), dw_df, CLAIM
    )
    assert "Exchange" not in plan_of(
        retried_rows(hold_df, raw_df, CLAIM, STANDALONE_RUN.now)
    )
    assert "Exchange" not in plan_of(classified_df)
    staged_files = tmp_path.rglob("stg/*/*.parquet")
    assert sum(pq.read_metadata(file).num_rows for file in staged_files) == len(claims)


def test_replay_report_does_not_rescan_tables(spark, datasets, plan_of):
    plan = plan_of(loads.claim_delivery_replay(spark, datasets["awkward"]))
    assert not re.search("FileScan|Exchange", plan)


@pytest.mark.parametrize(
    ("query", "most"), [(runs.overlapping_runs, 4), (warehouse.audit_sample, 1)]
)
def test_shuffle_count_is_within_limit(spark, datasets, plan_of, query, most):
    assert (
        plan_of(query(spark, datasets["larger sample"])).count("Exchange hash") <= most
    )


def test_cutoff_filter_is_pushed_down_to_scan(spark, datasets, plan_of):
    plan = plan_of(steps.incremental_filter(spark, datasets["sample"]))
    assert "GreaterThanOrEqual(load_date" in plan


@pytest.mark.parametrize(
    "query",
    [
        feed.claim_status_snapshots,
        feed.hold_aging,
        warehouse.provider_scorecard,
        warehouse.member_paid_to_date,
        warehouse.audit_sample,
        runs.stuck_runs,
        runs.overlapping_runs,
        steps.surrogate_keys,
    ],
)
def test_ordered_queries_avoid_cross_joins_python_udfs_and_global_windows(
    spark, datasets, plan_of, query
):
    plan = plan_of(query(spark, datasets["sample"]))
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan)
    assert not re.search(r"Sort .*\n.*Exchange SinglePartition", plan)
