"""Tests for rows scanned and key edge cases in catch-up loads. All claims are synthetic."""

from datetime import datetime
from functools import partial

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from claimdock.entities import CLAIM, DEFAULT_SOURCE_SYSTEM
from claimdock.operators.extract import extract_batch
from claimdock.operators.load import inserted_rows, route_rows
from claimdock.operators.stage import stage_rows
from claimdock.plans.deliveries import catch_up
from claimdock.plans.layers import Layers
from claimdock.plans.phases import LoadResult
from claimdock.plans.run_log import RunLog
from claimdock.runs import Run
from claimdock.sources.table import Table
from tests.support import make_landed_claims, count_rows_read, collect_sorted_tuples

RUN = Run(1, datetime(2024, 12, 1))


@pytest.fixture
def layers(folder) -> Layers:
    layers = Layers(folder, CLAIM)
    layers.dw.compact(buckets=1)
    return layers


def make_existing_claims(
    spark, claims: list[str], source_system: str = DEFAULT_SOURCE_SYSTEM
) -> DataFrame:
    """Build valid claims with the columns of both the warehouse and quarantine tables."""
    landed_df = make_landed_claims(
        spark, [(1, claim_id, "M1", "0") for claim_id in claims]
    )
    staged_df = stage_rows(
        extract_batch(landed_df, CLAIM, RUN.now, source_system), CLAIM, RUN
    )
    return inserted_rows(staged_df, CLAIM, RUN, 0).withColumn(
        "insert_date", col("load_date")
    )


def deliver(layers: Layers, *claims: tuple) -> list[LoadResult]:
    feed = make_landed_claims(layers.location.spark, claims)
    return list(catch_up(feed, layers, RunLog(layers.location / "log")).values())


def test_each_delivery_scans_warehouse_once(spark, layers):
    existing_count, days = 1000, (1, 2, 3)
    layers.dw.replace(
        make_existing_claims(spark, [f"OLD{n}" for n in range(existing_count)])
    )
    rows_read = count_rows_read(
        spark, partial(deliver, layers, *[(d, f"C{d}", "M1", "1") for d in days])
    )
    assert rows_read // existing_count == len(days) + 1


def test_reading_one_route_skips_other_staged_rows(spark, layers):
    claims = [(1, f"C{n}", "M1" if n % 100 else None, "1") for n in range(10_000)]
    deliver(layers, *claims)
    assert layers.hold.read().count() == 100
    assert (
        count_rows_read(spark, route_rows(layers.stg.read()).errors.collect)
        < len(claims) / 4
    )


def test_cross_source_id_conflict_fails_only_affected_deliveries(spark, layers):
    layers.dw.replace(make_existing_claims(spark, ["STORED"], "TAPE"))
    layers.hold.replace(make_existing_claims(spark, ["RELEASED"], "TAPE"))
    results = deliver(
        layers,
        (1, None, "M1", "1"),
        (2, "STORED", "M1", "2"),
        (3, "RELEASED", "M1", "3"),
    )
    assert [result.failed_phase for result in results] == [None, "load", "load"]
    assert collect_sorted_tuples(layers.dw.read(), "claim_id", "paid_amount") == [
        ("RELEASED", 0),
        ("STORED", 0),
    ]


@pytest.mark.parametrize(
    ("claim", "source_system", "copies"),
    [("C1", "TAPE", 1), ("C2", DEFAULT_SOURCE_SYSTEM, 2)],
)
def test_duplicate_id_released_from_quarantine_fails_load(
    spark, layers, claim, source_system, copies
):
    layers.dw.replace(make_existing_claims(spark, ["C1"]))
    layers.hold.replace(
        make_existing_claims(spark, [claim], source_system).crossJoin(
            spark.range(copies)
        )
    )
    (result,) = deliver(layers, (1, "", "M1", "1"))
    assert result.failed_phase == "load" and repr(claim) in result.error


def test_id_can_be_reused_after_earlier_delivery_overwrites_its_row(spark, layers):
    layers.dw.replace(
        make_existing_claims(spark, ["C1"]).withColumn("claim_id", lit("C2"))
    )
    deliver(layers, (1, "C1", "M1", "1"), (2, "C2", "M1", "2"))
    assert collect_sorted_tuples(layers.dw.read(), "claim_id", "paid_amount") == [
        ("C1", 1),
        ("C2", 2),
    ]


def test_duplicate_warehouse_key_is_counted_and_quarantined_once(spark, layers):
    layers.dw.replace(
        make_existing_claims(spark, ["C1", "C2"]).crossJoin(spark.range(2))
    )
    (result,) = deliver(layers, (1, "C1", None, None), (1, "C2", "M1", "0"))
    assert (result.counts["staged"], result.counts["held"]) == (1, 1)


@pytest.mark.parametrize("bucketed", [False, True])
def test_table_count_scans_only_after_rows_are_overwritten(spark, folder, bucketed):
    table = Table(folder, "id bigint", key=["id"], bucketed=bucketed)
    table.replace(spark.range(3))
    table.append(spark.range(3, 5))
    assert (table.count(), count_rows_read(spark, table.count)) == (5, 0)
    batches = (
        spark.range(4, 6),
        spark.range(5, 8),
        spark.range(9).filter("id % 9 > 8"),
    )
    assert [table.upsert(batch_df, rereadable=True) for batch_df in batches] == [
        2,
        3,
        0,
    ]
    assert table.count() == 8
