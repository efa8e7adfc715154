"""Tests for the side outputs bulk jobs write alongside the warehouse. All claims are synthetic."""

from datetime import datetime

import pytest

from claimdock.entities import CLAIM
from claimdock.errors import UniqueKeyError
from claimdock.plans import bulk
from claimdock.plans.deliveries import catch_up
from claimdock.plans.layers import Layers
from claimdock.plans.marts import publish_claims_by_month
from claimdock.plans.run_log import RunLog
from claimdock.runs import Run
from claimdock.sources.dataset import Dataset
from tests.support import (
    assert_same_rows,
    make_landed_claims,
    read_table,
    collect_sorted_tuples,
)

RUN = Run(1, datetime(2025, 2, 1))
FEED = [
    (1, "REPAIRED", None, "1"),
    (2, "REPAIRED", "M1", "2"),
    (1, "BROKEN", "M1", "3"),
    (2, "BROKEN", None, "4"),
    (1, "TORN", "M1", "5"),
    (2, "TORN", "M1", "6"),
    (2, "TORN", None, "7"),
    (2, "TORN", None, "7.0"),
]


@pytest.fixture
def layers(folder) -> Layers:
    return Layers(folder, CLAIM)


def test_rebuild_quarantines_invalid_claims_and_rejects_conflicts(spark, layers):
    bulk.rebuild_warehouse(make_landed_claims(spark, FEED), layers, RUN)
    loaded, quarantined, rejected = (
        collect_sorted_tuples(table.read(), "claim_id", "paid_amount")
        for table in (layers.dw, layers.hold, bulk.rejected_rows_table(layers))
    )
    assert loaded == [("BROKEN", 3), ("REPAIRED", 2), ("TORN", 5)]
    assert (quarantined, rejected) == ([("BROKEN", 4)], [("TORN", 6), ("TORN", 7)])


def test_merge_records_reason_for_every_rejected_row(spark, layers):
    bulk.rebuild_warehouse(
        make_landed_claims(spark, [(1, "TAKEN", "M1", "0")]), layers, RUN, "TAPE"
    )
    invalid_key_rows = [(1, "TAKEN", "M1", "8"), (1, "W" * 21, "M1", "9")]
    bulk.merge_by_value(make_landed_claims(spark, FEED + invalid_key_rows), layers, RUN)
    assert collect_sorted_tuples(
        bulk.rejected_rows_table(layers).read(), "paid_amount", "reason"
    ) == [
        (1, "MemberID; "),
        (4, "MemberID; "),
        (6, bulk.CONFLICT),
        (7, bulk.CONFLICT),
        (8, bulk.KEY_TAKEN),
        (9, bulk.KEY_TOO_WIDE),
    ]
    assert collect_sorted_tuples(layers.dw.read(), "paid_amount") == [
        (0,),
        (2,),
        (3,),
        (5,),
    ]


def test_catch_up_logs_finished_run_per_delivery_and_sets_run_id_on_rows(spark, layers):
    log = RunLog(layers.location / "log")
    catch_up(
        make_landed_claims(spark, [*FEED, (3, "REPAIRED", "M1", "8")]), layers, log
    )
    assert collect_sorted_tuples(log.read(), "run_id", "status", "error_activity") == [
        (1, "Succeeded", ""),
        (2, "Failed", "Claim extract"),
        (3, "Succeeded", ""),
    ]
    claim_run_ids = collect_sorted_tuples(layers.dw.read(), "claim_id", "run_id")
    assert claim_run_ids == [("BROKEN", 1), ("REPAIRED", 3), ("TORN", 1)]


def test_rejected_delivery_leaves_no_files(spark, tmp_path, layers):
    feed = make_landed_claims(spark, [*FEED, (3, "W" * 21, "M1", "8")])
    catch_up(feed, layers, RunLog(layers.location / "log"))
    assert [path.name for path in tmp_path.rglob("delivery=*")] == [
        "delivery=2025-01-01"
    ]


def test_rebuild_raises_on_key_collision(spark, layers):
    feed = make_landed_claims(
        spark, [(1, "x" * 70 + suffix, "M1", "1") for suffix in "ab"]
    )
    with pytest.raises(UniqueKeyError, match="several records"):
        bulk.rebuild_warehouse(feed, layers, RUN)
    assert not layers.dw.exists()


def test_rebuild_quarantines_warehouse_constraint_violations_without_required_fields(
    spark, folder
):
    layers = Layers(folder, CLAIM.requiring([]))
    bulk.rebuild_warehouse(
        make_landed_claims(spark, [(1, "C1", None, "1")]), layers, RUN
    )
    assert (layers.dw.read().count(), layers.hold.read().count()) == (0, 1)


def test_publish_is_idempotent_and_partitions_claims_by_month(spark, datasets, folder):
    claims = Dataset(spark, datasets["awkward"])["dw_claim"]
    publish_claims_by_month(claims, folder)
    published_df = publish_claims_by_month(claims, folder).read()
    assert_same_rows(
        published_df.drop("service_month"), read_table(datasets["awkward"], "dw_claim")
    )
    partitions = {path.split("/")[-2] for path in published_df.inputFiles()}
    assert {"service_month=2024-01", "service_month=unknown"} <= partitions
