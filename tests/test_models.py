"""Evaluate the models on held-out claims. All claims built here are synthetic."""

import math
import random
from datetime import date, timedelta
from decimal import Decimal
from statistics import mean

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from claimdock.entities import CLAIM
from claimdock.models.anomaly import AnomalyModel
from claimdock.models.denial import DenialModel
from claimdock.models.effects import KeyEffects
from claimdock.queries.predictions import (
    TRAIN_BEFORE,
    claim_anomaly_model,
    denial_risk_model,
    paid_amount_model,
)
from claimdock.sources.frames import create_local_df
from tests.support import read_table, records, collect_sorted_tuples


def split_train_and_score_claims(data_dir: str) -> tuple[list[dict], dict[int, dict]]:
    """Return a list of training claims and a dict of scoring claims by surrogate key."""
    dated_claims = [
        row for row in read_table(data_dir, "dw_claim") if row["service_from_date"]
    ]
    scoring_claims = {
        row["claim_sk"]: row
        for row in dated_claims
        if row["service_from_date"] >= TRAIN_BEFORE
    }
    return [
        row for row in dated_claims if row["claim_sk"] not in scoring_claims
    ], scoring_claims


def area_under_curve(scores: list[float], labels: list[bool]) -> float:
    scores = np.array(scores)
    labels = np.array(labels)
    return (np.sign(np.subtract.outer(scores[labels], scores[~labels])).mean() + 1) / 2


def make_typical_claims(count: int, seed: int) -> list[dict]:
    """Generate claims for a low-cost, often denied provider and a high-cost, rarely denied one."""
    rng, claims = random.Random(seed), []
    for claim_sk in range(count):
        provider, price, denial_rate = [("CHEAP", 50, 0.5), ("DEAR", 5000, 0.1)][
            claim_sk % 2
        ]
        service_date = date(2024, 1, 1) + timedelta(rng.randrange(100))
        billed = price * rng.lognormvariate(0, 0.3)
        claims.append(
            {
                "claim_sk": claim_sk,
                "member_id": f"M{rng.randrange(50)}",
                "provider_id": provider,
                "service_from_date": service_date,
                "service_to_date": service_date + timedelta(rng.randrange(2)),
                "adjudication_date": service_date + timedelta(rng.randrange(10, 40)),
                "billed_amount": Decimal(f"{billed:.2f}"),
                "paid_amount": Decimal(f"{billed * rng.gauss(0.6, 0.05):.2f}"),
                "claim_status": "DENIED" if rng.random() < denial_rate else "PAID",
            }
        )
    return claims


def make_claims_df(spark, claims: list[dict]):
    return create_local_df(spark, claims, CLAIM.warehouse_schema)


@pytest.mark.parametrize(("query", "dataset"), [(denial_risk_model, "larger sample")])
def test_denial_risk_beats_amount_baseline_and_is_calibrated(
    query, dataset, datasets, result_of
):
    training_claims, scoring_claims = split_train_and_score_claims(datasets[dataset])
    labeled_rows = [
        row for row in result_of(query, dataset) if row["denied"] is not None
    ]
    labels, risks = (
        [row[name] for row in labeled_rows] for name in ("denied", "denial_risk")
    )
    amounts = [
        float(scoring_claims[row["claim_sk"]]["billed_amount"] or 0)
        for row in labeled_rows
    ]
    assert area_under_curve(risks, labels) > area_under_curve(amounts, labels) + 0.02

    statuses = [row["claim_status"] for row in training_claims]
    denial_rate = statuses.count("DENIED") / (
        statuses.count("DENIED") + statuses.count("PAID")
    )
    assert mean(risks) == pytest.approx(denial_rate, abs=0.03)


@pytest.mark.parametrize(("query", "dataset"), [(paid_amount_model, "larger sample")])
def test_expected_paid_halves_mae_of_mean_ratio_baseline(
    query, dataset, datasets, result_of
):
    training_claims, _ = split_train_and_score_claims(datasets[dataset])
    amounts = [
        (r["paid_amount"], r["billed_amount"])
        for r in training_claims
        if r["claim_status"] == "PAID"
    ]
    paid_ratios = [
        float(paid / billed) for paid, billed in amounts if paid is not None and billed
    ]
    mean_ratio = mean(ratio for ratio in paid_ratios if 0 <= ratio <= 1)
    labeled_rows = [
        row for row in result_of(query, dataset) if row["actual_paid"] is not None
    ]
    actual, predicted = (
        np.array(
            [float(row[name]) / float(row["billed_amount"]) for row in labeled_rows]
        )
        for name in ("actual_paid", "expected_paid")
    )
    assert abs(predicted - actual).mean() < abs(mean_ratio - actual).mean() / 2


@pytest.mark.parametrize("dataset", ["awkward", "empty"])
@pytest.mark.parametrize("query", [denial_risk_model])
def test_every_scoring_claim_gets_denial_probability(
    query, dataset, datasets, result_of
):
    _, scoring_claims = split_train_and_score_claims(datasets[dataset])
    for row in result_of(query, dataset):
        status = scoring_claims.pop(row["claim_sk"])["claim_status"]
        assert row["denied"] == {"DENIED": True, "PAID": False}.get(status)
        assert 0 < row["denial_risk"] < 1
    assert not scoring_claims


@pytest.mark.parametrize("dataset", ["awkward", "empty"])
@pytest.mark.parametrize("query", [paid_amount_model])
def test_every_billed_scoring_claim_gets_prediction_within_billed_amount(
    query, dataset, datasets, result_of
):
    _, scoring_claims = split_train_and_score_claims(datasets[dataset])
    rows = result_of(query, dataset)
    billed_sks = [
        sk for sk, claim in scoring_claims.items() if (claim["billed_amount"] or 0) > 0
    ]
    assert sorted(row["claim_sk"] for row in rows) == sorted(billed_sks)
    assert all(0 <= row["expected_paid"] <= float(row["billed_amount"]) for row in rows)


@pytest.mark.parametrize("dataset", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("query", [claim_anomaly_model])
def test_every_claim_gets_finite_anomaly_score(query, dataset, datasets, result_of):
    rows = result_of(query, dataset)
    dw_rows = read_table(datasets[dataset], "dw_claim")
    assert sorted(row["claim_sk"] for row in rows) == sorted(
        row["claim_sk"] for row in dw_rows
    )
    assert all(0 <= row["anomaly_score"] < math.inf for row in rows)


def test_anomalies_are_scored_against_provider_baseline(spark):
    scoring_claims = make_typical_claims(300, seed=2)
    scoring_claims[0] |= {"billed_amount": Decimal(5000), "paid_amount": Decimal(3000)}
    scoring_claims[1] |= {
        "claim_status": "PAID",
        "paid_amount": scoring_claims[1]["billed_amount"] * 3,
    }
    scoring_claims[2]["service_to_date"] += timedelta(365)
    scoring_claims[3]["adjudication_date"] -= timedelta(365)
    scoring_claims[4]["provider_id"] = "NEW"
    model = AnomalyModel.fit(
        make_claims_df(spark, make_typical_claims(600, seed=1) + scoring_claims[:4])
    )
    flagged_df = model.score(make_claims_df(spark, scoring_claims)).filter(
        "needs_review"
    )
    assert collect_sorted_tuples(flagged_df, "claim_sk", "top_measure") == list(
        enumerate(["billed_amount", "paid_share", "stay_days", "decision_days"])
    )


def test_denial_risk_has_no_target_leakage(spark):
    model = DenialModel.fit(make_claims_df(spark, make_typical_claims(600, seed=1)))
    adjudicated_claims = make_typical_claims(20, seed=2)
    null_outcome = dict.fromkeys(("claim_status", "paid_amount", "adjudication_date"))
    with_outcome, without_outcome = (
        collect_sorted_tuples(
            model.score(make_claims_df(spark, claims)), "claim_sk", "denial_risk"
        )
        for claims in (
            adjudicated_claims,
            [claim | null_outcome for claim in adjudicated_claims],
        )
    )
    assert with_outcome == without_outcome
    assert min(risk for _, risk in without_outcome[0::2]) > max(
        risk for _, risk in without_outcome[1::2]
    )


def test_key_effects_shrink_more_with_fewer_observations(spark):
    rng = random.Random(3)
    true_effects = [("MANY", 1.0, 400), ("OTHER", -1.0, 400), ("PLAIN", 0.0, 400)]
    rows = [
        {"key": k, "y": y + rng.gauss(0, 2)}
        for k, y, size in true_effects
        for _ in range(size)
    ]
    training_df = create_local_df(
        spark, [*rows, {"key": "ONE", "y": 1.0}], "key string, y double"
    )
    effects = KeyEffects.fit(training_df, "key", col("y"), lit(1.0))
    scoring_rows = [{"key": key, "y": 0.0} for key in ("MANY", "ONE", "NEVER", None)]
    scored_df = effects.add_to(
        create_local_df(spark, scoring_rows, training_df.schema), "y"
    )
    effect_by_key = {row["key"]: row["y"] for row in records(scored_df)}
    assert effect_by_key["MANY"] == pytest.approx(1, abs=0.25)
    assert (
        0 < effect_by_key["ONE"] < 0.4
        and effect_by_key["NEVER"] == effect_by_key[None] == 0
    )
