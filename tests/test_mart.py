"""Tests for rows scanned when building the claim mart. All rows are synthetic."""

from claimdock.entities import (
    CLAIM,
    CLAIM_ADJUSTMENT,
    CLAIM_DIAGNOSIS,
    MEMBER,
    PROVIDER,
)
from claimdock.operators import skew
from claimdock.plans.marts import build_claim_mart
from claimdock.sources.frames import create_local_df
from claimdock.sources.scratch import materialize
from tests.support import records, count_rows_read


def test_mart_scans_claims_twice_with_hot_null_and_duplicate_keys(spark, monkeypatch):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 100)
    ids = [(f"C{n}", "HOT", ("HOT", "UNKNOWN", None)[n % 3]) for n in range(1000)]
    ids += [
        ("RARE", "HOT", "HOT"),
        (None, "HOT", "RARE"),
        *[("TWICE", None, "RARE")] * 2,
    ]
    plans = {"HOT": "GOLD", "RARE": "BASIC"}
    provider_names = {"HOT": None, "RARE": "Rare Clinic"}
    claims = [
        {
            "claim_sk": sk,
            "claim_id": claim_id,
            "member_id": member_id,
            "provider_id": provider_id,
        }
        for sk, (claim_id, member_id, provider_id) in enumerate(ids)
    ]
    rows_by_entity = {
        MEMBER: [
            {"member_id": member_id, "plan_code": plan}
            for member_id, plan in plans.items()
        ],
        PROVIDER: [
            {"provider_id": key, "provider_name": name}
            for key, name in provider_names.items()
        ],
        CLAIM_DIAGNOSIS: [{"claim_id": "TWICE", "sequence_no": "1"}],
        CLAIM_ADJUSTMENT: [],
    }
    claims_df = materialize(create_local_df(spark, claims, CLAIM.warehouse_schema))
    related_dfs = [
        create_local_df(spark, rows, entity.warehouse_schema)
        for entity, rows in rows_by_entity.items()
    ]
    mart = []
    rows_read = count_rows_read(
        spark, lambda: mart.extend(records(build_claim_mart(claims_df, *related_dfs)))
    )

    mart.sort(key=lambda row: row["claim_sk"])
    assert [
        (row["plan_code"], row["provider_name"], row["diagnosis_count"]) for row in mart
    ] == [
        (
            plans.get(member_id),
            provider_names.get(provider_id),
            int(claim_id == "TWICE"),
        )
        for claim_id, member_id, provider_id in ids
    ]
    assert rows_read // len(claims) == 2
