from dataclasses import replace

import pytest
from pyspark.sql.types import DoubleType

from claimdock.entities import CLAIM, Field


def test_layer_schemas_are_derived_from_fields():
    layers = ("source", "raw", "staging", "hold", "warehouse")
    assert [len(getattr(CLAIM, f"{layer}_schema")) for layer in layers] == [
        11,
        12,
        17,
        13,
        18,
    ]


def test_required_fields_accept_headers_or_column_names_and_preserve_order():
    assert CLAIM.requiring(["ClaimStatus", "member_id"]).required == (
        "claim_status",
        "member_id",
    )


@pytest.mark.parametrize(
    "change",
    [
        {"required": ("x",)},
        {"natural_key": ()},
        {"natural_key": ("paid_amount",)},
        {"fields": (*CLAIM.fields, Field("RunID", "run_id"))},
    ],
)
def test_rejects_inconsistent_entity_definition(change):
    with pytest.raises(ValueError, match="Claim"):
        replace(CLAIM, **change)


def test_field_rejects_unsupported_data_type():
    with pytest.raises(ValueError, match="Weight"):
        Field("Weight", "weight", DoubleType())
