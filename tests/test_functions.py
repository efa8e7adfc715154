from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, Phase, example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, transform

from claimdock.entities import CLAIM
from claimdock.functions.casts import to_amount, to_date
from claimdock.functions.delimited import STANDARD_CSV, Dialect
from claimdock.functions.hashing import alternate_key, as_hex, row_hash
from claimdock.functions.text import normal_id
from claimdock.sources.frames import create_local_df
from tests.awkward_data import AMOUNT_TEXTS, MALFORMED_LINES, DATE_TEXTS
from tests.brute_force import read_amount, read_date, split_line
from tests.support import records

# Each example runs a Spark job, so use few examples and batch many strings into each.
bulk_settings = settings(
    max_examples=5,
    deadline=None,
    derandomize=True,
    phases=[Phase.explicit, Phase.generate],
    suppress_health_check=list(HealthCheck),
)

C001 = {
    "claim_id": "C001",
    "member_id": "M1",
    "provider_id": "P1",
    "service_from_date": date(2024, 1, 5),
    "service_to_date": date(2024, 1, 6),
    "paid_amount": Decimal(100),
    "billed_amount": Decimal(150),
    "claim_status": "PAID",
    "adjudication_date": date(2024, 2, 1),
    "source_system": "CSV-IMPORT",
}


def texts_matching(pattern: str) -> st.SearchStrategy[list[str]]:
    return st.lists(st.from_regex(pattern, fullmatch=True), min_size=60, max_size=60)


def apply_to_texts(spark, function, texts) -> list:
    df = create_local_df(spark, [{"text": text} for text in texts], "text string")
    return [
        row["value"] for row in records(df.select(function(col("text")).alias("value")))
    ]


def collect_digests(spark, digest, claims) -> list[str]:
    df = create_local_df(spark, claims, CLAIM.raw_schema)
    return [row[0] for row in df.select(as_hex(digest)).collect()]


@bulk_settings
@given(
    texts=texts_matching(
        r" ?(202[34]|0000)[-/]?[01]?[0-3][-/]?[0-3]?[09]([ T][02]?[34]:[056]?9:0)? ?"
    )
    | texts_matching(r"[01]?[0-3]/[0-3]?[019]/(20)?2[34]\n?")
)
@example(texts=[*DATE_TEXTS, "2024-01-05\n", "x\n20240105", "20240105\n"])
def test_to_date_parses_only_supported_formats(spark, texts):
    assert apply_to_texts(spark, to_date, texts) == [read_date(text) for text in texts]


@bulk_settings
@given(texts=texts_matching(r" ?[+-]?[0459]{0,17}\.?[0459]{0,4}[ e\n]?"))
@example(texts=[*AMOUNT_TEXTS, "0" * 60 + "1", "1." + "4" * 60, "9" * 60, "١٢", "NaN"])
def test_to_amount_parses_to_two_decimal_places(spark, texts):
    assert apply_to_texts(spark, to_amount, texts) == [
        read_amount(text) for text in texts
    ]


@bulk_settings
@given(texts=texts_matching(r'[a ,,""]{0,8}'))
@example(texts=MALFORMED_LINES)
def test_splits_only_lines_with_valid_quoting(spark, texts):
    def parse_fields(line):
        return transform(STANDARD_CSV.split(line), STANDARD_CSV.value)

    assert apply_to_texts(spark, parse_fields, texts) == [
        split_line(text) for text in texts
    ]


def test_to_date_accepts_additional_formats(spark):
    texts = [" 05.01.2024", "2024-01-06", "30.02.2024"]
    dates = apply_to_texts(spark, lambda text: to_date(text, ["dd.MM.yyyy"]), texts)
    assert dates == [date(2024, 1, 5), date(2024, 1, 6), None]


@pytest.mark.parametrize(
    "options", [{"separator": "||"}, {"quote": ","}, {"encoding": "UTF-16"}]
)
def test_dialect_rejects_options_incompatible_with_line_parsing(options):
    with pytest.raises(ValueError):
        Dialect(**options)


def test_normal_id_trims_uppercases_and_strips_leading_zeros(spark):
    texts = [" cl007", "a00b0100", "é0", "\tx"]
    assert apply_to_texts(spark, normal_id, texts) == ["CL7", "A0B100", "é0", "\tX"]


def test_alternate_key_and_row_hash_match_existing_warehouses(spark):
    expected_key = "7dacc6e3de73932f1512b581836cd5976105a9ab8f74a840a3e6dc49ac2e1a32"
    assert collect_digests(
        spark, alternate_key(CLAIM, col("source_system")), [C001]
    ) == [expected_key]
    assert collect_digests(spark, row_hash(CLAIM), [C001]) == [
        "73c0ffd432eab9556b471ccf9a649c45"
    ]


@pytest.mark.parametrize(("key_width", "distinct_keys"), [(75, 1), (200, 2), (None, 2)])
def test_ids_differing_only_beyond_key_width_collide(spark, key_width, distinct_keys):
    claims = [C001 | {"claim_id": "x" * 64 + suffix} for suffix in "ab"]
    key = alternate_key(replace(CLAIM, key_width=key_width), col("source_system"))
    assert len(set(collect_digests(spark, key, claims))) == distinct_keys


@pytest.mark.parametrize(("exact_hash", "distinct_hashes"), [(False, 1), (True, 2)])
def test_only_exact_hash_distinguishes_null_positions(
    spark, exact_hash, distinct_hashes
):
    claims = [
        C001 | {"paid_amount": Decimal(50), "billed_amount": None},
        C001 | {"paid_amount": None, "billed_amount": Decimal(50)},
    ]
    hash_col = row_hash(replace(CLAIM, exact_hash=exact_hash))
    assert len(set(collect_digests(spark, hash_col, claims))) == distinct_hashes
