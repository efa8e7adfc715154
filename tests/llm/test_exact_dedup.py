import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from claimdock.llm import corpus, exact_dedup
from claimdock.llm.exact_dedup import find_exact_copies
from claimdock.llm.quotient_filter import CountingQuotientFilter
from tests.llm.corpora import collect_by_id, make_documents_df, random_text

_rng = random.Random(1)
_long_text = random_text(_rng, 200_000)
TEXTS = dict(
    enumerate(
        [
            "ab",
            "a b",
            "a\tb",
            "A b",
            "a\u00a0b",
            "a\x1cb",
            None,
            "",
            " \v\f\r\n",
            "é é",
            "éé  ",
        ]
        + [_long_text, _long_text + " ", _long_text + "."]
        + ["the hot text" + " " * (n % 3) for n in range(60)]
        + [random_text(_rng, 2) for _ in range(100)],
        start=-5,
    )
)


def brute_force(texts: dict) -> dict:
    groups = defaultdict(list)
    for doc_id, text in texts.items():
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append(
            (-len(text or ""), doc_id)
        )
    result = {}
    for text, members in groups.items():
        (_, keep_id), digest = min(members), hashlib.sha256(text.encode()).hexdigest()
        result |= {
            member_id: (keep_id, len(members), member_id == keep_id, digest)
            for _, member_id in members
        }
    return result


def copies(docs_df, **options) -> dict:
    return collect_by_id(
        find_exact_copies(docs_df, **options),
        "keep_id",
        "group_size",
        "kept",
        "text_sha256",
    )


def test_keeps_longest_duplicate_and_breaks_ties_by_lowest_id(spark):
    assert copies(make_documents_df(spark, TEXTS, odd=True)) == brute_force(TEXTS)


def test_fingerprint_collisions_are_resolved_by_content(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "FINGERPRINTS_PER_SHARD", 7)
    monkeypatch.setattr(exact_dedup, "FILTERS_PER_MERGE", 2)
    monkeypatch.setattr(exact_dedup, "COPIES_PER_SALT", 5)
    monkeypatch.setattr(corpus, "MAX_BROADCAST_ROWS", 0)
    assert copies(make_documents_df(spark, TEXTS), fingerprint_bits=6) == brute_force(
        TEXTS
    )


def test_empty_input_returns_no_rows(spark):
    assert copies(make_documents_df(spark, {})) == {}


@given(st.data(), st.sampled_from([1, 4, 9, 56, 60]))
def test_filters_merge_losslessly_after_serialization(data, bits):
    batches = data.draw(
        st.lists(st.lists(st.integers(0, 2**bits - 1)), min_size=1, max_size=4)
    )
    arrays = [np.array(batch, dtype=np.int64) for batch in batches]
    filters = [
        CountingQuotientFilter.build(array, np.ones_like(array), bits)
        for array in arrays
    ]
    serialized = [quotient_filter.to_bytes() for quotient_filter in filters]
    merged = CountingQuotientFilter.merge(
        map(CountingQuotientFilter.from_bytes, serialized)
    )
    assert list(zip(*merged.entries())) == sorted(Counter(sum(batches, [])).items())


def test_serialized_filter_is_smaller_than_raw_fingerprints():
    fingerprints = np.random.default_rng(1).integers(2**40, size=60_000)
    quotient_filter = CountingQuotientFilter.build(
        fingerprints, np.ones_like(fingerprints), 40
    )
    assert len(quotient_filter.to_bytes()) < 4 * len(fingerprints)
