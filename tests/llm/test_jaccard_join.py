import random
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from claimdock.llm import corpus, jaccard_join, lone_shingles
from claimdock.llm.jaccard_join import link_similar_documents
from claimdock.llm.set_relations import (
    Block,
    Posting,
    intersection_sizes,
    probe_posting_list,
)
from claimdock.llm.words import shingle_sets
from claimdock.operators import skew
from tests.llm.corpora import (
    collect_by_id,
    make_documents_df,
    apply_random_edits,
    random_text,
    words,
)


def shingles(text: str | None, width: int) -> set[tuple]:
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(tokens[n : n + width])
        for n in range(max(len(tokens) - width + 1, min(len(tokens), 1)))
    }


def brute_force(texts: dict, threshold_pct: int, width: int) -> dict:
    sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    link_counts = dict.fromkeys(sets, 0)
    component = {doc_id: {doc_id} for doc_id in sets}
    for a, b in combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= threshold_pct * len(
            sets[a] | sets[b]
        ):
            link_counts[a], link_counts[b] = link_counts[a] + 1, link_counts[b] + 1
            if b not in component[a]:
                merged = component[a] | component[b]
                component.update(dict.fromkeys(merged, merged))
    return {
        doc_id: (len(sets[doc_id]), min(component[doc_id]), link_counts[doc_id])
        for doc_id in sets
    }


def make_edge_case_corpus(seed: int) -> dict:
    rng = random.Random(seed)
    texts = [
        None,
        "",
        " \t\n",
        "one",
        "ONE",
        "one  two",
        "One\vtwo",
        "É",
        "é",
        "a\u00a0b",
        "a b",
    ]
    texts += [
        "x" * 100,
        "x" * 100 + " ",
        "x" * 99 + "y",
        "ha " * 5,
        "ha " * 500,
        "\0",
        "\0\0",
    ]
    unique_words = [f"w{n}" for n in range(104)]
    texts += [" ".join(unique_words[:n_words]) for n_words in (104, 79, 78)]
    for n_words, n_copies, max_edits in [
        (200, 60, 1),
        (80, 60, 4),
        (12, 20, 1),
        (20_000, 2, 500),
    ]:
        original = random_text(rng, n_words)
        texts += [
            apply_random_edits(rng, original, rng.randint(0, max_edits))
            for _ in range(n_copies)
        ]
    chain_words = words(rng, 400)
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)]
    lines = [random_text(rng, 25) for _ in range(5)]
    texts += ["\n".join(rng.sample(lines, rng.randint(1, 5))) for _ in range(50)]
    texts += [random_text(rng, rng.randint(1, 60)) for _ in range(30)]
    return dict(zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts))


def run_similarity_join(docs_df, **options) -> dict:
    return collect_by_id(
        link_similar_documents(docs_df, **options),
        "n_shingles",
        "component_id",
        "n_links",
    )


def test_links_and_components_match_brute_force(spark):
    texts = make_edge_case_corpus(1)
    assert run_similarity_join(
        make_documents_df(spark, texts, odd=True)
    ) == brute_force(texts, 75, 5)


@pytest.mark.parametrize(("percent", "width"), [(75, 5), (40, 2)])
def test_forced_group_splitting_preserves_results(spark, monkeypatch, percent, width):
    monkeypatch.setattr(jaccard_join, "SETS_PER_BLOCK", 4)
    monkeypatch.setattr(jaccard_join, "POSTINGS_PER_STRIPE", 2)
    monkeypatch.setattr(lone_shingles, "SHINGLES_PER_BUCKET", 2_000)
    monkeypatch.setattr(lone_shingles, "BATCHES_PER_MERGE", 1)
    monkeypatch.setitem(
        corpus._STEP_SETTINGS, "spark.sql.execution.arrow.maxBytesPerBatch", "2k"
    )
    monkeypatch.setattr(corpus, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 10)
    texts = make_edge_case_corpus(2)
    actual = run_similarity_join(
        make_documents_df(spark, texts), threshold=percent / 100, width=width
    )
    assert actual == brute_force(texts, percent, width)


def test_short_family_member_does_not_prune_links_of_longer_member(spark):
    texts = []
    for case in range(60):
        tokens = [f"c{case}w{n}" for n in range(264)]
        texts += [
            " ".join(part)
            for part in (tokens, tokens[:254], tokens[:184], tokens[70:254])
        ]
    texts = dict(enumerate(texts))
    assert run_similarity_join(make_documents_df(spark, texts)) == brute_force(
        texts, 75, 5
    )


def test_empty_input_returns_no_rows(spark):
    assert run_similarity_join(make_documents_df(spark, {})) == {}


@given(st.lists(st.text("aAé \t\n\x1c"), min_size=1), st.integers(1, 5))
def test_shingle_hashing_preserves_set_and_intersection_sizes(texts, width):
    hashed_sets = [
        set(hashes.tolist())
        for hashes in shingle_sets([text.encode() for text in texts], width)
    ]
    raw_sets = [shingles(text, width) for text in texts]
    assert [len(s & hashed_sets[0]) for s in hashed_sets] == [
        len(s & raw_sets[0]) for s in raw_sets
    ]
    assert list(map(len, hashed_sets)) == list(map(len, raw_sets))


_sets = st.lists(st.sets(st.integers(-9, 9), min_size=1), min_size=1, max_size=6)


@given(_sets, _sets)
def test_intersection_sizes_derived_from_representative_are_exact(left, right):
    def make_block(sets):
        set_indices, shingle_ids = np.array(
            [(n, shingle) for n, s in enumerate(sets) for shingle in s]
        ).T
        return Block(np.arange(len(sets)), None, None, set_indices, shingle_ids)

    expected = [[len(a & b) for b in right] for a in left]
    assert intersection_sizes(make_block(left), make_block(right)).tolist() == expected


@given(st.lists(st.tuples(st.integers(10, 20), st.integers(0, 30)), max_size=12))
def test_posting_list_skipping_preserves_candidate_pairs(entries):
    postings = [
        Posting(n, size, min(max_match_size, size * 4 // 3))
        for n, (size, max_match_size) in enumerate(entries)
    ]
    expected_pairs = {
        (a.family, b.family)
        for a, b in combinations(postings, 2)
        if a.size <= b.reach and b.size <= a.reach
    }
    sorted_postings = sorted(
        postings, key=lambda posting: (posting.size, -posting.reach)
    )
    assert set(probe_posting_list(sorted_postings, Fraction(3, 4))) == expected_pairs
