"""Test the named corpus queries on sample tables against SQL or Python reference implementations."""

import hashlib
import re
import zlib
from array import array
from collections import Counter, defaultdict
from math import ceil
from urllib.parse import urlsplit

import duckdb
import pytest

from claimdock.llm import queries, queries_sql
from tests.llm.test_packing import WORD_LEVEL, reference_token_ids
from tests.llm.test_repeats import brute_force as repeats_by_brute_force
from tests.support import assert_same_rows, read_table

SAMPLE = "larger sample"


def parametrize_on_sample(*query_fns, sample: str = SAMPLE):
    return pytest.mark.parametrize(
        ("query", "dataset"), [(query, sample) for query in query_fns]
    )


@pytest.fixture(scope="module")
def texts(datasets) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"] for row in read_table(datasets[SAMPLE], "documents")
    }


@parametrize_on_sample(queries.near_duplicate_components, queries.exact_copy_groups)
def test_query_matches_reference_sql(query, dataset, datasets, result_of):
    with duckdb.connect() as conn:
        conn.execute(
            f"CREATE VIEW documents AS FROM '{datasets[dataset]}/documents.parquet'"
        )
        expected = conn.sql(
            getattr(queries_sql, query.__name__.upper())
        ).to_arrow_table()
    assert_same_rows(result_of(query, dataset), expected.to_pylist())


@parametrize_on_sample(queries.url_verdicts)
def test_applies_longest_matching_url_rule_to_each_page(
    query, dataset, datasets, result_of
):
    verdicts = {row["page_id"]: row for row in result_of(query, dataset)}
    assert any(row["labelled_pages"] for row in verdicts.values())
    for page in read_table(datasets[dataset], "pages"):
        row, (_, host, path, *_) = verdicts.pop(page["page_id"]), urlsplit(page["url"])
        matching_rules = {
            str(rule): rule.verdict
            for rule in queries.URL_RULES
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        }
        rule = max(matching_rules, key=len, default=None)
        fallback_verdict = "block" if row["bad_rate_lower_bound"] > 0.5 else "allow"
        assert (row["host"], row["path"], row["rule"]) == (host, path, rule)
        assert row["verdict"] == matching_rules.get(rule, fallback_verdict)
    assert not verdicts


# The hosts of the smaller samples have too few pages to have any boilerplate.
@parametrize_on_sample(queries.pages_without_boilerplate, sample="largest sample")
def test_removes_frequent_lines_per_host(query, dataset, datasets, result_of):
    pages = result_of(query, dataset)
    pages_per_host = Counter(page["host"] for page in pages)
    line_counts = Counter(
        (p["host"], line) for p in pages for line in set(p["text"].splitlines())
    )
    assert len(pages) == len(read_table(datasets[dataset], "pages"))
    assert any(page["lines_removed"] for page in pages)
    assert all(
        n < 5 or n <= 0.05 * pages_per_host[host]
        for (host, _), n in line_counts.items()
    )


@parametrize_on_sample(queries.repeat_removal_digest)
def test_repeat_removal_digest_matches_brute_force(query, dataset, texts, result_of):
    expected = [
        {
            "doc_id": doc_id,
            "n_bytes": size,
            "n_removed": size - len(retained_bytes),
            "n_spans": len(spans),
        }
        | {"kept_sha256": hashlib.sha256(retained_bytes).hexdigest()}
        for doc_id, (size, spans, retained_bytes) in repeats_by_brute_force(
            texts, 200
        ).items()
    ]
    assert_same_rows(result_of(query, dataset), expected)


@parametrize_on_sample(queries.pseudonymized_documents)
def test_replaces_pii_and_preserves_other_text(query, dataset, texts, result_of):
    pii_pattern = re.compile(
        r"\S+@\S+|\(\d{3}\) \d{3}-\d{4}|\d+(?:\.\d+){3}|AKIA\w{16}"
    )
    rows = result_of(query, dataset)
    assert len(rows) == len(texts) and any(row["n_replaced"] for row in rows)
    for row in rows:
        original = texts[row["doc_id"]]
        assert not any(value in row["text"] for value in pii_pattern.findall(original))
        replaced_offsets = {
            n for span in row["pseudonyms"] for n in range(span["start"], span["end"])
        }
        char_pairs = enumerate(zip(original, row["text"], strict=True))
        assert {
            offset for offset, (old, new) in char_pairs if old != new
        } <= replaced_offsets


@parametrize_on_sample(queries.toxicity_scores)
def test_predicts_held_out_labels(query, dataset, datasets, texts, result_of):
    scores = {row["doc_id"]: row for row in result_of(query, dataset)}
    held_out = {doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 5 == 0}
    assert scores.keys() == texts.keys()
    assert {doc_id for doc_id, row in scores.items() if row["held_out"]} == held_out
    confusion_matrix = Counter(
        (label["toxic"], scores[label["doc_id"]]["predicted"])
        for label in read_table(datasets[dataset], "labels")
        if label["doc_id"] in held_out
    )
    assert (
        confusion_matrix[0, 0] + confusion_matrix[1, 1]
        >= 0.95 * confusion_matrix.total()
    )
    assert confusion_matrix[1, 1] > confusion_matrix[1, 0]


@parametrize_on_sample(queries.benchmark_contamination)
def test_detected_benchmark_items_match_ngram_overlap(
    query, dataset, datasets, texts, result_of
):
    def extract_ngrams(text: str) -> set[tuple]:
        words = re.findall(r"[^\W_]+", text.lower())
        return {tuple(words[start : start + 13]) for start in range(len(words) - 12)}

    items = {
        r["item_id"]: extract_ngrams(r["text"])
        for r in read_table(datasets[dataset], "benchmark")
    }
    expected = {
        doc_id: [
            item_id
            for item_id, item_ngrams in items.items()
            if item_ngrams & doc_ngrams
        ]
        for doc_id, doc_ngrams in zip(texts, map(extract_ngrams, texts.values()))
    }
    assert any(expected.values())
    assert {
        row["doc_id"]: row["item_ids"] for row in result_of(query, dataset)
    } == expected


@parametrize_on_sample(queries.packing_manifest)
def test_all_tokens_are_packed_tightly(query, dataset, texts, result_of):
    expected, sequence_lengths = {}, defaultdict(int)
    for doc_id, text in texts.items():
        token_ids = array("I", [*reference_token_ids(WORD_LEVEL, text), 1])
        for piece, start in enumerate(range(0, len(token_ids), 4096)):
            piece_tokens = token_ids[start : start + 4096]
            expected[doc_id, piece] = start, len(piece_tokens), zlib.crc32(piece_tokens)
    for row in sorted(result_of(query, dataset), key=lambda row: row["offset"]):
        actual = row["start"], row["length"], row["ids_crc32"]
        assert actual == expected.pop((row["doc_id"], row["piece"]))
        assert row["offset"] == sequence_lengths[row["sequence_id"]]
        sequence_lengths[row["sequence_id"]] += row["length"]
    assert not expected and max(sequence_lengths.values()) == 4096
    assert len(sequence_lengths) <= ceil(1.005 * sum(sequence_lengths.values()) / 4096)
