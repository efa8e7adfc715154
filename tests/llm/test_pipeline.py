"""Test the corpus pipeline stages on synthetic documents."""

import random
import zlib

import numpy as np
import pytest

import corpus_pipeline
from claimdock.llm import decontamination
from claimdock.llm.latent_space import fit_latent_space
from claimdock.sources.scratch import materialize
from tests.llm.corpora import apply_random_edits, unique_punctuation, random_text, table
from tests.llm.test_decontamination import tfidf_vectors
from tests.llm.test_packing import WORD_LEVEL, reference_token_ids, tokenizer_file

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"

_rng = random.Random(1)
ITEM, ORIGINAL, FOOTER = (random_text(_rng, count) for count in (40, 200, 60))
CLEAN = {n: random_text(_rng, 80) for n in range(10, 20)} | {
    1: ORIGINAL,
    8: random_text(_rng, 30_000),
}
TEXTS = (
    CLEAN
    | {n: f"{CLEAN[n]}\n{FOOTER}" for n in range(10, 20)}
    | {
        0: f"{ORIGINAL} you idiot, you moron",
        2: ORIGINAL,
        3: apply_random_edits(_rng, ORIGINAL, 2),
        4: f"{random_text(_rng, 100)} {ITEM}",
        5: None,
        6: "",
        # This duplicate is detectable only after the footer is removed.
        20: CLEAN[10],
    }
)
ROWS = [
    (doc_id, text, None, None, text and len(text) or None)
    for doc_id, text in TEXTS.items()
]
EDGE_CASE_ROWS = [*ROWS, ROWS[0], (None, "without an id", "en", "other", 13)]


@pytest.fixture
def data_dir(spark, tmp_path) -> str:
    tokenizer_file(WORD_LEVEL)
    tables = {
        "documents": table(spark, EDGE_CASE_ROWS, DOCUMENTS),
        "labels": table(spark, [(0, 1), (1, 0), (2, None)], "doc_id bigint, toxic int"),
        "benchmark": table(spark, [(1, ITEM)], "item_id bigint, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def test_packs_only_clean_deduplicated_text(spark, data_dir):
    packed_df = corpus_pipeline.run(spark, data_dir)
    expected_texts = CLEAN | {5: None, 6: ""}
    token_counts = {
        doc_id: len(reference_token_ids(WORD_LEVEL, text)) + 1
        for doc_id, text in expected_texts.items()
    }
    assert dict(packed_df.groupBy("doc_id").sum("length").collect()) == token_counts


@pytest.mark.parametrize(
    ("name", "dropped", "rows"),
    [
        ("toxicity", {0}, len(EDGE_CASE_ROWS) - 1),
        ("line_dedup", set(), len(EDGE_CASE_ROWS)),
        ("near_duplicates", {1, 2, 3, None}, len(ROWS) - 3),
        ("decontamination", {4, None}, len(ROWS) - 1),
    ],
)
def test_stage_handles_edge_case_rows_and_preserves_schema(
    spark, data_dir, name, dropped, rows
):
    docs_df = table(spark, EDGE_CASE_ROWS, DOCUMENTS)
    result_df = materialize(
        dict(corpus_pipeline.STAGES)[name](spark, docs_df, data_dir)
    )
    result_rows = result_df.collect()
    assert result_df.dtypes == docs_df.dtypes[:5] and len(result_rows) == rows
    assert {*TEXTS, None} - {row.doc_id for row in result_rows} == dropped
    assert all((row.n_chars or 0) == len(row.text or "") for row in result_rows)


def test_toxicity_trains_on_all_labelled_documents(spark, tmp_path):
    # Each synthetic insult appears in exactly two documents, the minimum needed to learn it.
    insults = [f"{first}{second}arg" for first in "bdfgk" for second in "mnrvz"] * 2
    doc_ids = [n for n in range(100_000) if zlib.crc32(str(n).encode()) % 5]
    toxic_texts = dict(zip(doc_ids, insults))
    labels_df = table(
        spark, [(n, int(n in toxic_texts)) for n in doc_ids], "doc_id bigint, toxic int"
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    rows = [
        (n, toxic_texts.get(n, "fine") + unique_punctuation(n), None, None, None)
        for n in doc_ids
    ]

    filtered_df = corpus_pipeline.drop_toxic(
        spark, table(spark, rows, DOCUMENTS), str(tmp_path)
    )
    assert (
        set(doc_ids) - {row.doc_id for row in filtered_df.collect()}
        == toxic_texts.keys()
    )


def test_decontamination_fits_latent_space_on_all_documents(
    spark, data_dir, monkeypatch
):
    def fit_and_capture(*args):
        spaces.append(fit_latent_space(*args))
        return spaces[-1]

    spaces = []
    rare_texts = [CLEAN[n] for n in range(10, 20)]
    monkeypatch.setattr(decontamination, "fit_latent_space", fit_and_capture)
    texts = [ITEM, *rare_texts, *["a frequent line"] * 60_000]
    docs_df = table(
        spark, [(n, text, None, None, None) for n, text in enumerate(texts)], DOCUMENTS
    )
    assert (
        corpus_pipeline.drop_contaminated(spark, docs_df, data_dir).count()
        == len(texts) - 1
    )

    (space,) = spaces
    basis = space.term_vectors / np.maximum(space.idf, 1e-9)[:, None]
    assert np.allclose(
        np.linalg.norm(tfidf_vectors(rare_texts, space) @ basis, axis=1), 1, atol=0.01
    )


def test_empty_input_returns_no_rows(spark, data_dir):
    table(spark, [], DOCUMENTS).write.parquet(
        f"{data_dir}/documents.parquet", mode="overwrite"
    )
    assert corpus_pipeline.run(spark, data_dir).collect() == []
