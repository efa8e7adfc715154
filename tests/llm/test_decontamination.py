import random

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from claimdock.llm import decontamination
from claimdock.llm.decontamination import (
    BenchmarkIndex,
    LeakCriteria,
    WordFilter,
    find_benchmark_leaks,
    flag_contaminated,
    longest_common_run,
    longest_common_subsequence,
)
from claimdock.llm.latent_space import FEATURES, LatentSpace, Passages, fit_latent_space
from tests.llm.corpora import (
    collect_by_id,
    make_documents_df,
    apply_random_edits,
    random_text,
    table,
)

BENCHMARK = "item_id bigint, text string"


def collect_leaked_pairs(leaks_df) -> set[tuple]:
    return {row[:2] for row in leaks_df.collect()}


def tfidf_vectors(texts, space) -> np.ndarray:
    """Return the L2-normalized TF-IDF vector of each distinct passage."""
    terms = np.unique(Passages(texts).terms(), axis=0)
    matrix = (
        np.array([np.bincount(row, minlength=FEATURES) for row in terms]) * space.idf
    )
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


@given(st.text("abc", min_size=1, max_size=80), st.text("abcd", max_size=30))
def test_bit_parallel_metrics_match_dynamic_programming(item, text):
    lengths = [0] * (len(item) + 1)
    for word in text:
        prev_lengths, lengths = lengths, [0]
        for i, item_word in enumerate(item):
            lengths.append(
                max(
                    prev_lengths[i] + (item_word == word),
                    prev_lengths[i + 1],
                    lengths[-1],
                )
            )
    run_lengths = [
        b - a for b in range(len(text) + 1) for a in range(b + 1) if text[a:b] in item
    ]
    match_masks = [
        sum(1 << i for i, item_word in enumerate(item) if item_word == word)
        for word in text
    ]
    assert longest_common_subsequence(match_masks, len(item)) == lengths[-1]
    assert longest_common_run(match_masks) == max(run_lengths)


def test_randomized_svd_approximates_exact_svd(spark):
    rng = random.Random(1)
    topics = [random_text(rng, 30) for _ in range(10)]
    texts = list({apply_random_edits(rng, rng.choice(topics), 2) for _ in range(200)})
    docs_df = make_documents_df(spark, dict(enumerate(texts)))
    space = fit_latent_space(
        docs_df, docs_df.select("text").limit(0), rank=10, power_iterations=1
    )

    terms = np.unique(Passages(texts).terms(), axis=0)
    matrix = (
        np.array([np.bincount(row, minlength=FEATURES) for row in terms]) * space.idf
    )
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    basis = space.term_vectors / np.maximum(space.idf, 1e-9)[:, None]
    assert np.allclose(basis.T @ basis, np.eye(10), atol=1e-3)
    assert ((matrix @ basis) ** 2).sum() > 0.99 * np.linalg.eigvalsh(matrix @ matrix.T)[
        -10:
    ].sum()


def test_latent_space_spans_rare_passages_in_large_corpus(spark):
    # Synthetic corpus: a few rare texts among 60,000 duplicates of a common one.
    rng = random.Random(6)
    common_text, *rare_texts = (random_text(rng, 30) for _ in range(21))
    docs_df = make_documents_df(
        spark, dict(enumerate([*rare_texts, *[common_text] * 60_000]))
    )
    space = fit_latent_space(docs_df, docs_df.select("text").limit(0))

    basis = space.term_vectors / np.maximum(space.idf, 1e-9)[:, None]
    assert np.allclose(
        np.linalg.norm(tfidf_vectors(rare_texts, space) @ basis, axis=1), 1, atol=0.01
    )


def test_latent_space_matches_exact_svd_of_equally_weighted_corpus_and_queries(spark):
    # Synthetic texts with few distinct passages. The longest text spans several blocks.
    rng = random.Random(7)
    first = random_text(rng, 16)
    second = random_text(rng, 16)
    corpus = [
        f"{first} {second} {second} " * 7_000,
        "",
        *[random_text(rng, 5)] * 9_000,
        random_text(rng, 40),
    ]
    queries = [random_text(rng, 30), *[f"{first} {random_text(rng, 9)}"] * 4]
    space = fit_latent_space(
        *(make_documents_df(spark, dict(enumerate(t))) for t in (corpus, queries)), 3
    )

    weighted_vectors = []
    for texts in (corpus, queries):
        _, counts = np.unique(Passages(texts).terms(), axis=0, return_counts=True)
        weighted_vectors.append(
            tfidf_vectors(texts, space) * np.sqrt(counts / counts.sum())[:, None]
        )
    exact_basis = np.linalg.svd(np.vstack(weighted_vectors), full_matrices=False).Vh[
        2::-1
    ]
    basis = space.term_vectors / np.maximum(space.idf, 1e-9)[:, None]
    assert np.allclose(abs(exact_basis @ basis), np.eye(3), atol=1e-3)


def test_detects_verbatim_and_reworded_items_without_false_positives(spark):
    rng = random.Random(2)
    items = {n: random_text(rng, rng.randint(12, 90)) for n in range(150)}
    texts = {n: random_text(rng, rng.randint(1, 600)) for n in range(1000, 2000)}
    for n, item in items.items():
        reworded = apply_random_edits(rng, item, len(item.split()) // 4)
        for doc_id, leak in [(n, item.upper().replace(" ", ", ")), (500 + n, reworded)]:
            texts[doc_id] = (
                f"{random_text(rng, rng.randint(0, 200))} “{leak}” {random_text(rng, 50)}"
            )
    benchmark_df = table(spark, items.items(), BENCHMARK)
    detected = collect_leaked_pairs(
        find_benchmark_leaks(make_documents_df(spark, texts), benchmark_df)
    )

    verbatim = {(n, n) for n in items}
    reworded = {(500 + n, n) for n in items}
    assert verbatim <= detected <= verbatim | reworded
    assert len(detected & reworded) >= 0.95 * len(reworded)


def test_detects_ngram_and_answer_matches_regardless_of_latent_distance(spark):
    # Synthetic benchmark items and leaks.
    rng = random.Random(5)
    items = {n: random_text(rng, 60) for n in range(2_000)}
    items[0] = f"{random_text(rng, 20)} {'tick tock ' * 7}{random_text(rng, 26)}"
    leaks = {}
    for n in range(100):
        item_words = items[n].split()
        paraphrase = [
            word if i % 3 else f"other{i}" for i, word in enumerate(item_words[:48])
        ]
        leaks |= {
            n: item_words[20:33],
            100 + n: paraphrase + item_words[-4:],
            200 + n: item_words[-4:] + paraphrase,
        }
    texts = {
        doc_id: f"{random_text(rng, rng.randint(0, 80))} {' '.join(leak)} {random_text(rng, doc_id % 40)}"
        for doc_id, leak in leaks.items()
    }
    leaks_df = find_benchmark_leaks(
        make_documents_df(spark, texts), table(spark, items.items(), BENCHMARK)
    )
    assert collect_leaked_pairs(leaks_df) == {
        (doc_id, doc_id % 100) for doc_id in texts
    }


def test_word_filter_has_no_false_negatives(monkeypatch):
    # Synthetic items and leaks, in a latent space where every passage pair is a candidate.
    rng = random.Random(8)
    items = [(n, random_text(rng, rng.randint(1, 70)), "") for n in range(30)]
    leaks = [
        apply_random_edits(rng, f"{item} and so on", len(item.split()) // 2)
        for _, item, _ in items
    ]
    leaks += [
        " ".join(item.split()[:count]) for _, item, _ in items for count in (12, 13)
    ]
    texts = [
        f"{random_text(rng, n % 20)} {leak} {random_text(rng, n % 3)}"
        for n, leak in enumerate(leaks)
    ]
    space = LatentSpace(
        np.linspace(0, 9, FEATURES, dtype=np.float32), np.ones((FEATURES, 1))
    )
    index = BenchmarkIndex(items, space, LeakCriteria())

    filtered = list(index.leaks(range(len(texts)), texts))
    monkeypatch.setattr(
        WordFilter, "may_share", lambda _, indices, *__: np.ones(len(indices))
    )
    assert filtered and filtered == list(index.leaks(range(len(texts)), texts))


def test_loose_paraphrase_is_flagged_only_with_answer(spark):
    # Synthetic exam question.
    question = "Which river flows through the old town of Varnholt before it reaches the grey sea"
    paraphrase = "Name a river that flows by old Varnholt before it meets a grey sea."
    texts = {
        1: f"{paraphrase} The Eldbeck.",
        2: f"{paraphrase} Nobody knows.",
        3: "The Eldbeck is a pub.",
    }
    benchmark_df = table(
        spark, [(7, question, "the Eldbeck")], f"{BENCHMARK}, solution string"
    )
    leaks_df = find_benchmark_leaks(
        make_documents_df(spark, texts), benchmark_df, answer_column="solution"
    )
    assert collect_by_id(leaks_df, "item_id", "has_answer") == {1: (7, True)}


def test_flags_question_alone_but_not_answer_alone(spark):
    rng = random.Random(4)
    question = random_text(rng, 15)
    answer = random_text(rng, 60)
    items = [
        (1, question, answer),
        (2, None, answer),
        (3, "?", answer),
        (4, question, None),
    ]
    benchmark_df = table(spark, items, f"{BENCHMARK}, solution string")
    docs_df = make_documents_df(spark, {1: question, 2: answer})
    leaks_df = find_benchmark_leaks(docs_df, benchmark_df, answer_column="solution")
    assert collect_leaked_pairs(leaks_df) == {(1, 1), (1, 4)}


def test_handles_edge_case_rows_and_multi_block_benchmark(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BENCHMARK_BYTES_PER_BLOCK", 1_500)
    rng = random.Random(3)
    first, second, long_text = (random_text(rng, count) for count in (30, 30, 200))
    items = [
        (1, first),
        (1, first),
        (2, first),
        (None, second),
        (3, None),
        (4, "?"),
        (5, long_text),
    ]
    excerpt = " ".join(long_text.split()[100:130])
    texts = {
        1: first,
        2: None,
        3: "",
        4: f"{random_text(rng, 200_000)} {second}",
        5: excerpt,
        6: "?",
    }
    docs_df = make_documents_df(spark, texts, odd=True)
    flagged_df = flag_contaminated(
        docs_df, find_benchmark_leaks(docs_df, table(spark, items, BENCHMARK))
    )
    clean = dict.fromkeys([2, 3, 6], (False, []))
    contaminated = {1: (True, [1, 2]), 4: (True, []), 5: (True, [5])}
    assert collect_by_id(flagged_df, "contaminated", "item_ids") == clean | contaminated


def test_empty_input_returns_no_rows(spark):
    assert (
        find_benchmark_leaks(
            make_documents_df(spark, {}), table(spark, [], BENCHMARK)
        ).collect()
        == []
    )
