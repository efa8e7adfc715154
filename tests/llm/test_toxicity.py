import random

import pytest

from claimdock.llm.lexicon import Lexicon
from claimdock.llm.toxicity import ENGLISH_INSULTS, learn_lexicon, score_toxicity
from tests.llm.corpora import (
    collect_by_id,
    make_documents_df,
    apply_random_edits,
    unique_punctuation,
    random_text,
    table,
    words,
)

LABELS = "doc_id bigint, toxic int"
# The insults and their obfuscated variants below are synthetic test data.
LEXICON = Lexicon(
    {
        "idiot*": 1.0,
        "idiots": 2.0,
        "loser": 1.0,
        "ass": 1.0,
        "trash": 0.5,
        "shut up": 1.0,
    },
    frozenset({"trash can", "idiot proof"}),
    threshold=0.1,
    padding_words=0,
)


@pytest.mark.parametrize(
    "text",
    [
        "IDIOT!!",
        "1d10t",
        "id!ot",
        "іdіоt",
        "ｉｄｉｏｔ",
        "id\u200biot",
        "1o$er",
        "@l0s3r$$$",
        "idiotic",
    ],
)
def test_matches_obfuscated_terms(text):
    assert LEXICON.density(text) == 1


@pytest.mark.parametrize(
    ("text", "density"),
    [
        ("a closer class", 0),
        ("shut\n up", 1 / 2),
        ("idiots", 2),
        ("idiot idiot, idiot", 1),
        ("an idiot-proof TRASH can", 0),
        ("trash can, you trash", 0.5 / 4),
        ("trash candidate", 0.5 / 2),
    ],
)
def test_density_counts_whole_word_matches_and_skips_exceptions(text, density):
    assert LEXICON.density(text) == density


def test_scores_every_row_on_its_full_text(spark):
    borderline = "loser" + " ok" * 9
    long_text = "ok " * 200_000 + "loser " * 50_000
    rows = [
        (1, None),
        (2, ""),
        (3, borderline),
        (3, borderline),
        (4, borderline + " ok"),
        (None, long_text),
    ]
    scored_df = score_toxicity(
        table(spark, rows, "doc_id bigint, text string"), LEXICON
    )
    actual = [
        (row.doc_id, round(row.score, 2), row.predicted) for row in scored_df.collect()
    ]
    expected = [
        (1, 0, 0),
        (2, 0, 0),
        (3, 0.5, 1),
        (3, 0.5, 1),
        (4, 0.48, 0),
        (None, 0.67, 1),
    ]
    assert sorted(actual, key=repr) == expected


def test_learns_new_toxic_words_and_stems_but_ignores_noise(spark):
    rng = random.Random(1)

    def make_toxic_text() -> str:
        tokens = words(rng, rng.randint(10, 300))
        for _ in range(2 + len(tokens) // 50):
            toxic_term = rng.choice(["snarg", "blort", "qwib" + random_text(rng, 1)])
            tokens.insert(rng.randrange(len(tokens)), toxic_term)
        return " ".join(tokens)

    duplicated_text = make_toxic_text()
    texts = {
        n: make_toxic_text() if n % 8 == 0 else random_text(rng, rng.randint(1, 300))
        for n in range(1200)
    }
    texts |= {-8 * n: apply_random_edits(rng, duplicated_text, 1) for n in range(1, 40)}
    labels = [(n, int(n % 8 == 0)) for n in texts if n < 600] + [
        (1, None),
        (None, 1),
        (0, 0),
    ]
    docs = make_documents_df(spark, texts)
    lexicon = learn_lexicon(docs, table(spark, [*labels, (9999, 1)], LABELS))

    predicted = collect_by_id(score_toxicity(docs, lexicon), "predicted")
    assert sum(predicted[n] != (n % 8 == 0,) for n in range(600, 1200)) <= 3
    assert lexicon.score("a qwibnever seen before") > 0.5


def test_near_duplicates_of_long_document_do_not_displace_toxic_terms(spark):
    # A synthetic insult, and a long text of random words that appear in no clean document.
    rng = random.Random(2)
    long_text = " ".join(
        "".join(rng.choices("bcdfghjkmnpqrstvwxz", k=9)) for _ in range(1_500)
    )
    texts = {n: random_text(rng, 30) + (" snarg" if n < 10 else "") for n in range(200)}
    texts |= {-n: apply_random_edits(rng, long_text, 3) for n in range(1, 31)}
    labels = table(spark, [(n, int(n < 10)) for n in texts], LABELS)
    assert (
        learn_lexicon(make_documents_df(spark, texts), labels).score("what a snarg")
        > 0.5
    )


def test_weights_and_threshold_are_fitted_on_all_labels(spark):
    # The insult is synthetic. Only the single long text containing it lowers the threshold.
    texts = {
        n: ("fine" if n % 10 else "snarg") + unique_punctuation(n)
        for n in range(100_000)
    }
    texts[10] += " fine" * 400
    labels = table(spark, [(n, int(n % 10 == 0)) for n in texts], LABELS)
    lexicon = learn_lexicon(make_documents_df(spark, texts), labels)
    assert lexicon.weights["snarg"] == 10_000 / 10_003
    assert (
        lexicon.threshold < ENGLISH_INSULTS.threshold
        and lexicon.score(texts[10]) >= 0.5
    )


def test_empty_input_returns_base_lexicon_and_no_scores(spark):
    docs = make_documents_df(spark, {})
    assert learn_lexicon(docs, table(spark, [], LABELS)) == ENGLISH_INSULTS
    assert score_toxicity(docs).collect() == []
