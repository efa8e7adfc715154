"""Test the greedy term cover against a sequential reference implementation on synthetic terms."""

import random
from collections import Counter
from fractions import Fraction

import pytest

from claimdock.llm import term_cover
from tests.llm.corpora import table

_rng = random.Random(1)
WORDS = ["".join(_rng.choices("abcdé", k=_rng.randint(2, 4))) for _ in range(40)]
EXAMPLES = [
    {
        term
        for word in doc_words
        for term in [word, *(f"{word[:n]}+" for n in range(2, len(word)))]
    }
    for doc_words in (_rng.sample(WORDS, _rng.randint(1, 3)) for _ in range(70))
]
EXAMPLES += [EXAMPLES[0]] * 20
DOC_FREQUENCIES = Counter(term for doc_terms in EXAMPLES for term in doc_terms)
CLEAN = {
    term: _rng.choice([0.0, 0.0, 0.0, 0.5, 1.25]) for term in sorted(DOC_FREQUENCIES)
}


def sequential_greedy_cover() -> list[str]:
    def priority(term: str) -> tuple:
        gain = sum(
            weight for weight, doc_terms in residuals if term in doc_terms
        ) - Fraction(CLEAN[term])
        return -gain, -len(term.rstrip("+")), term

    def is_prefix_match(*terms: str) -> bool:
        shorter, longer = sorted(term.rstrip("+") for term in terms)
        return longer.startswith(shorter)

    residuals = [(Fraction(1), doc_terms) for doc_terms in EXAMPLES]
    selected_terms = []
    while (
        priority(best := min(DOC_FREQUENCIES, key=priority))[0] <= -term_cover.MIN_GAIN
    ):
        selected_terms.append(best)
        for n, (weight, doc_terms) in enumerate(residuals):
            if best in doc_terms:
                residuals[n] = weight * 3 / 10, {
                    term for term in doc_terms if not is_prefix_match(term, best)
                }
    return selected_terms


@pytest.mark.parametrize(
    "limits", [{}, {"MAX_LEADERS": 20}, {"MIN_LEADERS": 5, "HOLDERS_PER_PASS": 40}]
)
def test_term_selection_is_independent_of_per_pass_limits(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(term_cover, name, value)
    examples_df = table(
        spark, [(" ".join(doc_terms),) for doc_terms in EXAMPLES], "terms string"
    )
    rows = [(term, DOC_FREQUENCIES[term], CLEAN[term]) for term in DOC_FREQUENCIES]
    candidates_df = table(spark, rows, "term string, holders bigint, clean double")

    expected = [
        (t, DOC_FREQUENCIES[t] / (DOC_FREQUENCIES[t] + CLEAN[t] + 3))
        for t in sequential_greedy_cover()
    ]
    assert len(expected) > 10
    assert (
        list(term_cover.select_covering_terms(examples_df, candidates_df).items())
        == expected
    )
