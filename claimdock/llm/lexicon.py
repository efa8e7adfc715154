"""Weighted lexicon scoring, using Aho-Corasick matching after normalising common obfuscations."""

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import cached_property
from itertools import accumulate

import ahocorasick

# Cyrillic and Greek letters, digits and symbols, keyed by the Latin letter they resemble.
# "l" is normalised to "i" because "1" and "!" can represent either.
HOMOGLYPHS = {
    "a": "аα4",
    "b": "вβ8",
    "c": "сϲ",
    "d": "ԁ",
    "e": "еε3",
    "g": "ɡ9",
    "h": "нһ",
    "i": "іιıl1",
    "j": "ј",
    "k": "кκ",
    "m": "м",
    "n": "η",
    "o": "оο0",
    "p": "рρ",
    "s": "ѕ5",
    "t": "тτ7",
    "u": "υ",
    "v": "ν",
    "w": "ԝω",
    "x": "хχ",
    "y": "уγ",
}
SYMBOLS = {"@": "a", "$": "s", "!": "i"}

_HOMOGLYPH_TO_LETTER = {
    glyph: letter for letter, glyphs in HOMOGLYPHS.items() for glyph in glyphs
}
# Treat a symbol as a letter only inside a word. A dollar sign may also start a word.
_SYMBOL_IN_WORD = re.compile(r"[@$!](?:(?<=\$)|(?<=\w.))(?=\$?\w)")


class _FoldingTable(dict):
    """A translation table that computes and caches each character's mapping on first lookup."""

    def __missing__(self, code_point: int) -> str:
        character = chr(code_point)
        category = unicodedata.category(character)
        if category[0] in "LMN":
            self[code_point] = "".join(
                _HOMOGLYPH_TO_LETTER.get(folded, folded)
                for folded in character.casefold()
            )
        else:
            self[code_point] = "" if category == "Cf" else " "
        return self[code_point]


_FOLDING = _FoldingTable()


def normalize_words(text: str) -> list[str]:
    """Split text into words, normalising case, character width, homoglyphs and leetspeak.

    Invisible characters are removed. Accents are kept, as they distinguish words in many languages.
    """
    text = unicodedata.normalize("NFKC", text)
    return (
        _SYMBOL_IN_WORD.sub(lambda match: SYMBOLS[match[0]], text)
        .translate(_FOLDING)
        .split()
    )


class TermMatcher:
    """Matches words, phrases and stems in a single pass.

    A stem ends in ``*`` to match any suffix, or in ``+`` to require a non-empty suffix.
    """

    def __init__(self, terms: Iterable[str]) -> None:
        self._automaton = ahocorasick.Automaton()
        for term in terms:
            if words := normalize_words(term):
                pattern = (
                    " " + " ".join(words) + ("" if term.endswith(("*", "+")) else " ")
                )
                existing_terms = self._automaton.get(pattern, [])
                self._automaton.add_word(
                    pattern, [*existing_terms, (term, len(pattern))]
                )
        self._automaton.make_automaton()

    def find(self, words: list[str]) -> Iterator[tuple[int, int, str]]:
        """Yield ``(start, end, term)`` for every match in the normalised words."""
        text = f" {' '.join(words)} "
        for last_index, terms in (
            self._automaton.iter(text) if len(self._automaton) else ()
        ):
            for term, length in terms:
                if not (term.endswith("+") and text[last_index + 1] == " "):
                    yield last_index + 1 - length, last_index + 1, term


@dataclass(frozen=True)
class Lexicon:
    """Weighted terms, with an allowlist of phrases in which matches are ignored.

    Attributes:
        weights: Weight of each word, phrase or stem, such as ``idiot*``. If several terms start at
            the same word, only the highest weight counts.
        exceptions: Allowlisted phrases, such as ``trash can``.
        threshold: The weight per word that gives a score of 0.5.
        padding_words: Smoothing added to the word count, so that a single low-weight term does not
            flag a short text.
    """

    weights: Mapping[str, float] = field(default_factory=dict)
    exceptions: frozenset[str] = frozenset()
    threshold: float = 0.003
    padding_words: int = 50

    @cached_property
    def _matcher(self) -> TermMatcher:
        return TermMatcher([*self.weights, *self.exceptions])

    def density(self, text: str | None) -> float:
        """Return the matched term weight per word, ignoring matches inside exception phrases."""
        words = normalize_words(text or "")
        matches = sorted(self._matcher.find(words))
        exception_spans = [
            (start, end) for start, end, term in matches if term in self.exceptions
        ]
        max_exception_ends = [0, *accumulate((end for _, end in exception_spans), max)]
        max_weight_by_start: dict[int, float] = {}
        for start, end, term in matches:
            if (
                end
                > max_exception_ends[
                    bisect_right(exception_spans, start, key=lambda span: span[0])
                ]
            ):
                max_weight_by_start[start] = max(
                    max_weight_by_start.get(start, 0.0), self.weights[term]
                )
        return sum(max_weight_by_start.values()) / max(
            len(words) + self.padding_words, 1
        )

    def score(self, text: str | None) -> float:
        """Return a score that is 0 when no term matches and approaches 1 as density grows."""
        density = self.density(text)
        return density / (density + self.threshold)
