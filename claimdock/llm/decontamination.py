"""Detect benchmark contamination in a corpus, including paraphrased items.

Every passage of every document is embedded in a latent semantic space and compared by cosine
similarity with the benchmark passages, which are broadcast in blocks of bounded size. A short
excerpt or a loose paraphrase may be far from its item in that space, so verbatim n-grams and answers
are also looked up by hash. Candidates of both kinds are verified against the surrounding words in
the same task, so no text is ever shuffled.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache, reduce
from itertools import batched, chain, compress
from typing import NamedTuple

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    isnotnull,
    lit,
    octet_length,
    sort_array,
    struct,
    zeroifnull,
)

from claimdock.llm.batches import map_rows, run_starts, iter_text_chunks
from claimdock.llm.corpus import prepare_texts, hash_bucket, stored_step, text_or_empty
from claimdock.llm.latent_space import (
    STRIDE,
    LatentSpace,
    Passages,
    fit_latent_space,
    hash_normalized_words,
    hashes_to_terms,
)
from claimdock.llm.words import hash_ngrams, splitmix64_mix

BENCHMARK_BYTES_PER_BLOCK = 2_000_000
# Number of trailing words treated as the answer when an item has no explicit answer.
CLOSING_WORDS = 4
PHRASE_FILTER_SLOTS = 2**22
WORD_FILTER_SLOTS = 2**22
ITEM_WORDS_PER_BATCH = 2**15


@dataclass(frozen=True)
class LeakCriteria:
    """Thresholds for selecting candidate passages and confirming them as leaks.

    Attributes:
        min_cosine: Minimum cosine similarity to a full passage of the item, scaled down for shorter
            items. Not required where the answer or ``min_run`` consecutive item words occur.
        min_overlap: Fraction of the item's words that must occur in order (the longest common
            subsequence).
        min_overlap_with_answer: Lower overlap threshold that applies if the answer also occurs.
        min_weight: Fraction of the item's TF-IDF weight that must occur in either case, so that
            common words alone do not count as a leak.
        min_run: Number of consecutive item words that counts as a leak regardless of overlap.
    """

    min_cosine: float = 0.6
    min_overlap: float = 0.65
    min_overlap_with_answer: float = 0.4
    min_weight: float = 0.4
    min_run: int = 13


class OverlapEvidence(NamedTuple):
    """Overlap metrics between a window of words and a benchmark item."""

    overlap: float
    longest_run: int
    has_answer: bool


class BenchmarkItem:
    """A benchmark item prepared for matching, with a bitmask of each word's positions."""

    def __init__(self, words: np.ndarray, answer: np.ndarray, idf: np.ndarray) -> None:
        self.length = len(words)
        self.answer = (answer if len(answer) else words[-CLOSING_WORDS:]).tobytes()
        self._places: dict[int, int] = defaultdict(int)
        for position, word in enumerate(words.tolist()):
            self._places[word] |= 1 << position
        self._weights = dict(zip(words.tolist(), idf[hashes_to_terms(words)].tolist()))
        self.total_weight = sum(self._weights.values())

    def window(self, words: np.ndarray, start: int) -> np.ndarray:
        """Return the padded window to verify for a match beginning at word offset ``start``."""
        margin = 2 * STRIDE + self.length // 4
        return words[
            max(start - margin, 0) : start
            + self.length
            + margin
            + len(self.answer) // 8
        ]

    def evidence(
        self, words: np.ndarray, criteria: LeakCriteria
    ) -> OverlapEvidence | None:
        """Return the overlap metrics if the words leak this item, otherwise None."""
        word_list = words.tolist()
        shared_words = self._weights.keys() & word_list
        weight = sum(map(self._weights.get, shared_words)) / self.total_weight
        position_masks = [self._places.get(word, 0) for word in word_list]
        run_length = longest_common_run(position_masks)
        if weight < criteria.min_weight and run_length < criteria.min_run:
            return None
        overlap = longest_common_subsequence(position_masks, self.length) / self.length
        result = OverlapEvidence(overlap, run_length, self.answer in words.tobytes())
        threshold = (
            criteria.min_overlap_with_answer
            if result.has_answer
            else criteria.min_overlap
        )
        is_paraphrase = overlap >= threshold and weight >= criteria.min_weight
        return (
            result if is_paraphrase or result.longest_run >= criteria.min_run else None
        )


def longest_common_subsequence(position_masks: Sequence[int], length: int) -> int:
    """Compute the LCS length with the bit-parallel algorithm of Hyyrö (2004).

    Each mask holds one text word's positions in an item of ``length`` words.
    """
    full_mask = unmatched = (1 << length) - 1
    for mask in filter(None, position_masks):
        matched = unmatched & mask
        unmatched = (unmatched + matched | unmatched - matched) & full_mask
    return length - unmatched.bit_count()


def longest_common_run(position_masks: Sequence[int]) -> int:
    """Return the length of the longest run of words that is contiguous in both text and item."""
    ends = {i: mask for i, mask in enumerate(position_masks) if mask}
    run_length = step = min(len(ends), 1)
    while step:
        joined = ((i, mask & ends.get(i - step, 0) << step) for i, mask in ends.items())
        if extended := {i: mask for i, mask in joined if mask}:
            ends, run_length, step = extended, run_length + step, step * 2
        else:
            step //= 2
    return run_length


class PhraseIndex:
    """Hash index for finding every occurrence of a set of ``width``-word phrases.

    Each entry holds an item index, phrase hashes, and the phrases' offsets in the item.
    """

    def __init__(
        self, width: int, entries: Sequence[tuple[int, np.ndarray, np.ndarray]]
    ) -> None:
        item_indices, hashes, offsets = zip(*entries)
        item_indices = np.repeat(item_indices, list(map(len, hashes)))
        hashes = np.concatenate(hashes)
        order = hashes.argsort()
        self._width, self._hashes = width, hashes[order]
        self._numbers = item_indices[order]
        self._places = np.concatenate(offsets)[order]
        self._is_taken = np.zeros(PHRASE_FILTER_SLOTS, dtype=bool)
        self._is_taken[hashes & (PHRASE_FILTER_SLOTS - 1)] = True

    def find(
        self, words: np.ndarray, batch_size: int = 64
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of matches as (offsets in ``words``, item indices, offsets in the item)."""
        hashes = hash_ngrams(words, self._width)
        slots = hashes.view(np.int64) & (PHRASE_FILTER_SLOTS - 1)
        offsets = np.flatnonzero(self._is_taken.take(slots))
        lo, hi = (
            self._hashes.searchsorted(hashes[offsets], side)
            for side in ("left", "right")
        )
        hits = np.flatnonzero(lo < hi)
        for start in range(0, len(hits), batch_size):
            batch = hits[start : start + batch_size]
            entries = np.concatenate(list(map(np.arange, lo[batch], hi[batch])))
            match_offsets = offsets[batch].repeat(hi[batch] - lo[batch])
            yield match_offsets, self._numbers[entries], self._places[entries]


class WordFilter:
    """Vectorised prefilter that prunes candidates certain to lack the required words and runs.

    Built from the concatenated word hashes of all items and the word count of each item.
    """

    def __init__(
        self, words: np.ndarray, lengths: np.ndarray, idf: np.ndarray, min_run: int
    ) -> None:
        self._idf, self._run = idf, min_run
        self._salts = splitmix64_mix(np.arange(len(lengths), dtype=np.uint64))
        self._is_taken = np.zeros(WORD_FILTER_SLOTS, dtype=bool)
        for hashes in (words, hash_ngrams(words, 2)):
            self._is_taken[self._slots(hashes, self._salts.repeat(lengths))] = True

    def may_share(
        self, numbers: list[int], windows: list[np.ndarray], weights: list[float]
    ) -> np.ndarray:
        """Return a mask of the windows that may reach their item's minimum weight or run length."""
        words = np.concatenate(windows)
        sizes = list(map(len, windows))
        salts = self._salts[numbers].repeat(sizes)
        window_ids = np.arange(len(sizes)).repeat(sizes)
        shared = np.flatnonzero(self._is_taken.take(self._slots(words, salts)))
        words = words[shared]
        salts = salts[shared]
        window_ids = window_ids[shared]

        id_bits = len(windows).bit_length()
        packed = np.sort(words.view(np.int64) << id_bits | window_ids)
        unique_words, word_window_ids = np.divmod(
            packed[run_starts(packed)], 1 << id_bits
        )
        max_weights = np.bincount(
            word_window_ids, self._idf[hashes_to_terms(unique_words)], len(windows)
        )
        may_match = max_weights * (1 + 1e-6) >= weights

        # In a matching run, every word except the last starts one of the item's bigrams.
        bigram_cumsum = np.r_[
            0, self._is_taken.take(self._slots(hash_ngrams(words, 2), salts))
        ].cumsum()
        end_counts = bigram_cumsum[self._run - 1 : len(words)]
        may_match[
            window_ids[
                np.flatnonzero(
                    end_counts - bigram_cumsum[: len(end_counts)] == self._run - 1
                )
            ]
        ] = True
        return may_match

    @staticmethod
    def _slots(hashes: np.ndarray, salts: np.ndarray) -> np.ndarray:
        return (hashes ^ salts[: len(hashes)]).view(np.int64) & (WORD_FILTER_SLOTS - 1)


class BenchmarkIndex:
    """Index of passage embeddings for a block of (id, text, answer) benchmark items.

    An item with an answer is indexed again with the answer appended, since a loose paraphrase may
    share too little with the text alone to become a candidate.
    """

    def __init__(
        self, items: Sequence[tuple], space: LatentSpace, criteria: LeakCriteria
    ) -> None:
        self._ids, texts, answers = zip(*items)
        self._space, self._criteria = space, criteria
        words, lengths = hash_normalized_words(texts)
        self._word_filter = WordFilter(
            words, lengths, space.idf, max(criteria.min_run, 1)
        )
        with_answer = [i for i, answer in enumerate(answers) if answer and lengths[i]]
        self._passages = Passages(
            [*texts, *(f"{texts[i]} {answers[i]}" for i in with_answer)]
        )
        self._numbers = np.array([*range(len(texts)), *with_answer])[
            self._passages.owners
        ]
        self._vectors = np.vstack(
            [
                space.term_vectors[:0],
                *(block for _, block in space.embed(self._passages)),
            ]
        )
        # Lower the threshold for short items: covering only part of a passage caps the similarity.
        coverage = np.minimum(lengths[self._numbers] / (2 * STRIDE), 1)
        self._min_cosines = (criteria.min_cosine * np.sqrt(coverage)).astype(np.float32)
        self._item = lru_cache(maxsize=4096)(
            lambda i: BenchmarkItem(
                self._passages.words[i],
                hash_normalized_words([answers[i]])[0],
                space.idf,
            )
        )
        self._phrases = self._index_phrases(answers)
        self._batch_size = (
            ITEM_WORDS_PER_BATCH // max(STRIDE, *map(len, self._passages.words)) + 1
        )

    def _index_phrases(self, answers: Sequence[str]) -> list[PhraseIndex]:
        """Index each item's distinct n-grams, and its answer prefix before and after the item."""
        width = self._criteria.min_run
        entries = defaultdict(list)
        for item_idx, answer in enumerate(Passages(answers).words):
            words = self._passages.words[item_idx]
            if not len(words):
                continue
            entries[width].append(
                (item_idx, *np.unique(hash_ngrams(words, width), return_index=True))
            )
            phrase = answer[:CLOSING_WORDS] if len(answer) else words[-CLOSING_WORDS:]
            trailing_offset = len(words) if len(answer) else len(words) - len(phrase)
            offsets = np.array([-max(len(answer), len(phrase)), trailing_offset])
            entries[len(phrase)].append(
                (item_idx, hash_ngrams(phrase, len(phrase)).repeat(2), offsets)
            )
        return [PhraseIndex(*width_group) for width_group in entries.items()]

    def candidates(self, passages: Passages) -> Iterator[tuple[int, int, int, float]]:
        """Yield (text index, item index, item's word offset in the text, cosine) per candidate."""
        scaled = (self._vectors / self._min_cosines[:, None]).T
        for batch_start, vectors in self._space.embed(passages):
            scores = vectors @ scaled
            rows, cols = np.divmod(np.flatnonzero(scores >= 1), scores.shape[1])
            yield from zip(
                passages.owners[batch_start + rows].tolist(),
                self._numbers[cols].tolist(),
                (
                    passages.offsets[batch_start + rows] - self._passages.offsets[cols]
                ).tolist(),
                (scores[rows, cols] * self._min_cosines[cols]).tolist(),
            )

    def verbatim_candidates(
        self, passages: Passages
    ) -> Iterator[tuple[int, int, int, float]]:
        """Like ``candidates``, but for exact n-gram or answer matches, regardless of cosine."""
        words = np.concatenate(passages.words)
        text_starts = np.cumsum([0, *map(len, passages.words)])
        for phrase_index in self._phrases:
            for match_offsets, item_indices, item_offsets in phrase_index.find(words):
                text_indices = text_starts.searchsorted(match_offsets, "right") - 1
                text_offsets = match_offsets - text_starts[text_indices]
                aligned = np.stack(
                    [text_indices, item_indices, text_offsets - item_offsets]
                )
                aligned, unique_idx = np.unique(aligned, axis=1, return_index=True)
                item_vecs = self._vectors[
                    self._passages.around(
                        item_indices[unique_idx], item_offsets[unique_idx]
                    )
                ]
                text_vecs = self._space.embed_some(
                    passages, passages.around(text_indices, text_offsets)[unique_idx]
                )
                yield from zip(
                    *aligned.tolist(),
                    np.einsum("ij,ij->i", item_vecs, text_vecs).tolist(),
                )

    def leaks(self, doc_ids: Sequence[int], texts: Sequence[str]) -> Iterator[tuple]:
        """Yield the document id, item id, overlap metrics and cosine of each verified candidate."""
        passages = Passages(texts)
        candidates = chain(
            self.candidates(passages), self.verbatim_candidates(passages)
        )
        for batch in batched(candidates, self._batch_size):
            for (text_idx, item_idx, _, cosine), item, window in self._worth_checking(
                batch, passages
            ):
                if evidence := item.evidence(window, self._criteria):
                    yield doc_ids[text_idx], self._ids[item_idx], *evidence, round(
                        cosine, 3
                    )

    def _worth_checking(
        self, candidates: Sequence[tuple], passages: Passages
    ) -> Iterator[tuple]:
        """Return (candidate, item, window) for each candidate that passes the word prefilter."""
        text_indices, item_indices, starts, _ = map(list, zip(*candidates))
        items = list(map(self._item, item_indices))
        windows = list(
            map(
                BenchmarkItem.window,
                items,
                (passages.words[i] for i in text_indices),
                starts,
            )
        )
        min_weights = [self._criteria.min_weight * item.total_weight for item in items]
        may_match = self._word_filter.may_share(item_indices, windows, min_weights)
        return compress(zip(candidates, items, windows), may_match.tolist())


@stored_step
def find_benchmark_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    criteria: LeakCriteria = LeakCriteria(),
    answer_column: str | None = None,
    rank: int = 128,
) -> DataFrame:
    """Return one row per document and benchmark item that it leaks.

    Word matching ignores case and punctuation. Null and empty texts on either side match nothing,
    and texts are never truncated. Rows with a null ``doc_id`` are dropped, and rows with the same
    ``doc_id`` are deduplicated by keeping the maximum text. Items with the same id, including null,
    are reported as one. Other columns are ignored, and empty input returns no rows.

    Every verbatim run and every occurrence of an answer is verified. A paraphrase with neither is
    detected only by cosine similarity, which may miss it, especially in a large benchmark.

    Args:
        benchmark: Table with ``item_id``, ``text`` and, if specified, ``answer_column``.
        rank: Dimensionality of the latent space, which is fitted on all passages of both tables.

    Returns:
        ``doc_id``, ``item_id``, and the best match's ``overlap``, ``longest_run``,
        ``has_answer`` and ``cosine``.
    """
    texts = prepare_texts(docs)
    answer = text_or_empty(answer_column) if answer_column else lit("")
    items = benchmark.select(
        col("item_id").cast("bigint"), text_or_empty(), answer.alias("answer")
    ).distinct()
    queries = items.select(concat_ws(" ", "text", "answer").alias("text"))
    fitted_space = fit_latent_space(texts, queries, rank)
    space = docs.sparkSession.sparkContext.broadcast(
        (fitted_space.idf, fitted_space.term_vectors)
    )

    size_bytes = (
        items.agg(F.sum(octet_length(concat("text", "answer")) + 100)).first()[0] or 0
    )
    num_blocks = size_bytes // BENCHMARK_BYTES_PER_BLOCK + 1
    block_matches = [
        _search_block(
            texts,
            items.filter(hash_bucket(struct("*"), num_blocks) == block),
            space,
            criteria,
        )
        for block in range(num_blocks)
    ]
    best_match = F.max(struct(*OverlapEvidence._fields, "cosine")).alias("closest")
    leaks = (
        reduce(DataFrame.union, block_matches)
        .groupBy("doc_id", "item_id")
        .agg(best_match)
    )
    return leaks.select("doc_id", "item_id", "closest.*")


@stored_step
def _search_block(
    texts: DataFrame, items: DataFrame, space: Broadcast, criteria: LeakCriteria
) -> DataFrame:
    block = [tuple(item) for item in items.collect()]

    def search_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        index = None
        for doc_ids, chunk in iter_text_chunks(rows):
            index = index or BenchmarkIndex(block, LatentSpace(*space.value), criteria)
            yield from index.leaks(doc_ids, chunk)

    return map_rows(
        texts.filter(lit(bool(block))),
        search_partition,
        """doc_id bigint, item_id bigint, overlap double, longest_run int, has_answer boolean,
        cosine double""",
    )


def flag_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return the ``contaminated`` flag, ``item_ids`` and maximum ``overlap`` per ``doc_id``."""
    leaks_by_doc = leaks.groupBy("doc_id").agg(
        sort_array(collect_list("item_id")).alias("item_ids"),
        F.max("overlap").alias("overlap"),
    )
    doc_ids = docs.select(col("doc_id").cast("bigint")).dropna().distinct()
    return doc_ids.join(leaks_by_doc, "doc_id", "left").select(
        "doc_id",
        isnotnull("overlap").alias("contaminated"),
        coalesce("item_ids", array().cast("array<bigint>")).alias("item_ids"),
        zeroifnull("overlap").alias("overlap"),
    )
