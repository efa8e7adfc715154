"""TF-IDF passage vectors and latent semantic analysis (LSA) using randomised SVD.

Each text is split into strides of ``STRIDE`` words, and a passage is two consecutive strides. Words
are hashed into ``FEATURES`` terms, which fixes the size of all broadcast and collected data.
The SVD follows Halko, Martinsson and Tropp, "Finding structure with randomness", 2011: the matrix
stays distributed, and only its products with a tall-skinny matrix are collected.
"""

import re
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from claimdock.llm.batches import CHUNK_BYTES, map_groups, map_rows, iter_text_chunks
from claimdock.llm.words import hash_words, build_folding_table

STRIDE = 16
FEATURES = 2**15
OVERSAMPLING = 8
PASSAGES_PER_BLOCK = 24_576
PASSAGES_PER_TASK = 500_000
TERMS_PER_CHUNK = 256

_PADDING_TERM = 0
_CHUNK_SCHEMA = "first_term int, numbers binary"
_FOLDING = build_folding_table(string.whitespace + string.punctuation)
# UTF-8 encoded Latin-1 symbols and general punctuation (curly quotes, dashes, special spaces).
_MULTIBYTE_PUNCTUATION = [
    re.compile(rb"\xc2[\x80-\xbf]"),
    re.compile(rb"\xe2[\x80\x81][\x80-\xbf]"),
]


def hash_normalized_words(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return all word hashes and the word count per text, ignoring case and punctuation."""
    encoded = [text.lower().encode() for text in texts]
    for pattern in _MULTIBYTE_PUNCTUATION:
        encoded = [pattern.sub(b" ", text) for text in encoded]
    return hash_words(encoded, _FOLDING)


def hashes_to_terms(hashes: np.ndarray) -> np.ndarray:
    """Map word hashes to term indices, avoiding the reserved padding term."""
    return np.maximum(hashes & (FEATURES - 1), _PADDING_TERM + 1)


class Passages:
    """The overlapping passages of a batch of texts.

    Attributes:
        words: Word hashes of each text.
        strides: One row of distinct terms per stride, padded with a zero-weight term.
        first_strides: Row index of each passage's first stride.
        owners: Index of each passage's source text.
        offsets: Word offset of each passage within its text.
    """

    def __init__(self, texts: Sequence[str]) -> None:
        hashes, word_counts = hash_normalized_words(texts)
        self.words = np.split(hashes, word_counts.cumsum()[:-1])
        stride_counts = np.where(
            word_counts > 0, np.maximum(-(-word_counts // STRIDE), 2), 0
        )
        first_rows = stride_counts.cumsum() - stride_counts
        shifts = np.repeat(
            first_rows * STRIDE - (word_counts.cumsum() - word_counts), word_counts
        )
        terms = np.full(stride_counts.sum() * STRIDE, _PADDING_TERM, dtype=np.int32)
        terms[np.arange(len(hashes)) + shifts] = hashes_to_terms(hashes)
        self.strides = np.sort(terms.reshape(-1, STRIDE))
        self.strides[:, 1:][self.strides[:, 1:] == self.strides[:, :-1]] = _PADDING_TERM

        text_indices = np.repeat(np.arange(len(texts)), stride_counts)
        self.first_strides = np.flatnonzero(text_indices[:-1] == text_indices[1:])
        self.owners = text_indices[self.first_strides]
        self.offsets = (self.first_strides - first_rows[self.owners]) * STRIDE

    def around(self, texts: np.ndarray, word_offsets: np.ndarray) -> np.ndarray:
        """Return the index of the nearest passage for each text index and word offset."""
        first, end = (
            self.owners.searchsorted(texts, side) for side in ("left", "right")
        )
        return np.clip(first + word_offsets // STRIDE, first, end - 1)

    def terms(self) -> np.ndarray:
        """Return one row of term indices per passage."""
        return np.hstack(
            [self.strides[self.first_strides], self.strides[self.first_strides + 1]]
        )


@dataclass(frozen=True)
class LatentSpace:
    """A fitted LSA model: each term's inverse document frequency and IDF-weighted embedding."""

    idf: np.ndarray
    term_vectors: np.ndarray

    def embed(
        self, passages: Passages, batch_size: int = 512
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the start index and L2-normalised embeddings of each batch of passages."""
        for start in range(0, len(passages.first_strides), batch_size):
            rows = passages.first_strides[start : start + batch_size]
            stride_vectors = _gather_sum_rows(
                self.term_vectors, passages.strides[rows[0] : rows[-1] + 2]
            )
            yield start, _l2_normalize(
                (stride_vectors[:-1] + stride_vectors[1:])[rows - rows[0]]
            )

    def embed_some(self, passages: Passages, indices: np.ndarray) -> np.ndarray:
        """Return L2-normalised embeddings for the passages at the given indices."""
        rows = passages.first_strides[indices]
        terms = np.hstack([passages.strides[rows], passages.strides[rows + 1]])
        return _l2_normalize(_gather_sum_rows(self.term_vectors, terms))


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
    return vectors / np.maximum(norms, 1e-12)[:, None]


def _gather_sum_rows(table: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Sum the rows of ``table`` selected by each row of ``indices``."""
    total = np.zeros((len(indices), table.shape[1]), dtype=table.dtype)
    for column in indices.T:
        total += table.take(column, axis=0)
    return total


def _scatter_add_rows(
    table: np.ndarray, indices: np.ndarray, rows: np.ndarray, batch_size: int = 512
) -> None:
    """Add ``rows[i]`` in place to the non-padding rows of ``table`` selected by ``indices[i]``.

    This is the transpose of :func:`_gather_sum_rows`. Target rows with the same number of updates
    are summed in one vectorised step.
    """
    flat_indices = indices.ravel().astype(np.min_scalar_type(len(table)))
    sources = flat_indices.argsort(kind="stable") // indices.shape[1]
    counts = np.bincount(flat_indices)
    starts = counts.cumsum() - counts
    counts[_PADDING_TERM] = 0
    for count in np.unique(counts[counts > 0]).tolist():
        targets = np.flatnonzero(counts == count)
        step = batch_size // count + 1
        source_indices = sources[starts[targets] + np.arange(count)[:, None]]
        for start in range(0, len(targets), step):
            batch = slice(start, start + step)
            table[targets[batch]] += rows.take(source_indices[:, batch], axis=0).sum(
                axis=0
            )


class _CorpusStats(NamedTuple):
    """A text dataset with its stride count per term and its total stride and passage counts."""

    texts: DataFrame
    frequencies: np.ndarray
    strides: int
    passages: int


def fit_latent_space(
    corpus: DataFrame,
    queries: DataFrame,
    rank: int = 128,
    *,
    power_iterations: int = 0,
    seed: int = 0,
) -> LatentSpace:
    """Fit a latent space for comparing corpus passages with query passages.

    Document frequencies and the SVD use every passage of both datasets, including duplicates.
    The datasets get equal total weight, which preserves the rare words that distinguish queries.
    The texts are scanned twice, plus once per power iteration.

    Args:
        corpus: DataFrame with a ``text`` column.
        queries: DataFrame with a ``text`` column.
    """
    dataset_stats = [
        _compute_corpus_stats(texts.select("text")) for texts in (corpus, queries)
    ]
    frequencies = sum(stats.frequencies for stats in dataset_stats)
    idf = np.log(
        (sum(stats.strides for stats in dataset_stats) + 1) / (frequencies + 0.5)
    ).astype(np.float32)
    idf[_PADDING_TERM] = 0

    rng = np.random.default_rng(seed)
    product = rng.standard_normal((FEATURES, rank + OVERSAMPLING), dtype=np.float32)
    for _ in range(power_iterations + 1):
        basis = _orthonormalize(product)
        product = np.zeros_like(product)
        for stats in dataset_stats:
            product += _gram_product(stats, idf, basis)
    # The Nyström factor of the Gram matrix ranks the components without another scan.
    factor = product @ _inverse_sqrt_factor(basis, product)
    return LatentSpace(idf, _orthonormalize(factor)[:, -rank:] * idf[:, None])


def _compute_corpus_stats(texts: DataFrame) -> _CorpusStats:
    def count_terms(rows: Iterator[tuple]) -> Iterator[tuple]:
        counts = np.zeros((FEATURES, 2), dtype=np.int64)
        for (chunk,) in iter_text_chunks(rows):
            passages = Passages(chunk)
            counts[1:, 0] += np.bincount(passages.strides.ravel(), minlength=FEATURES)[
                1:
            ]
            counts[_PADDING_TERM] += len(passages.strides), len(passages.first_strides)
        return _split_matrix(counts)

    counts = _sum_matrix_chunks(
        map_rows(texts, count_terms, _CHUNK_SCHEMA), 2, np.int64
    )
    return _CorpusStats(texts, counts[:, 0], *counts[_PADDING_TERM].tolist())


def _gram_product(
    stats: _CorpusStats, idf: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    """Compute ``A.T @ A @ basis / len(A)``, where ``A`` has one unit TF-IDF row per passage.

    Each task's partial result is as large as ``basis`` regardless of input size, so small
    partitions are coalesced.
    """
    sc = stats.texts.sparkSession.sparkContext
    parallelism = min(sc.defaultParallelism, stats.passages // PASSAGES_PER_BLOCK + 1)
    texts = stats.texts.coalesce(
        max(parallelism, stats.passages // PASSAGES_PER_TASK + 1)
    )
    broadcast_basis = sc.broadcast(basis * idf[:, None])

    def multiply_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        product = np.zeros_like(broadcast_basis.value)
        for (chunk,) in iter_text_chunks(rows, 2 * CHUNK_BYTES):
            passages = Passages(chunk)
            for start in range(0, len(passages.first_strides), PASSAGES_PER_BLOCK):
                first_strides = passages.first_strides[
                    start : start + PASSAGES_PER_BLOCK
                ]
                strides = passages.strides[first_strides[0] : first_strides[-1] + 2]
                contributions = _stride_contributions(
                    strides,
                    first_strides - first_strides[0],
                    idf,
                    broadcast_basis.value,
                )
                _scatter_add_rows(product, strides, contributions)
        return _split_matrix(product)

    try:
        total = _sum_matrix_chunks(
            map_rows(texts, multiply_partition, _CHUNK_SCHEMA, 1),
            basis.shape[1],
            np.float32,
        )
    finally:
        broadcast_basis.destroy()
    total *= idf[:, None] / max(stats.passages, 1)
    return total


def _stride_contributions(
    strides: np.ndarray,
    first_strides: np.ndarray,
    idf: np.ndarray,
    table: np.ndarray,
    batch_size: int = 512,
) -> np.ndarray:
    """Sum passage projections per stride, dividing each by the passage's squared TF-IDF norm."""
    terms = np.sort(np.hstack([strides[first_strides], strides[first_strides + 1]]))
    squared_idf = (idf**2).take(terms)
    cross_terms = np.einsum(
        "ij,ij->i", squared_idf[:, 1:], terms[:, 1:] == terms[:, :-1]
    )
    scales = np.zeros((len(strides) - 1, 1), dtype=np.float32)
    scales[first_strides, 0] = 1 / (squared_idf.sum(axis=1) + 2 * cross_terms)

    contributions = np.zeros((len(strides), table.shape[1]), dtype=table.dtype)
    for start in range(0, len(scales), batch_size):
        batch = slice(start, start + batch_size + 1)
        stride_vectors = _gather_sum_rows(table, strides[batch])
        projected = (stride_vectors[:-1] + stride_vectors[1:]) * scales[
            start : start + batch_size
        ]
        contributions[batch][:-1] += projected
        contributions[batch][1:] += projected
    return contributions


def _orthonormalize(matrix: np.ndarray) -> np.ndarray:
    """Return left singular vectors by ascending singular value, zeroing those beyond the rank."""
    return matrix @ _inverse_sqrt_factor(matrix, matrix)


def _inverse_sqrt_factor(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the eigenvectors of ``left.T @ right``, each scaled by ``1 / sqrt(eigenvalue)``.

    Eigenvectors with negligible eigenvalues are zeroed. The matrix is symmetric positive
    semi-definite up to rounding error, which must not eliminate weak components when heavily
    duplicated text makes one component dominant.
    """
    chunk_pairs = zip(
        *(np.split(matrix, FEATURES // TERMS_PER_CHUNK) for matrix in (left, right))
    )
    gram = sum(
        left_chunk.T.astype(np.float64) @ right_chunk
        for left_chunk, right_chunk in chunk_pairs
    )
    eigenvalues, eigenvectors = np.linalg.eigh((gram + gram.T) / 2)
    eigenvalues = abs(eigenvalues)
    is_significant = eigenvalues > eigenvalues.max() * 1e-7
    return (
        eigenvectors * np.where(is_significant, eigenvalues, np.inf) ** -0.5
    ).astype(np.float32)


def _split_matrix(matrix: np.ndarray) -> Iterator[tuple]:
    """Yield the nonzero row chunks of a task's partial term matrix, to be summed independently."""
    for first_term in range(0, FEATURES, TERMS_PER_CHUNK):
        if (chunk := matrix[first_term : first_term + TERMS_PER_CHUNK]).any():
            yield first_term, chunk.tobytes()


def _sum_matrix_chunks(chunks: DataFrame, width: int, dtype: type) -> np.ndarray:
    def sum_group(key: tuple, rows: Iterator[tuple]) -> Iterator[tuple]:
        yield *key, sum(np.frombuffer(buffer, dtype) for (buffer,) in rows).tobytes()

    matrix = np.zeros((FEATURES, width), dtype=dtype)
    for first_term, buffer in map_groups(
        chunks, ["first_term"], sum_group, _CHUNK_SCHEMA
    ).collect():
        matrix[first_term : first_term + TERMS_PER_CHUNK] = np.frombuffer(
            buffer, dtype
        ).reshape(-1, width)
    return matrix
