"""Vectorised word tokenisation and hashing that avoids creating a Python object per word."""

import string
from collections.abc import Sequence

import numpy as np
import xxhash

_SPACE = ord(" ")
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], dtype=np.uint64)
_LONG_WORD_BYTES = 32


def build_folding_table(separators: str) -> bytes:
    """Build a byte translation table that lower-cases A-Z and maps ASCII separators to spaces."""
    source_chars = string.ascii_uppercase + separators
    return bytes.maketrans(
        source_chars.encode(), string.ascii_lowercase.ljust(len(source_chars)).encode()
    )


def sliding_uint64(data: bytes) -> np.ndarray:
    """Return the little-endian uint64 at every byte offset, zero-padded past the end."""
    return np.ndarray(len(data), dtype="<u8", buffer=data + bytes(8), strides=(1,))


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection where every input bit affects all output bits."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_words(
    texts: Sequence[bytes], folding_table: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of all words in order, and the word count of each text."""
    data = b" ".join([b"", *texts, b""]).translate(folding_table)
    in_word = np.frombuffer(data, dtype=np.uint8) != _SPACE
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = boundaries[::2].copy()
    lengths = boundaries[1::2] - boundaries[::2]

    windows = sliding_uint64(data)
    prefixes = windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = splitmix64_mix(prefixes + lengths.astype(np.uint64) * _GOLDEN_GAMMA)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        indices = np.flatnonzero(lengths > offset)
        chunks = (
            windows[starts[indices] + offset]
            & _LOW_BYTE_MASKS[np.minimum(lengths[indices] - offset, 8)]
        )
        hashes[indices] = splitmix64_mix(hashes[indices] ^ chunks)
    for i in np.flatnonzero(lengths > _LONG_WORD_BYTES):
        hashes[i] = xxhash.xxh3_64_intdigest(data[starts[i] : starts[i] + lengths[i]])

    text_ends = np.cumsum([len(text) + 1 for text in texts])
    return hashes, np.diff(np.searchsorted(starts, text_ends), prepend=0)


def hash_ngrams(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash each sliding window of ``ngram_size`` consecutive word hashes."""
    ngram_hashes = word_hashes
    for offset in range(1, ngram_size):
        ngram_hashes = ngram_hashes[:-1] * _GOLDEN_GAMMA + word_hashes[offset:]
    return splitmix64_mix(ngram_hashes)


def shingle_sets(texts: Sequence[bytes], ngram_size: int) -> list[np.ndarray]:
    """Return each text's distinct shingles of ``ngram_size`` words as sorted signed 64-bit hashes.

    Words are split on ASCII whitespace and A-Z is lower-cased. A text shorter than ``ngram_size``
    words yields a single shingle of all its words, and a text with no words yields none.
    """
    word_hashes, word_counts = hash_words(texts, build_folding_table(string.whitespace))
    # Zero-pad each text so that shingles never span two texts.
    padded = np.zeros(len(word_hashes) + ngram_size * len(texts), dtype=np.uint64)
    padded[
        np.arange(len(word_hashes))
        + np.repeat(np.arange(len(texts)) * ngram_size, word_counts)
    ] = word_hashes
    shingles = hash_ngrams(padded, ngram_size).view(np.int64)

    sets, start = [], 0
    for count in word_counts.tolist():
        doc_shingles = np.sort(
            shingles[start : start + max(count - ngram_size + 1, min(count, 1))]
        )
        is_duplicate = doc_shingles[1:] == doc_shingles[:-1]
        sets.append(
            np.delete(doc_shingles, np.flatnonzero(is_duplicate))
            if is_duplicate.any()
            else doc_shingles
        )
        start += count + ngram_size
    return sets
