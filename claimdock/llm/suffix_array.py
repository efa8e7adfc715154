"""Split texts into segments around anchors and find the maximal repeats among segments.

Every window of ``min_length`` bytes selects an anchor based only on its content (winnowing;
Schleimer, Wilkerson and Aiken, 2003). A segment is a run of windows with the same anchor. Identical
windows always fall in segments with identical anchors, so each anchor's segments can be searched
independently by a bottom-up traversal of an enhanced suffix array (Abouelhoda, Kurtz and
Ohlebusch, 2004).
"""

from collections.abc import Iterator, Sequence
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np

from claimdock.llm.batches import run_starts
from claimdock.llm.words import sliding_uint64

_POSITION_BITS = 32


def cut_segments(
    texts: Sequence[bytes], min_length: int, anchor_length: int
) -> np.ndarray:
    """Return each segment's text index, start, length and anchor offset relative to its start.

    Every window of ``min_length`` bytes in a text belongs to exactly one of its segments.
    """
    data = b"".join(texts)
    if len(data) < min_length:
        return np.zeros((4, 0), dtype=np.int64)
    # Rank anchors by a hash of their leading bytes; the position in the low bits breaks ties.
    ranks = sliding_uint64(data) << np.uint64(8 * max(8 - anchor_length, 0))
    ranks *= np.uint64(0x9E3779B97F4A7C15)
    ranks &= np.uint64(2**64 - 2**_POSITION_BITS)
    ranks |= np.arange(len(data), dtype=np.uint64)
    min_ranks = _window_minima(ranks, min_length - anchor_length + 1)

    lengths = np.array([len(text) for text in texts])
    text_starts = lengths.cumsum() - lengths
    window_ends = text_starts + np.maximum(lengths - min_length + 1, 0)
    bounds = np.sort(np.concatenate([run_starts(min_ranks), text_starts, window_ends]))
    text_idx = text_starts.searchsorted(bounds[:-1], "right") - 1
    is_segment = (bounds[:-1] < bounds[1:]) & (bounds[:-1] < window_ends[text_idx])
    text_idx = text_idx[is_segment]
    starts = bounds[:-1][is_segment]
    ends = bounds[1:][is_segment]
    anchors = (min_ranks[starts] % 2**_POSITION_BITS).astype(np.int64)
    return np.stack(
        [
            text_idx,
            starts - text_starts[text_idx],
            ends - starts + min_length - 1,
            anchors - starts,
        ]
    )


def _window_minima(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


class Segment(NamedTuple):
    """A distinct segment with its occurrence count (``copies``), anchor offset and bytes."""

    segment_id: int
    copies: int
    anchor: int
    text: bytes


class SuffixArray:
    """The sorted suffixes of segments that share an anchor, with common prefixes and left context.

    The array is sparse: a maximal repeat can start only where the bytes before the anchor diverge
    from another segment's, so all other suffixes are omitted.
    """

    def __init__(self, segments: Sequence[Segment], min_length: int) -> None:
        self.min_length = min_length
        self.suffixes = sorted(
            (
                segment.text[start:],
                segment.segment_id,
                start,
                segment.text[start - 1 : start],
            )
            for segment, start in _possible_starts(segments)
            if len(segment.text) - start >= min_length
        )

    def maximal_repeats(self) -> Iterator[tuple[int, int, int]]:
        """Yield each maximal repeat's length, first rank and end rank, before any of its prefixes.

        A longest common prefix (LCP) interval is always right-maximal. It is a maximal repeat if it
        is also left-maximal: its suffixes have different preceding bytes, or one has none.
        """
        preceding_bytes = [suffix[3] for suffix in self.suffixes]
        left_mismatches = [
            0,
            *accumulate(a != b or not a for a, b in pairwise(preceding_bytes)),
        ]
        for length, first, end in prefix_intervals(
            [suffix[0] for suffix in self.suffixes]
        ):
            if (
                length >= self.min_length
                and left_mismatches[end - 1] > left_mismatches[first]
            ):
                yield length, first, end


def _possible_starts(segments: Sequence[Segment]) -> Iterator[tuple[Segment, int]]:
    """Yield candidate repeat starts. Duplicated segments yield 0 twice to match themselves."""
    left_contexts = sorted(
        (segment.text[: segment.anchor][::-1], segment) for segment in segments
    )
    for length, first, end in prefix_intervals(
        [context for context, _ in left_contexts]
    ):
        for _, segment in left_contexts[first:end]:
            yield segment, segment.anchor - length
    for segment in segments:
        if segment.copies > 1:
            yield from [(segment, 0)] * 2


def prefix_intervals(strings: Sequence[bytes]) -> Iterator[tuple[int, int, int]]:
    """Yield the LCP intervals (internal trie nodes) of sorted strings in one post-order pass."""
    stack = [(-1, 0)]
    for end, lcp in enumerate([*map(common_prefix, strings, strings[1:]), -1], start=1):
        first = end - 1
        while lcp < stack[-1][0]:
            length, first = stack.pop()
            yield length, first, end
        if lcp > stack[-1][0]:
            stack.append((lcp, first))


def common_prefix(a: bytes, b: bytes) -> int:
    """Return the length of the longest common prefix in bytes."""
    length = min(len(a), len(b))
    difference = int.from_bytes(a[:length]) ^ int.from_bytes(b[:length])
    return length - (difference.bit_length() + 7) // 8
