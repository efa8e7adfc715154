"""Task-local index-level and answer-level skipping for the set similarity join.

Based on Wang, Qin, Lin, Zhang and Chang, "Leveraging set relations in exact set similarity join",
VLDB 2017: posting lists are pruned block by block, and a set's results are computed incrementally
from those of a similar set.
"""

from bisect import bisect_left
from collections.abc import Iterator
from fractions import Fraction
from itertools import accumulate, groupby, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SHINGLES_PER_PRODUCT = 4096


class Posting(NamedTuple):
    """A set family's entry in one shingle's posting list.

    ``reach`` is the size of the largest set a member could match if this were their first shared
    shingle. It decreases as the shingle's position in the member increases. ``size`` is the size
    of the smallest member in the list, and ``size + size_range`` is the size of the largest.
    """

    family: int
    size: int
    reach: int
    size_range: int = 0


def probe_posting_list(
    postings: list[Posting], threshold: Fraction
) -> Iterator[tuple[int, int]]:
    """Yield candidate family pairs in a posting list that pass the length and position filters.

    Postings must be sorted by set size, then position, forming one block per size. Each probe scans
    only blocks of a compatible size and leaves a block at the first entry that fails the position
    filter. A family is pruned as too small only if its largest member is too small.
    """
    blocks = [
        (size, list(block))
        for size, block in groupby(postings, lambda entry: entry.size)
    ]
    max_sizes = (
        size + max(entry.size_range for entry in block) for size, block in blocks
    )
    running_max_sizes = list(accumulate(max_sizes, max))
    for probe in postings:
        min_size = -(-probe.size * threshold.numerator // threshold.denominator)
        for size, block in islice(
            blocks, bisect_left(running_max_sizes, min_size), None
        ):
            if size > min(probe.size, probe.reach):
                break
            for entry in block:
                if entry.reach < probe.size:
                    break
                if entry.family != probe.family:
                    yield min(entry.family, probe.family), max(
                        entry.family, probe.family
                    )


class Block(NamedTuple):
    """A bounded batch of sets.

    ``shingles`` holds the shingles shared with any other set; ``owners`` has each one's set index.
    """

    ids: np.ndarray
    copies: np.ndarray
    sizes: np.ndarray
    owners: np.ndarray
    shingles: np.ndarray


def build_block(members: pa.StructArray) -> Block:
    """Build a block from structs of ID, copy count, size and shingles."""
    *scalars, shingles = members.flatten()
    set_idx = np.repeat(np.arange(len(members)), shingles.value_lengths().to_numpy())
    return Block(
        *(col.to_numpy() for col in scalars), set_idx, shingles.flatten().to_numpy()
    )


def intersection_sizes(left: Block, right: Block) -> np.ndarray:
    """Compute the intersection size for every pair of left and right sets.

    Only the first left set, the leader ``L``, is intersected with the others directly. Results for
    a set ``R`` are derived from the leader's using their small symmetric difference::

        |R & S| = |L & S| - |L - R| + |(R ^ L) & (S ^ L)|
    """
    leader = np.sort(left.shingles[left.owners == 0])
    left_overlaps, left_idx, left_diffs = _compare_with_leader(left, leader)
    right_overlaps, right_idx, right_diffs = _compare_with_leader(right, leader)
    result = right_overlaps[None, :] - (len(leader) - left_overlaps)[:, None]
    shared_diffs = np.intersect1d(left_diffs, right_diffs)
    for start in range(0, len(shared_diffs), SHINGLES_PER_PRODUCT):
        columns = shared_diffs[start : start + SHINGLES_PER_PRODUCT]
        left_mat, _ = _build_incidence_matrix(
            len(left.ids), left_idx, left_diffs, columns
        )
        right_mat, _ = _build_incidence_matrix(
            len(right.ids), right_idx, right_diffs, columns
        )
        result += (left_mat.astype(np.float32) @ right_mat.astype(np.float32).T).astype(
            np.int64
        )
    return result


def _compare_with_leader(
    block: Block, leader: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return overlap sizes and symmetric differences (set indices, shingles) with the leader."""
    matrix, in_leader = _build_incidence_matrix(
        len(block.ids), block.owners, block.shingles, leader
    )
    missing_rows, missing_cols = np.nonzero(~matrix)
    set_idx = np.concatenate([block.owners[~in_leader], missing_rows])
    return (
        matrix.sum(axis=1),
        set_idx,
        np.concatenate([block.shingles[~in_leader], leader[missing_cols]]),
    )


def _build_incidence_matrix(
    num_rows: int, set_idx: np.ndarray, shingles: np.ndarray, columns: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the set membership matrix over sorted ``columns`` and a mask of matched shingles."""
    col_idx = np.minimum(columns.searchsorted(shingles), len(columns) - 1)
    matched = columns[col_idx] == shingles
    matrix = np.zeros((num_rows, len(columns)), dtype=bool)
    matrix[set_idx[matched], col_idx[matched]] = True
    return matrix, matched


def link_blocks(left: Block, right: Block, threshold: Fraction) -> np.ndarray:
    """Return the ID, linked document count and root of each set with a Jaccard match.

    The root is the minimum ID in the set's connected component within the two blocks. The edges,
    which may include all pairs, stay local to the task. A block may be linked with itself.
    """
    intersection = intersection_sizes(left, right)
    union = left.sizes[:, None] + right.sizes[None, :] - intersection
    adjacency = intersection * threshold.denominator >= union * threshold.numerator

    left_roots = left.ids
    right_roots = right.ids
    prev_roots = None
    while not np.array_equal(left_roots, prev_roots):
        prev_roots = left_roots
        right_roots = _propagate_min_labels(right_roots, adjacency.T, left_roots)
        left_roots = _propagate_min_labels(left_roots, adjacency, right_roots)

    adjacency &= left.ids[:, None] != right.ids[None, :]
    result = np.stack([left.ids, adjacency @ right.copies, left_roots])
    if left.ids[0] != right.ids[0]:
        result = np.hstack(
            [result, [right.ids, adjacency.T @ left.copies, right_roots]]
        )
    return result[:, result[1] > 0]


def _propagate_min_labels(
    labels: np.ndarray, adjacency: np.ndarray, neighbor_labels: np.ndarray
) -> np.ndarray:
    return np.minimum(
        labels,
        np.where(adjacency, neighbor_labels[None, :], labels[:, None]).min(axis=1),
    )
