"""Best-fit vector bin packing of document pieces into training sequences.

A sequence has three capacities: tokens, documents, and attention cost, which under a per-document
mask is the sum of the squared lengths. In descending length order, each piece is assigned to the
best-fitting sequence with enough capacity in all three (Panigrahy et al., "Heuristics for vector bin
packing", 2011). Pieces are hash-partitioned into shards of bounded size that are packed in parallel.
Each shard has the same length distribution as the corpus and wastes less than one trailing sequence.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Literal

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    desc,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from claimdock.llm.batches import map_groups
from claimdock.llm.corpus import hash_bucket, stored_step

PIECES_PER_SHARD = 10_000


@dataclass(frozen=True)
class PackingPolicy:
    """Sequence capacity limits and the heuristic used to select the best fit.

    Attributes:
        max_attention: Maximum sum of squared piece lengths. Defaults to the cost of a single piece
            of ``max_tokens``.
        weights: Relative weights of tokens, documents and attention, each normalised by capacity.
        rule: ``norm`` selects the sequence with the smallest weighted residual norm after
            placement. ``dot`` selects the one whose residual has the largest weighted dot product
            with the piece's demand, divided by that residual's norm.
    """

    max_tokens: int = 4096
    max_documents: int = 512
    max_attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.001, 0.001)
    rule: Literal["norm", "dot"] = "norm"

    def __post_init__(self) -> None:
        if self.capacity.min() < 1 or min(self.weights) < 0 or not any(self.weights):
            raise ValueError(
                "capacities must be positive, and weights neither negative nor all 0"
            )
        if self.rule not in ("norm", "dot"):
            raise ValueError(f"unknown rule {self.rule!r}")

    @property
    def capacity(self) -> np.ndarray:
        """The token, document and attention capacities of an empty sequence."""
        attention = (
            self.max_tokens**2 if self.max_attention is None else self.max_attention
        )
        return np.array([self.max_tokens, self.max_documents, attention])

    def best(self, residuals: np.ndarray, demand: np.ndarray) -> int:
        """Return the best-fit column index in ``residuals``. ``demand`` must fit every column."""
        weights = np.array(self.weights) / self.capacity.astype(float) ** 2
        if self.rule == "norm":
            return (weights @ (residuals - demand[:, None]) ** 2).argmin()
        return (
            (weights * demand) @ residuals / np.sqrt(weights @ residuals**2)
        ).argmax()


def best_fit(
    lengths: Sequence[int], policy: PackingPolicy
) -> Iterator[tuple[int, int]]:
    """Place pieces in input order, yielding the sequence index and token offset of each."""
    residuals = np.tile(policy.capacity[:, None].astype(float), len(lengths))
    num_sequences = 0
    for length in lengths:
        demand = np.array([length, 1, length**2], dtype=float)
        candidates = np.flatnonzero(
            (residuals[:, :num_sequences] >= demand[:, None]).all(axis=0)
        )
        if len(candidates):
            sequence = int(
                candidates[policy.best(residuals.take(candidates, axis=1), demand)]
            )
        elif (demand <= policy.capacity).all():
            sequence = num_sequences
            num_sequences = num_sequences + 1
        else:
            raise ValueError(f"a piece of {length} tokens exceeds an empty sequence")
        yield sequence, policy.max_tokens - int(residuals[0, sequence])
        residuals[:, sequence] -= demand


def pack_pieces(
    pieces: DataFrame, policy: PackingPolicy = PackingPolicy()
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``, filling sequences contiguously from 0.

    Pieces are keyed by ``doc_id`` and ``piece``, as returned by :func:`tokenize_into_pieces`, and
    have a ``length``. Ties are broken by the smaller id and the earlier sequence, so the result is
    independent of partitioning. Rows with a null in any of these three columns are dropped,
    duplicate rows are placed separately, and a piece that exceeds a sequence's capacity raises an
    error. Other columns are passed through, but existing ``sequence_id`` and ``offset`` columns are
    overwritten. Empty input produces empty output.
    """
    indexed_pieces = _add_row_ids(pieces.drop("sequence_id", "offset"))
    placements = _compute_placements(
        indexed_pieces.select("number", "row.length", "row.doc_id", "row.piece"), policy
    )
    return indexed_pieces.join(placements, "number").select(
        "row.*", "sequence_id", "offset"
    )


@stored_step
def _add_row_ids(pieces: DataFrame) -> DataFrame:
    valid_pieces = pieces.dropna(subset=["doc_id", "piece", "length"])
    return valid_pieces.select(monotonically_increasing_id(), struct("*")).toDF(
        "number", "row"
    )


@stored_step
def _compute_placements(pieces: DataFrame, policy: PackingPolicy) -> DataFrame:
    num_shards = pieces.count() // PIECES_PER_SHARD + 1

    def pack_shard(shard_key: tuple, rows: Iterator[tuple]) -> Iterator[tuple]:
        row_ids, lengths, *_ = zip(*rows)
        for row_id, (sequence, offset) in zip(row_ids, best_fit(lengths, policy)):
            yield row_id, sequence * num_shards + shard_key[0], offset

    return map_groups(
        pieces.withColumn("shard", hash_bucket(struct("doc_id", "piece"), num_shards)),
        ["shard"],
        pack_shard,
        "number bigint, sequence_id bigint, offset bigint",
        order=[desc("length"), "doc_id", "piece"],
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate ``doc_ids``, ``lengths`` and ``ids`` per ``sequence_id``, in offset order."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "length", "ids")))
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
            concatenated_ids.alias("ids"),
        )
    )
