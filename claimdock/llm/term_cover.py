"""Select a small set of terms that covers the toxic examples, using greedy set cover in Spark.

Each pass ranks all terms by marginal gain and counts examples by the combination of top-ranked
terms they contain. Gains never increase, so these counts determine the next selections for as long
as a top term outranks the best term outside the batch. The result is identical to selecting one
term at a time.
"""

import heapq
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    length,
    lit,
    rint,
    rtrim,
    split,
)

from claimdock.llm.batches import map_rows
from claimdock.llm.corpus import stored_step
from claimdock.sources.scratch import intermediates, materialize

# Multiplier applied to a toxic document's residual weight for each selected term it contains.
EXPLAINED_DISCOUNT = 0.3
# Minimum margin of a term's toxic document coverage over its presence in clean documents.
MIN_GAIN = 1.5
# These limit what each pass collects to the driver. They affect the number of passes, never the
# result. The top MIN_LEADERS terms may match any number of examples, as they have few combinations.
MIN_LEADERS = 12
MAX_LEADERS = 10_000
HOLDERS_PER_PASS = 200_000

# Fixed-point scale for document weights, so that ties do not depend on summation order.
_WHOLE = 10**9


def select_covering_terms(
    examples: DataFrame, candidates: DataFrame
) -> dict[str, float]:
    """Greedily select terms that cover the toxic examples, weighting each by smoothed precision.

    Args:
        examples: ``terms``, the distinct candidate terms in each example, separated by spaces.
        candidates: ``term``, its toxic document count (``holders``) and its presence in clean
            texts (``clean``).
    """
    weights = {}
    with intermediates() as materialized:
        initial_weight = lit(_WHOLE).cast("bigint")
        examples = materialize(
            examples.select(initial_weight.alias("unexplained"), "terms")
        )
        while ranked := _rank_terms(examples, candidates).take(MAX_LEADERS + 1):
            cutoff = bisect_right(
                list(accumulate(row.held for row in ranked)), HOLDERS_PER_PASS
            )
            batch_size = min(max(cutoff, MIN_LEADERS), MAX_LEADERS)
            top_terms, remaining = ranked[:batch_size], ranked[batch_size:]
            chosen = _select_top_terms(
                examples, top_terms, remaining[0] if remaining else None
            )
            weights |= {
                row.term: row.holders / (row.holders + row.clean + 3) for row in chosen
            }
            if not remaining:
                break
            examples = _update_residuals(examples, [row.term for row in chosen])
            materialized.pop(0).discard()
    return weights


def _priority(term: str, gain: float) -> tuple[float, int, str]:
    """Return a sort key: highest gain first, then the longest (most conservative) term."""
    return -gain, -len(term.rstrip("+")), term


def _rank_terms(examples: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the terms whose marginal gain meets ``MIN_GAIN``, ordered as in :func:`_priority`."""
    return (
        examples.select("unexplained", explode(split("terms", " ")).alias("term"))
        .groupBy("term")
        .agg(F.sum("unexplained").alias("unexplained"), count("*").alias("held"))
        .join(candidates, "term")
        .withColumn("cost", rint(col("clean") * _WHOLE).cast("bigint"))
        .withColumn("gain", col("unexplained") - col("cost"))
        .filter(col("gain") >= MIN_GAIN * _WHOLE)
        .orderBy(desc("gain"), length(rtrim("term", lit("+"))).desc(), "term")
    )


def _find_prefix_variants(term: str, terms: Sequence[str]) -> set[str]:
    """Return the terms that start with this term's stem, plus its prefixes as words and stems.

    ``terms`` must be sorted.
    """
    stem = term.rstrip("+")
    end = bisect_right(terms, stem, key=lambda other: other[: len(stem)])
    prefixes = (stem[:n] + suffix for n in range(1, len(stem)) for suffix in ("", "+"))
    return {*terms[bisect_left(terms, stem) : end], *prefixes}


def _group_by_term_combination(
    examples: DataFrame, terms: Sequence[str]
) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray]:
    """Group examples by the subset of ``terms`` they contain and by their residual weight.

    Returns the group indices for each term, the group sizes and the group residual weights.
    """
    term_index = {term: idx for idx, term in enumerate(terms)}

    def encode_terms(rows: Iterator[tuple]) -> Iterator[tuple]:
        for residual, text in rows:
            if indices := sorted(
                term_index[term] for term in text.split() if term in term_index
            ):
                yield residual, indices

    encoded = map_rows(examples, encode_terms, "unexplained bigint, numbers array<int>")
    residuals, combinations, sizes = zip(
        *encoded.groupBy(encoded.columns).count().collect()
    )
    groups = defaultdict(list)
    for group_id, indices in enumerate(combinations):
        for idx in indices:
            groups[terms[idx]].append(group_id)
    postings = {term: np.array(group_ids) for term, group_ids in groups.items()}
    return postings, np.array(sizes), np.array(residuals)


def _select_top_terms(
    examples: DataFrame, top_terms: Sequence[Row], next_best: Row | None
) -> list[Row]:
    """Select terms in greedy order while they outrank ``next_best`` and meet ``MIN_GAIN``."""
    rows_by_term = {row.term: row for row in top_terms}
    terms = sorted(rows_by_term)
    postings, sizes, residuals = _group_by_term_combination(examples, terms)
    cutoff = (
        _priority(next_best.term, next_best.gain)
        if next_best
        else _priority("", MIN_GAIN * _WHOLE)
    )

    heap = [_priority(row.term, row.gain) for row in top_terms]
    chosen = []
    while heap and heap[0] < cutoff:
        cached_priority = heapq.heappop(heap)
        term = cached_priority[-1]
        gain = (
            int(sizes[postings[term]] @ residuals[postings[term]])
            - rows_by_term[term].cost
        )
        if (current_priority := _priority(term, gain)) != cached_priority:
            heapq.heappush(heap, current_priority)
            continue
        chosen.append(rows_by_term[term])
        covered = postings.pop(term)
        residuals[covered] = np.rint(residuals[covered] * EXPLAINED_DISCOUNT)
        for variant in postings.keys() & _find_prefix_variants(term, terms):
            postings[variant] = np.setdiff1d(
                postings[variant], covered, assume_unique=True
            )
    return chosen


@stored_step
def _update_residuals(examples: DataFrame, chosen: Sequence[str]) -> DataFrame:
    """Apply the chosen terms in order, updating each example's residual weight and terms.

    Prefix variants of a chosen term add no evidence to examples containing it, so they are dropped.
    """
    selection_order = {term: rank for rank, term in enumerate(chosen)}

    def apply_chosen_terms(rows: Iterator[tuple]) -> Iterator[tuple]:
        for residual, text in rows:
            terms = sorted(text.split())
            remaining = set(terms)
            for term in sorted(
                selection_order.keys() & remaining, key=selection_order.get
            ):
                if term in remaining:
                    residual = round(residual * EXPLAINED_DISCOUNT)
                    remaining -= _find_prefix_variants(term, terms)
            if remaining:
                yield residual, " ".join(sorted(remaining))

    return map_rows(examples, apply_chosen_terms, "unexplained bigint, terms string")
