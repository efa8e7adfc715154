"""Find the full-length maximal repeats in a corpus, with all of their occurrences.

The suffix arrays in :mod:`claimdock.llm.repeats` operate on segments, so they report a long repeat
as overlapping pieces. This module chains pieces that occur at the same locations and extends each
chain for as long as all its occurrences match. Extension continues through passages that have
additional occurrences elsewhere.

For every repeated window, this yields the maximal repeat with exactly the same occurrences. Every
other maximal repeat has one of these as a prefix: the one for its first window. The remaining
repeats are therefore found by sorting each group's occurrences by their right context.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import accumulate, pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    concat_ws,
    count_if,
    greatest,
    lit,
    struct,
    xxhash64,
)

from claimdock.llm.batches import map_groups, map_rows
from claimdock.llm.corpus import stored_step
from claimdock.llm.repeats import as_byte_texts, collect_by_text, find_repeat_pieces
from claimdock.llm.suffix_array import common_prefix, prefix_intervals
from claimdock.operators.skew import SkewAwareLookup

INITIAL_CONTEXT_BYTES = 64
CONTEXT_GROWTH_FACTOR = 16


@stored_step
def find_repeat_groups(docs: DataFrame, min_length: int = 200) -> DataFrame:
    """Find all maximal repeats of at least ``min_length`` bytes, with all of their occurrences.

    A repeat is maximal if its occurrences cannot all be extended by the same byte, to the left or
    to the right. The groups cover the bytes that :func:`remove_repeats` removes. Near-duplicates
    and periodic text can produce far more occurrences than there are texts. Input is handled as in
    :func:`remove_repeats`.

    Returns:
        One row per occurrence: ``group_id``, ``length``, ``doc_id`` and ``start`` (zero-based byte
        offset). The group ID combines the first occurrence's document ID, start and length.
    """
    texts = as_byte_texts(docs)
    pending = _merge_piece_chains(find_repeat_pieces(texts, min_length))
    completed = []
    reach = INITIAL_CONTEXT_BYTES
    while not completed or not pending.isEmpty():
        extended = _extend_repeats(pending, texts, reach)
        completed.append(extended.filter("is_maximal"))
        pending = extended.filter("NOT is_maximal").drop("is_maximal")
        reach = reach * CONTEXT_GROWTH_FACTOR

    # Chains on either side of a more frequent passage extend to the same repeat, so deduplicate.
    first_start = col("start") - col("shift")
    group_id = concat_ws(":", "first_text_id", first_start, "length").alias("group_id")
    roots = reduce(DataFrame.union, completed).select(
        group_id, "length", "text_id", "start"
    )

    pending = roots.distinct()
    completed = []
    reach = INITIAL_CONTEXT_BYTES
    while not completed or not pending.isEmpty():
        branches = _find_branching_repeats(pending, texts, reach)
        completed.append(branches.filter("is_maximal"))
        pending = branches.filter("NOT is_maximal").distinct()
        reach = reach * CONTEXT_GROWTH_FACTOR
    occurrences = reduce(DataFrame.union, completed).withColumnRenamed(
        "text_id", "doc_id"
    )
    return occurrences.drop("is_maximal").distinct()


@stored_step
def _merge_piece_chains(pieces: DataFrame) -> DataFrame:
    """Return the occurrences of each chain's first piece, with the full chain's ``length``.

    Pieces are chained if they overlap and their occurrences have the same ``shift`` from the first
    occurrence. A chain never spans texts, which bounds the size of its window partition.
    """
    first_occurrences = pieces.groupBy("piece").agg(
        F.min(struct("text_id", "start")).alias("first"),
        F.count("*").alias("occurrences"),
    )
    with_shift = (
        SkewAwareLookup(first_occurrences, ["piece"], "occurrences")
        .join(pieces)
        .withColumn("shift", col("start") - col("first.start"))
    )
    position_window = Window.partitionBy("places").orderBy("begin", "end")
    prev_max_end = F.max("end").over(
        position_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_chain_start = coalesce(col("begin") > prev_max_end, lit(True))
    chains = (
        with_shift.groupBy(
            "piece", "occurrences", "length", col("first.start").alias("begin")
        )
        .agg(bit_xor(xxhash64("text_id", "shift")).alias("places"))
        .withColumn("end", col("begin") + col("length"))
        .withColumn("opens_chain", is_chain_start)
        .withColumn("chain", count_if("opens_chain").over(position_window))
        .withColumn("end", F.max("end").over(Window.partitionBy("places", "chain")))
        .withColumn("length", col("end") - col("begin"))
        .select("piece", "occurrences", "opens_chain", "length")
    )
    first_text_id = col("first.text_id").alias("first_text_id")
    heads = SkewAwareLookup(chains, ["piece"], "occurrences", only=col("opens_chain"))
    occurrences = heads.join(
        with_shift.select("piece", "text_id", "start", "shift", first_text_id)
    )
    return occurrences.drop("occurrences", "opens_chain")


@stored_step
def _extend_repeats(occurrences: DataFrame, texts: DataFrame, reach: int) -> DataFrame:
    """Extend each repeat by up to ``reach`` bytes on each side and add an ``is_maximal`` flag.

    The common prefix of all contexts equals that of the lexicographic minimum and maximum, so
    contexts are pre-aggregated to those two before the shuffle.
    """

    def extract_contexts(rows: Iterator[tuple]) -> Iterator[tuple]:
        for _, text, *arrays in rows:
            for piece, start, length in zip(*arrays):
                before = text[max(start - reach, 0) : start]
                yield piece, before[::-1], text[start + length : start + length + reach]

    def compute_extensions(rows: Iterator[tuple]) -> Iterator[tuple]:
        for piece, count, *bounds in rows:
            yield piece, count, common_prefix(*bounds[:2]), common_prefix(*bounds[2:])

    occurrences_by_text = collect_by_text(occurrences, "piece", "start", "length")
    contexts = map_rows(
        texts.drop("copies").join(occurrences_by_text, "text_id"),
        extract_contexts,
        "piece string, before binary, after binary",
        rows_per_batch=max(1, 2**18 // reach),
    )
    bounds = [agg_fn(side) for side in ("before", "after") for agg_fn in (F.min, F.max)]
    extensions = map_rows(
        contexts.groupBy("piece").agg(F.count("*"), *bounds),
        compute_extensions,
        "piece string, count bigint, left bigint, right bigint",
    )
    left, right = col("left"), col("right")
    extended_columns = {
        "start": col("start") - left,
        "length": col("length") + left + right,
        "is_maximal": greatest(left, right) < reach,
    }
    joined = SkewAwareLookup(extensions, ["piece"], "count").join(occurrences)
    return joined.withColumns(extended_columns).select(
        *occurrences.columns, "is_maximal"
    )


@stored_step
def _find_branching_repeats(
    occurrences: DataFrame, texts: DataFrame, reach: int
) -> DataFrame:
    """Find the left-maximal repeats that have a group's string as a prefix.

    ``is_maximal`` is true if the occurrences diverge within the next ``reach`` bytes. Otherwise
    the repeat may extend further.
    """

    def extract_contexts(rows: Iterator[tuple]) -> Iterator[tuple]:
        for text_id, text, *arrays in rows:
            for group_id, start, length in zip(*arrays):
                after = text[start + length : start + length + reach]
                yield group_id, length, text[
                    max(start - 1, 0) : start
                ], after, text_id, start

    def find_branches(key: tuple, rows: Iterator[tuple]) -> Iterator[tuple]:
        before, after, text_ids, starts = zip(*rows)
        left_mismatches = [0, *accumulate(a != b or not a for a, b in pairwise(before))]
        for lcp, first, end in prefix_intervals(after):
            if left_mismatches[end - 1] > left_mismatches[first]:
                locations, length = (
                    list(zip(text_ids[first:end], starts[first:end])),
                    key[1] + lcp,
                )
                group_id = "{}:{}:{}".format(*min(locations), length)
                yield from (
                    (group_id, length, *location, lcp < reach) for location in locations
                )

    occurrences_by_text = collect_by_text(occurrences, "group_id", "start", "length")
    contexts = map_rows(
        texts.drop("copies").join(occurrences_by_text, "text_id"),
        extract_contexts,
        "group_id string, length bigint, before binary, after binary, text_id bigint, start bigint",
        rows_per_batch=max(1, 2**18 // reach),
    )
    return map_groups(
        contexts,
        ["group_id", "length"],
        find_branches,
        "group_id string, length bigint, text_id bigint, start bigint, is_maximal boolean",
        order=["after"],
    )
