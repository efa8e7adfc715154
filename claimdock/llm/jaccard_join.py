"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Deduplicate identical shingle sets. A set with too many unshared shingles cannot match any
   other, which prunes most of a corpus.
2. Sort each remaining set from rare to common shingles, and cluster the sets into *families* that
   are likely to be similar. The clustering affects only performance, not the result.
3. Index the prefixes by family, and probe the posting lists block by block to generate candidate
   family pairs.
4. Verify the candidates in blocks of bounded size, deriving all results from those of one
   reference set. Only link counts and a spanning forest are emitted, never the pairs themselves.

A large family whose members all lie within half the allowed distance of one centre is a clique by
the triangle inequality, so large groups of near-duplicates take linear time.
"""

from collections.abc import Iterator
from fractions import Fraction
from itertools import batched

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    explode_outer,
    expr,
    floor,
    greatest,
    least,
    lit,
    log2,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from claimdock.llm.batches import map_groups, map_rows, iter_text_chunks
from claimdock.llm.corpus import (
    broadcast_if_small,
    prepare_texts,
    hash_bucket,
    stored_step,
)
from claimdock.llm.lone_shingles import count_unshared_shingles
from claimdock.llm.set_relations import (
    Posting,
    build_block,
    link_blocks,
    probe_posting_list,
)
from claimdock.llm.words import shingle_sets
from claimdock.operators.components import connected_components
from claimdock.operators.skew import SkewAwareLookup
from claimdock.sources.scratch import materialize

SETS_PER_BLOCK = 256
SHINGLES_PER_BLOCK = 250_000
POSTINGS_PER_STRIPE = 2_000


@stored_step
def link_similar_documents(
    docs: DataFrame, threshold: float = 0.75, width: int = 5
) -> DataFrame:
    """Link documents whose ``width``-word shingle sets have Jaccard similarity >= ``threshold``.

    Words are split on ASCII whitespace with A-Z lowercased; shingles are compared by 64-bit hash.
    A text with fewer than ``width`` words forms a single shingle. Null, empty and blank texts have
    no shingles and are never linked. Texts are never truncated. Rows with a null ``doc_id`` are
    dropped, and rows with the same ``doc_id`` are deduplicated by keeping the maximum text. Other
    columns are ignored, and empty input returns no rows.

    Returns:
        One row per document with ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in
        its connected component) and ``n_links`` (the number of directly linked documents).
    """
    if not 0 < threshold <= 1 or width < 1:
        raise ValueError(
            "threshold must be above 0 and at most 1, and width at least 1"
        )
    ratio = Fraction(threshold).limit_denominator(10_000)
    texts = prepare_texts(docs).withColumn("text", col("text").cast("binary"))
    summaries = materialize(_summarize_shingle_sets(texts, width))
    distinct_sets = materialize(
        summaries.filter("size > 0")
        .groupBy("digest", "size")
        .agg(F.min("doc_id").alias("doc_id"), count("*").alias("copies"))
    )
    members = _assign_families(
        _filter_candidate_sets(texts, distinct_sets, width, ratio), ratio
    )
    links = _find_links(members, _find_candidate_family_pairs(members, ratio), ratio)

    set_results = distinct_sets.join(
        _assign_components(links), "doc_id", "left"
    ).select(
        "digest",
        "copies",
        coalesce("component_id", "doc_id").alias("component_id"),
        (col("copies") - 1 + zeroifnull("links")).alias("n_links"),
    )
    link_lookup = SkewAwareLookup(
        set_results, ["digest"], "copies", only=col("n_links") > 0
    )
    return link_lookup.join(summaries, "left").select(
        "doc_id",
        col("size").alias("n_shingles"),
        coalesce("component_id", "doc_id").alias("component_id"),
        zeroifnull("n_links").alias("n_links"),
    )


def _shingle_rows(rows: Iterator[tuple], width: int) -> Iterator[tuple]:
    """Yield each row with the text in its last column replaced by its shingle set."""
    for *columns, texts in iter_text_chunks(rows):
        yield from zip(*columns, shingle_sets(texts, width))


def _summarize_shingle_sets(texts: DataFrame, width: int) -> DataFrame:
    """Compute each shingle set's ``size`` and ``digest``. Empty sets get unique digests."""

    def summarize_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, shingles in _shingle_rows(rows, width):
            digest = xxhash.xxh3_128_digest(
                shingles if len(shingles) else f"empty {doc_id}"
            )
            yield doc_id, len(shingles), digest

    return map_rows(
        texts, summarize_partition, "doc_id bigint, size bigint, digest binary"
    )


def _meets_threshold(overlap: Column, union: Column, threshold: Fraction) -> Column:
    return overlap.cast("bigint") * threshold.denominator >= union * threshold.numerator


@stored_step
def _filter_candidate_sets(
    texts: DataFrame, classes: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Return ``doc_id``, ``copies`` and ``shingles`` of distinct sets with enough shared shingles."""
    total = classes.agg(F.sum("size")).first()[0] or 0
    unshared_counts = count_unshared_shingles(
        texts, width, share=2 * float(1 - threshold), total=total
    )
    size = col("size")
    candidates = classes.join(unshared_counts, "doc_id", "left").filter(
        _meets_threshold(size - zeroifnull("lone"), size, threshold)
    )
    candidate_texts = texts.join(
        broadcast_if_small(candidates.select("doc_id", "copies")), "doc_id"
    )
    return map_rows(
        candidate_texts.select("doc_id", "copies", "text"),
        lambda rows: _shingle_rows(rows, width),
        "doc_id bigint, copies bigint, shingles array<bigint>",
        rows_per_batch=256,
    )


def _sort_shingles_by_frequency(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each set's ``shared`` shingles and their frequencies, in global frequency order.

    Shingles unique to one set would sort first. They are omitted but still count towards ``size``.
    """
    exploded = sets.select(
        "doc_id",
        "copies",
        F.size("shingles").cast("bigint").alias("size"),
        explode("shingles").alias("shingle"),
    )
    frequencies = exploded.groupBy("shingle").agg(count("*").alias("frequency"))
    return (
        SkewAwareLookup(
            frequencies, ["shingle"], "frequency", only=col("frequency") > 1
        )
        .join(exploded)
        .groupBy("doc_id", "copies", "size")
        .agg(sort_array(collect_list(struct("frequency", "shingle"))).alias("shared"))
        .filter(_meets_threshold(F.size("shared"), col("size"), threshold))
    )


@stored_step
def _assign_families(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Assign each set to a ``family`` and to a ``block`` of bounded size within it.

    A set's core is its shingles of near-median frequency, which excludes both document-specific
    edits and corpus-wide boilerplate. Sets of similar size with the same minimum core shingle form
    a family. In a large family, members close to the union of the cores are split into a separate
    family flagged ``is_clique``.
    """
    shared = col("shared")
    median_freq = col("typical")
    size = col("size")
    core = F.filter(
        shared,
        lambda entry: entry["frequency"].between(median_freq / 2, median_freq * 2),
    )
    sets_with_core = materialize(
        _sort_shingles_by_frequency(sets, threshold)
        .withColumn("typical", shared[(F.size(shared) / 2).cast("int")]["frequency"])
        .withColumn("core", core["shingle"])
        .select(
            "doc_id",
            "copies",
            "size",
            shared["shingle"].alias("shingles"),
            xxhash64(array_min("core"), floor(log2(size))).alias("family"),
            when(median_freq * 2 >= SETS_PER_BLOCK, col("core")).alias("core"),
        )
    )
    centres = (
        sets_with_core.select("family", explode_outer("core").alias("shingle"))
        .groupBy("family", "shingle")
        .count()
        .groupBy("family")
        .agg(count("shingle").alias("centre_size"), F.max("count").alias("sets"))
    )
    core_size = zeroifnull(array_size("core"))
    is_near_centre = _meets_threshold(
        core_size, size + col("centre_size") - core_size, (1 + threshold) / 2
    )
    members = (
        SkewAwareLookup(centres, ["family"], "sets", only=col("centre_size") > 0)
        .join(sets_with_core, "left")
        .withColumn("is_clique", coalesce(is_near_centre, lit(False)))
        .withColumn("family", xxhash64("family", "is_clique"))
        .drop("core", "centre_size", "sets")
    )
    num_blocks = ceil(
        greatest(count("*") / SETS_PER_BLOCK, F.sum(size) / SHINGLES_PER_BLOCK)
    )
    family_sizes = members.groupBy("family").agg(
        count("*").alias("sets"), num_blocks.alias("blocks")
    )
    return (
        SkewAwareLookup(family_sizes, ["family"], "sets", only=col("blocks") > 1)
        .join(members, "left")
        .withColumn("block", hash_bucket("doc_id", coalesce("blocks", lit(1))))
        .drop("sets", "blocks")
    )


@stored_step
def _find_candidate_family_pairs(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the (``left``, ``right``) pairs of distinct families that may contain similar sets."""
    numerator, denominator = threshold.as_integer_ratio()
    min_overlap = expr(f"(size * {numerator} + {denominator - 1}) div {denominator}")
    prefix = F.slice("shingles", 1, (F.size("shingles") - min_overlap + 1).cast("int"))
    max_match_size = expr(
        f"(shared - position) * {numerator + denominator}L div {numerator} - size"
    )
    postings = materialize(
        members.withColumn("shared", F.size("shingles"))
        .select(
            "family", "size", "shared", posexplode(prefix).alias("position", "shingle")
        )
        .groupBy("shingle", "family")
        .agg(
            F.min("size").alias("size"),
            F.max(max_match_size).alias("reach"),
            (F.max("size") - F.min("size")).alias("size_range"),
        )
    )

    # Split long posting lists into stripes so that each task probes one pair of stripes.
    count_lookup = SkewAwareLookup(
        postings.groupBy("shingle").count(), ["shingle"], "count", col("count") > 1
    )
    num_stripes = ceil(col("count") / POSTINGS_PER_STRIPE).cast("int")
    stripe = hash_bucket("family", num_stripes)
    other_stripe = col("other")
    tiles = (
        count_lookup.join(postings)
        .withColumn("other", explode(sequence(lit(0), num_stripes - 1)))
        .select(
            "shingle",
            least(stripe, other_stripe).alias("low"),
            greatest(stripe, other_stripe).alias("high"),
            *Posting._fields,
        )
    )
    return map_groups(
        tiles,
        ["shingle", "low", "high"],
        lambda _, rows: probe_posting_list([Posting(*row) for row in rows], threshold),
        "left bigint, right bigint",
        order=["size", desc("reach")],
    ).distinct()


@stored_step
def _find_links(
    members: DataFrame, families: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return ``doc_id``, ``links`` and ``root`` for each set and each block it is linked to."""
    member = struct("doc_id", "copies", "size", "shingles")
    blocks = materialize(
        members.groupBy("family", "is_clique", "block").agg(
            collect_list(member).alias("sets")
        )
    )
    left, right = (
        blocks.select("family", "block", "sets").toDF(
            side, f"{side}_block", f"{side}_sets"
        )
        for side in ("left", "right")
    )
    self_pairs = blocks.filter(~col("is_clique")).select("family", "family").distinct()
    block_pairs = (
        families.union(self_pairs)
        .join(left.drop("left_sets"), "left")
        .join(right.drop("right_sets"), "right")
        .filter("left != right OR left_block <= right_block")
        .repartition("left", "left_block")
        .join(left, ["left", "left_block"])
        .join(right, ["right", "right_block"])
    )

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block_links = (
            link_blocks(
                build_block(left_sets.values), build_block(right_sets.values), threshold
            )
            for batch in batches
            for left_sets, right_sets in zip(*batch.columns)
        )
        for chunk in batched(block_links, 256):
            yield pa.record_batch(
                list(np.hstack(chunk)), names=["doc_id", "links", "root"]
            )

    schema = "doc_id bigint, links bigint, root bigint"
    verified = block_pairs.select("left_sets", "right_sets").mapInArrow(
        verify_pairs, schema
    )
    return verified.union(_find_clique_links(members.filter("is_clique")))


def _find_clique_links(members: DataFrame) -> DataFrame:
    """Return the links within clique families, where every pair of sets is linked."""
    totals = members.groupBy("family").agg(
        F.sum("copies").alias("documents"), F.min("doc_id").alias("root")
    )
    joined = SkewAwareLookup(totals, ["family"], "documents").join(members)
    return joined.select(
        "doc_id", (col("documents") - col("copies")).alias("links"), "root"
    )


def _assign_components(links: DataFrame) -> DataFrame:
    """Return ``doc_id``, total ``links`` and ``component_id`` for each linked set."""
    labels = materialize(
        connected_components(links.select("doc_id", "root").toDF("left", "right"))
    )
    component_ids = labels.groupBy("component").agg(
        F.min("node").alias("component_id"), count("*").alias("sets")
    )
    node_components = SkewAwareLookup(component_ids, ["component"], "sets").join(labels)
    totals = links.groupBy("doc_id").agg(F.sum("links").alias("links"))
    return totals.join(
        node_components.select(col("node").alias("doc_id"), "component_id"), "doc_id"
    )
