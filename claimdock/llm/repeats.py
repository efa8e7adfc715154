"""Exact detection and removal of long duplicate byte substrings in a corpus.

No global suffix array is built. Texts are split into segments around anchors (see
:mod:`claimdock.llm.suffix_array`), and the segments are first shuffled as hashes. Bytes are fetched
only for repeated anchors, once per distinct segment regardless of its number of copies. A separate
suffix array is then built for each anchor's segments. If a skewed anchor has too many segments for
one task (e.g. a line shared by a third of the corpus), they are searched recursively as a separate
corpus, using longer anchors to split them into smaller groups.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    inline,
    isnotnull,
    lit,
    monotonically_increasing_id,
    sequence,
    struct,
)

from claimdock.llm.batches import (
    map_groups,
    map_rows,
    iter_rows,
    run_starts,
    iter_text_chunks,
)
from claimdock.llm.corpus import prepare_texts, stored_step
from claimdock.llm.suffix_array import Segment, SuffixArray, cut_segments
from claimdock.operators.skew import SkewAwareLookup
from claimdock.sources.scratch import materialize

SEGMENTS_PER_SUFFIX_ARRAY = 2_000
BYTES_PER_CUT = 2**16
# Anchor lengths as fractions of min_length. A full-length anchor has only one distinct segment.
ANCHOR_SHARES = (0.16, 0.8, 1.0)


class _OutputSpec(NamedTuple):
    """Row generator and schema for a suffix array. Rows begin with ``text_id`` and ``start``."""

    rows: Callable[[SuffixArray], Iterator[tuple]]
    schema: str


def find_repeat_pieces(texts: DataFrame, min_length: int) -> DataFrame:
    """Return all occurrences of the repeats that are maximal within their segments.

    Each row has ``text_id``, ``start``, ``length`` and ``piece``, a hash of the repeated bytes.
    :mod:`claimdock.llm.repeat_groups` merges the pieces.
    """
    schema = "text_id bigint, start bigint, length bigint, piece string"
    return _search_repeats(
        texts, min_length, ANCHOR_SHARES, _OutputSpec(_iter_occurrences, schema)
    )


def remove_repeats(docs: DataFrame, min_length: int = 200) -> DataFrame:
    """Remove every byte covered by a duplicate substring of at least ``min_length`` bytes.

    Texts are compared as UTF-8 bytes. All occurrences are removed, including overlapping ones and
    those within one document; repeats never cross document boundaries. Null texts are treated as
    empty, texts shorter than ``min_length`` are unchanged, and long texts are never truncated.
    Rows with a null ``doc_id`` are dropped, and rows sharing a ``doc_id`` are deduplicated by
    taking the maximum text. Other columns are ignored. Empty input produces empty output.

    Returns:
        One row per document with ``doc_id``, ``n_bytes``, the sorted ``removed`` spans (``start``
        and ``end``), and the ``kept`` bytes, which are binary as removal may split a character.
    """
    texts = as_byte_texts(docs)
    report = _OutputSpec(_covered_spans, "text_id bigint, start bigint, length bigint")
    spans = _search_repeats(texts, min_length, ANCHOR_SHARES, report)

    def remove_spans(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text, starts, lengths in rows:
            removed = _merge_spans(zip(starts or (), lengths or ()))
            bounds = [0, *(bound for span in removed for bound in span), len(text)]
            kept_bytes = b"".join(
                text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
            )
            yield doc_id, len(text), removed, kept_bytes

    return map_rows(
        texts.drop("copies").join(
            collect_by_text(spans, "start", "length"), "text_id", "left"
        ),
        remove_spans,
        """doc_id bigint, n_bytes bigint, removed array<struct<start bigint, end bigint>>,
        kept binary""",
        rows_per_batch=512,
    )


def as_byte_texts(docs: DataFrame) -> DataFrame:
    """Convert documents to the search schema: ``text_id``, ``copies`` (1) and binary ``text``."""
    return prepare_texts(docs).select(
        col("doc_id").alias("text_id"),
        lit(1).cast("bigint").alias("copies"),
        col("text").cast("binary"),
    )


def collect_by_text(rows: DataFrame, *names: str) -> DataFrame:
    """Collect columns into aligned arrays per ``text_id``. Array size is bounded by the text."""
    grouped = rows.groupBy("text_id").agg(collect_list(struct(*names)).alias("entries"))
    return grouped.select(
        "text_id", *[col("entries")[name].alias(name) for name in names]
    )


@stored_step
def _search_repeats(
    texts: DataFrame,
    min_length: int,
    anchor_shares: Sequence[float],
    report: _OutputSpec,
) -> DataFrame:
    """Find repeats and return the rows ``report`` defines, counting each text ``copies`` times."""
    if min_length < 1:
        raise ValueError("min_length must be at least 1")
    share, *remaining_shares = anchor_shares
    locations = _locate_repeated_anchors(
        texts, min_length, max(1, round(share * min_length))
    )
    # Any location of a segment yields the same bytes; all fields come from the same location.
    first_location = [
        F.first(name).alias(name) for name in ("text_id", "start", "length", "anchor")
    ]
    distinct_segments = materialize(
        locations.groupBy("key", "digest")
        .agg(F.sum("copies").alias("copies"), *first_location)
        .withColumn("segment_id", monotonically_increasing_id())
    )
    is_skewed = (
        col("count") > SEGMENTS_PER_SUFFIX_ARRAY if remaining_shares else lit(False)
    )
    skewed_keys = SkewAwareLookup(
        distinct_segments.groupBy("key").count(), ["key"], "count", only=is_skewed
    )
    segment_locations = skewed_keys.join(distinct_segments, "left").withColumn(
        "is_crowded", isnotnull("count")
    )
    segments = materialize(_with_segment_text(segment_locations, texts))

    matches = map_groups(
        segments.filter("NOT is_crowded").select("key", *Segment._fields),
        ["key"],
        lambda _, rows: report.rows(
            SuffixArray([Segment(*row) for row in rows], min_length)
        ),
        report.schema,
    )
    if not skewed_keys.values.isEmpty():
        skewed_segments = segments.filter("is_crowded").withColumnRenamed(
            "segment_id", "text_id"
        )
        skewed_texts = skewed_segments.select(texts.columns)
        matches = matches.union(
            _search_repeats(skewed_texts, min_length, remaining_shares, report)
        )
    return _expand_to_all_locations(matches, distinct_segments, locations, min_length)


@stored_step
def _locate_repeated_anchors(
    texts: DataFrame, min_length: int, anchor_length: int
) -> DataFrame:
    """Return the location, anchor hash and segment hash of each segment with a repeated anchor.

    Periodic text yields the same segment once per period. Each such run is collapsed into one row,
    with the repetition count in ``times``.
    """

    def split_texts(rows: Iterator[tuple]) -> Iterator[tuple]:
        """Split long texts into overlapping slices so each window appears exactly once."""
        for text_id, copies, text in rows:
            for start in range(0, len(text) - min_length + 1, BYTES_PER_CUT):
                yield text_id, copies, start, text[
                    start : start + BYTES_PER_CUT + min_length - 1
                ]

    def hash_spans(chunk: Sequence[bytes], *spans: np.ndarray) -> np.ndarray:
        substrings = (
            chunk[idx][start:end] for idx, start, end in np.transpose(spans).tolist()
        )
        return np.fromiter(map(xxhash.xxh3_64_intdigest, substrings), np.uint64).view(
            np.int64
        )

    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for *metadata, chunk in iter_text_chunks(
            split_texts(iter_rows(batches)), BYTES_PER_CUT
        ):
            text_idx, starts, lengths, anchors = cut_segments(
                chunk, min_length, anchor_length
            )
            text_ids, copies, offsets = np.array(metadata)[:, text_idx]
            keys = hash_spans(
                chunk, text_idx, starts + anchors, starts + anchors + anchor_length
            )
            digests = hash_spans(chunk, text_idx, starts, starts + lengths)
            run_idx = np.union1d(run_starts(digests), run_starts(text_idx))
            times = np.diff(run_idx, append=len(digests))
            cols = np.stack(
                [keys, digests, text_ids, offsets + starts, lengths, anchors]
            )
            yield pa.record_batch(
                [*cols[:, run_idx], times, copies[run_idx] * times], names=names
            )

    names = ["key", "digest", "text_id", "start", "length", "anchor", "times", "copies"]
    locations = materialize(
        texts.mapInArrow(segment_batches, ", ".join(f"{name} bigint" for name in names))
    )
    anchors = locations.groupBy("key").agg(F.sum("copies").alias("occurrences"))
    repeated = SkewAwareLookup(
        anchors, ["key"], "occurrences", only=col("occurrences") > 1
    )
    return repeated.join(locations).drop("occurrences")


def _with_segment_text(segment_locations: DataFrame, texts: DataFrame) -> DataFrame:
    """Replace each segment's location columns with its ``text``."""

    def extract_segments(rows: Iterator[tuple]) -> Iterator[tuple]:
        for text, *arrays in rows:
            for start, length, *fields in zip(*arrays):
                yield *fields, text[start : start + length]

    fields = ("key", "is_crowded", "segment_id", "copies", "anchor")
    segments_by_text = collect_by_text(segment_locations, "start", "length", *fields)
    return map_rows(
        texts.drop("copies").join(segments_by_text, "text_id").drop("text_id"),
        extract_segments,
        "key bigint, is_crowded boolean, segment_id bigint, copies bigint, anchor int, text binary",
    )


def _expand_to_all_locations(
    matches: DataFrame,
    distinct_segments: DataFrame,
    locations: DataFrame,
    min_length: int,
) -> DataFrame:
    """Expand each distinct segment's matches to every location where the segment occurs."""
    matches_by_segment = matches.groupBy(col("text_id").alias("segment_id")).agg(
        collect_list(struct(matches.columns[1:])).alias("findings")
    )
    segment_keys = distinct_segments.select("segment_id", "key", "digest", "copies")
    match_lookup = SkewAwareLookup(
        segment_keys.join(matches_by_segment, "segment_id", "left"),
        ["key", "digest"],
        "copies",
        only=isnotnull("findings"),
    )
    period = col("length") - min_length + 1
    segment_starts = sequence(
        "start", col("start") + (col("times") - 1) * period, period
    )
    return (
        match_lookup.join(locations.drop("copies"))
        .select("text_id", explode(segment_starts).alias("origin"), "findings")
        .select("text_id", "origin", inline("findings"))
        .withColumn("start", col("origin") + col("start"))
        .drop("origin")
    )


def _iter_occurrences(array: SuffixArray) -> Iterator[tuple]:
    for length, first, end in array.maximal_repeats():
        piece_hash = xxhash.xxh3_128_hexdigest(array.suffixes[first][0][:length])
        for segment_id, start in {suffix[1:3] for suffix in array.suffixes[first:end]}:
            yield segment_id, start, length, piece_hash


def _covered_spans(array: SuffixArray) -> Iterator[tuple]:
    """Yield each segment's merged repeat spans, which take far fewer rows than the occurrences."""
    max_lengths = [0] * len(array.suffixes)
    for length, first, end in reversed(list(array.maximal_repeats())):
        max_lengths[first:end] = [length] * (end - first)
    spans_by_segment: dict[int, list] = {}
    for (_, segment_id, start, _), length in zip(array.suffixes, max_lengths):
        if length:
            spans_by_segment.setdefault(segment_id, []).append((start, length))
    for segment_id, segment_spans in spans_by_segment.items():
        for start, end in _merge_spans(segment_spans):
            yield segment_id, start, end - start


def _merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent ``(start, length)`` spans into ``(start, end)`` intervals."""
    merged: list[tuple[int, int]] = []
    for start, length in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], start + length)
        else:
            merged.append((start, start + length))
    return merged
