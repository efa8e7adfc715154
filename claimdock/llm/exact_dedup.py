"""Exact document deduplication that shuffles only the texts of likely duplicates.

Every task counts its documents' fingerprints in counting quotient filters, one per shard of the
fingerprint space. Each shard's filters are merged, and only documents whose fingerprint occurs more
than once are compared byte by byte. Skew is handled too: a text that makes up a third of the corpus
takes one entry per filter, is aggregated before the shuffle, and is joined back on a salted key.
"""

import hashlib
import string
from collections.abc import Iterator
from itertools import batched

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    conv,
    count,
    explode,
    length,
    lit,
    regexp_replace,
    sequence,
    shiftright,
    struct,
    substring,
)

from claimdock.llm.batches import map_groups, map_rows, run_starts
from claimdock.llm.corpus import (
    broadcast_if_small,
    prepare_texts,
    hash_bucket,
    stored_step,
)
from claimdock.llm.quotient_filter import CountingQuotientFilter
from claimdock.operators.skew import SkewAwareLookup
from claimdock.sources.scratch import materialize

FINGERPRINTS_PER_SHARD = 200_000
FILTERS_PER_MERGE = 1024
COPIES_PER_SALT = 100

_WHITE_SPACE = string.whitespace.encode()


@stored_step
def find_exact_copies(docs: DataFrame, fingerprint_bits: int = 56) -> DataFrame:
    """Group documents whose texts are identical after removing all ASCII whitespace.

    Each group keeps the document with the most code points, breaking ties by smallest id. The
    result does not depend on ``fingerprint_bits`` (1 to 60): fewer bits only cause more texts to be
    compared.

    Null, empty and blank texts are all equal. Texts are never truncated. Rows with a null
    ``doc_id`` are dropped, and rows with the same ``doc_id`` are deduplicated by keeping the
    maximum text. Other columns are ignored, and empty input returns no rows.

    Returns:
        One row per document with ``doc_id``, ``keep_id``, ``group_size``, ``kept``, and
        ``text_sha256``, the hex digest of the text without whitespace.
    """
    if not 1 <= fingerprint_bits <= 60:
        raise ValueError("fingerprint_bits must be from 1 to 60")
    texts = prepare_texts(docs)
    leading_bits = conv(substring("text_sha256", 1, 15), 16, 10).cast("bigint")
    digests = materialize(
        _compute_digests(texts).withColumn(
            "fingerprint", shiftright(leading_bits, 60 - fingerprint_bits)
        )
    )
    duplicate_lookup = SkewAwareLookup(
        _find_duplicate_fingerprints(digests, fingerprint_bits),
        ["fingerprint"],
        "count",
    )
    candidates = broadcast_if_small(
        duplicate_lookup.join(digests.select("doc_id", "fingerprint"))
    )
    keep_id = coalesce("keep_id", "doc_id")
    return digests.join(
        _verify_duplicate_groups(texts.join(candidates, "doc_id")), "doc_id", "left"
    ).select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (keep_id == col("doc_id")).alias("kept"),
        "text_sha256",
    )


def _compute_digests(texts: DataFrame) -> DataFrame:
    def hash_texts(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text in rows:
            yield doc_id, hashlib.sha256(text.translate(None, _WHITE_SPACE)).hexdigest()

    binary_texts = texts.select("doc_id", col("text").cast("binary"))
    return map_rows(binary_texts, hash_texts, "doc_id bigint, text_sha256 string")


def _find_duplicate_fingerprints(digests: DataFrame, bits: int) -> DataFrame:
    """Return each ``fingerprint`` that occurs more than once, with its ``count``."""
    num_shards = digests.count() // FINGERPRINTS_PER_SHARD + 1

    def build_filters(rows: Iterator[tuple]) -> Iterator[tuple]:
        for chunk in batched(rows, 5 * FINGERPRINTS_PER_SHARD):
            fingerprints = np.array(chunk).ravel()
            fingerprints = fingerprints[np.argsort(fingerprints % num_shards)]
            for shard in np.split(
                fingerprints, run_starts(fingerprints % num_shards)[1:]
            ):
                shard_filter = CountingQuotientFilter.build(
                    shard, np.ones_like(shard), bits
                )
                yield shard[0] % num_shards, shard_filter.to_bytes()

    def merge_filters(_: tuple, rows: Iterator[tuple]) -> Iterator[tuple]:
        merged = []
        for chunk in batched(rows, FILTERS_PER_MERGE):
            partial_filters = [
                CountingQuotientFilter.from_bytes(payload) for (payload,) in chunk
            ]
            merged = [CountingQuotientFilter.merge(merged + partial_filters)]
        fingerprints, counts = merged[0].entries()
        return zip(fingerprints[counts > 1].tolist(), counts[counts > 1].tolist())

    filters = map_rows(
        digests.select("fingerprint"), build_filters, "shard bigint, filter binary"
    )
    return map_groups(
        filters, ["shard"], merge_filters, "fingerprint bigint, count bigint"
    )


def _verify_duplicate_groups(candidates: DataFrame) -> DataFrame:
    """Group candidates by exact content and return each one's ``keep_id`` and ``group_size``."""
    normalized = materialize(
        candidates.select(
            "doc_id",
            "fingerprint",
            ceil(col("count") / COPIES_PER_SALT).cast("int").alias("salts"),
            regexp_replace("text", r"[\x20\x09-\x0D]+", "").alias("content"),
            struct((-length("text")).alias("shortness"), "doc_id").alias("rank"),
        )
    )
    salted_groups = (
        normalized.groupBy("fingerprint", "salts", "content")
        .agg(F.min("rank")["doc_id"].alias("keep_id"), count("*").alias("group_size"))
        .withColumn("salt", explode(sequence(lit(0), col("salts") - 1)))
    )
    return (
        normalized.withColumn("salt", hash_bucket("doc_id", col("salts")))
        .join(salted_groups, ["fingerprint", "salt", "content"])
        .select("doc_id", "keep_id", "group_size")
    )
