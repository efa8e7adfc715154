"""Per-document counts of shingles that occur in no other document.

This is the only step of the similarity join that processes shingles from all documents, so they are
shuffled as packed arrays at twelve bytes per shingle, one array per text chunk and bucket. Each
chunk emits, and each bucket retains, at most two occurrences of a shingle, so even a hot key present
in every document cannot exhaust a task's memory.
"""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from claimdock.llm.batches import (
    CHUNK_BYTES,
    iter_rows,
    run_starts,
    sum_by_key,
    iter_text_chunks,
)
from claimdock.llm.words import splitmix64_mix, shingle_sets

SHINGLES_PER_BUCKET = 500_000
BATCHES_PER_MERGE = 50

_PACKED = "bucket bigint, doc_ids array<bigint>, numbers array<int>"


def count_unshared_shingles(
    texts: DataFrame, width: int, share: float, total: int
) -> DataFrame:
    """Return ``doc_id`` and ``lone``, a lower bound on the document's unshared shingle count.

    Documents with a count of 0 are omitted. Only the fraction ``share`` of the hash space is
    sampled, and hashes are truncated. Both can only lower the count. ``total`` is the combined
    size of all shingle sets.
    """
    num_buckets = int(total * share) // SHINGLES_PER_BUCKET + 1
    max_hash = int(min(share, 1) * 2**64) - 2**63 - 1

    def to_shingle_buckets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for doc_ids, chunk in iter_text_chunks(iter_rows(batches), 2 * CHUNK_BYTES):
            samples = [
                hashes[: hashes.searchsorted(max_hash, "right")]
                for hashes in shingle_sets(chunk, width)
            ]
            shingle_doc_ids = np.repeat(doc_ids, [len(hashes) for hashes in samples])
            shingles = np.concatenate(samples)
            keys = (shingles >> 32) % num_buckets << 32 | shingles & 0xFFFFFFFF
            shingle_doc_ids, keys = _keep_two_per_key(shingle_doc_ids, keys)
            yield _pack(keys >> 32, shingle_doc_ids, keys)

    def to_document_buckets(
        bucket: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        entries = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int32)
        for batches in batched(bucket, BATCHES_PER_MERGE):
            new_entries = _unpack(pa.Table.from_batches(batches))
            entries = _keep_two_per_key(*map(np.concatenate, zip(entries, new_entries)))
        shingle_doc_ids, shingles = entries
        starts = run_starts(shingles)
        unshared_indices = starts[np.diff(starts, append=len(shingles)) == 1]
        doc_ids, counts = np.unique(
            shingle_doc_ids[unshared_indices], return_counts=True
        )
        doc_buckets = (
            splitmix64_mix(doc_ids.view(np.uint64)).view(np.int64) % num_buckets
        )
        order = np.argsort(doc_buckets, kind="stable")
        yield _pack(doc_buckets[order], doc_ids[order], counts[order])

    def sum_counts(bucket: pa.Table) -> pa.Table:
        doc_ids, counts = sum_by_key(*_unpack(bucket))
        return pa.table({"doc_id": doc_ids, "lone": counts.astype(np.int64)})

    by_shingle = texts.mapInArrow(to_shingle_buckets, _PACKED).groupBy("bucket")
    by_document = by_shingle.applyInArrow(to_document_buckets, _PACKED).groupBy(
        "bucket"
    )
    return by_document.applyInArrow(sum_counts, "doc_id bigint, lone bigint")


def _keep_two_per_key(
    doc_ids: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort entries by key and keep at most two per key, which is enough to detect a shared key."""
    order = np.argsort(keys)
    retained_indices = np.delete(
        order, np.flatnonzero(keys[order[2:]] == keys[order[:-2]])
    )
    return doc_ids[retained_indices], keys[retained_indices]


def _pack(
    buckets: np.ndarray, doc_ids: np.ndarray, numbers: np.ndarray
) -> pa.RecordBatch:
    """Pack entries sorted by bucket into one row per bucket, truncating ``numbers`` to 32 bits."""
    starts = run_starts(buckets)
    offsets = np.append(starts, len(buckets)).astype(np.int32)
    return pa.record_batch(
        {
            "bucket": buckets[starts],
            "doc_ids": pa.ListArray.from_arrays(offsets, doc_ids),
            "numbers": pa.ListArray.from_arrays(offsets, numbers.astype(np.int32)),
        }
    )


def _unpack(bucket: pa.Table) -> list[np.ndarray]:
    return [
        bucket[name].combine_chunks().flatten().to_numpy()
        for name in ("doc_ids", "numbers")
    ]
