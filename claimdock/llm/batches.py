"""Stream rows through Python tasks in Arrow batches with bounded memory usage."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from claimdock.sources.frames import as_schema

CHUNK_BYTES = 2**20


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield rows as tuples, converting about ``CHUNK_BYTES`` at a time."""
    for batch in batches:
        rows_per_chunk = max(1, batch.num_rows * CHUNK_BYTES // max(batch.nbytes, 1))
        for start in range(0, batch.num_rows, rows_per_chunk):
            yield from zip(
                *map(_to_python_values, batch.slice(start, rows_per_chunk).columns)
            )
            # Otherwise Arrow's allocator retains its peak memory for the lifetime of the worker.
            pa.default_memory_pool().release_unused()


def _to_python_values(column: pa.Array) -> list:
    """Convert an Arrow array to a list, replacing invalid UTF-8 in Spark strings with U+FFFD."""
    if pa.types.is_string(column.type):
        raw_values = _to_python_values(column.cast(pa.binary()))
        return [
            None if value is None else value.decode(errors="replace")
            for value in raw_values
        ]
    if column.null_count or pa.types.is_nested(column.type):
        return column.to_pylist()
    return column.to_numpy(zero_copy_only=False).tolist()


def iter_text_chunks(
    rows: Iterable[tuple], size: int = CHUNK_BYTES
) -> Iterator[tuple[tuple, ...]]:
    """Yield columnar chunks of about ``size`` characters. Each row's last field must be text."""
    chunk, buffered_size = [], 0
    for row in rows:
        chunk.append(row)
        buffered_size += len(row[-1]) + 64
        if buffered_size >= size:
            yield tuple(zip(*chunk))
            chunk, buffered_size = [], 0
    if chunk:
        yield tuple(zip(*chunk))


def map_rows(
    df: DataFrame,
    func: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema: str,
    rows_per_batch: int = 4096,
) -> DataFrame:
    """Apply a function to each partition's iterator of row tuples using ``mapInArrow``."""
    result_schema = as_schema(schema)
    arrow_schema = to_arrow_schema(result_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for results in batched(func(iter_rows(batches)), rows_per_batch):
            yield pa.record_batch(list(map(list, zip(*results))), schema=arrow_schema)

    return df.mapInArrow(process_batches, result_schema)


def map_groups(
    df: DataFrame,
    key_columns: Sequence[str],
    func: Callable[[tuple, Iterator[tuple]], Iterable[tuple]],
    schema: str,
    order: Sequence[Column | str] = (),
    rows_per_batch: int = 4096,
) -> DataFrame:
    """Call a function with each group's key and an iterator of non-key values sorted by ``order``.

    Unlike ``applyInArrow``, this packs many small groups into one batch.
    """
    num_keys = len(key_columns)

    def process_groups(sorted_rows: Iterator[tuple]) -> Iterator[tuple]:
        for key, group in groupby(sorted_rows, lambda row: row[:num_keys]):
            yield from func(key, (row[num_keys:] for row in group))

    keyed_df = df.select(
        *key_columns, *[name for name in df.columns if name not in key_columns]
    )
    sorted_df = keyed_df.repartition(*key_columns).sortWithinPartitions(
        *key_columns, *order
    )
    return map_rows(sorted_df, process_groups, schema, rows_per_batch)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    is_run_start = np.ones(len(values), dtype=bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted distinct keys and their total counts. The stable sort merges presorted runs."""
    order = np.argsort(keys, kind="stable")
    starts = run_starts(keys[order])
    return keys[order[starts]], np.add.reduceat(counts[order], starts)
