"""A Parquet table with atomic overwrite, append and upsert.

Spark cannot update Parquet in place or overwrite a directory it is reading, so each write goes to
a new directory that is then committed to the table's manifest. A job that fails before the commit
leaves the table unchanged, and a DataFrame always sees the snapshot it was read from.

If two jobs write to a table concurrently, the second to commit fails with ``WriteConflictError``.
"""

from collections.abc import Callable, Mapping, Sequence
from contextlib import AbstractContextManager
from dataclasses import replace
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct
from pyspark.sql.types import StructType

from claimdock.concurrency import concurrently
from claimdock.sources.buckets import read_bucketed, write_bucketed
from claimdock.sources.frames import as_schema, create_local_df
from claimdock.sources.location import Location
from claimdock.sources.manifest import Manifest, Version
from claimdock.sources.scratch import intermediates, materialize

Metrics = dict[str, Any]


class Table:
    """A persistent table with a fixed schema. It reads as empty until first written.

    Args:
        location: The table's root directory.
        schema: Columns to store; extra input columns are dropped.
        key: Merge key columns for :meth:`upsert`. A key may be partly, but not entirely, null.
        id_column: A column of increasing ids, used by :meth:`last_id`.
        partition_by: Partition columns, only for tables that are always overwritten in full.
        rows_per_file: Maximum rows per file; 0 for one file per task.
        bucketed: Whether to bucket the table by ``key``, so joins on the key do not shuffle it.
            The first write sets the bucket count to its session's number of shuffle partitions.
        sort_by: Columns to sort each bucket by, enabling data skipping for filters on them.
    """

    def __init__(
        self,
        location: Location,
        schema: StructType | str,
        *,
        key: Sequence[str] = (),
        id_column: str | None = None,
        partition_by: Sequence[str] = (),
        rows_per_file: int = 0,
        bucketed: bool = False,
        sort_by: Sequence[str] = (),
    ) -> None:
        self.location = location
        self.schema = as_schema(schema).toNullable()
        self.key = list(key)
        self.id_column = id_column
        self.partition_by = list(partition_by)
        self.rows_per_file = rows_per_file
        self.bucketed = bucketed
        self.sort_by = list(sort_by)
        self._manifest = Manifest(location / "versions")

    def read(self) -> DataFrame:
        """Read the current snapshot of the table."""
        version = self._manifest.current()
        base_df = self._scan(version.base, version.buckets)
        if not version.updates:
            return base_df
        return self._overwritten(base_df, self._scan(version.updates, version.buckets))

    def pinned(self) -> AbstractContextManager[None]:
        """Pin the current snapshot within the block. Writes fail if another job commits first."""
        return self._manifest.pinned()

    def exists(self) -> bool:
        """Return whether the table has ever been written."""
        return self._manifest.current().number > 0

    def is_blank(self) -> bool:
        """Return whether the table is known to be empty, without running a Spark job."""
        return not self._manifest.current().folders

    def count(self) -> int:
        """Return the row count. Only externally written or upserted data requires a scan."""
        version = self._manifest.current()
        if version.rows is None and version.folders:
            return self.read().count()
        return version.rows or 0

    def last_id(self) -> int:
        """Return the maximum id, or 0. Only externally written data requires a scan."""
        version = self._manifest.current()
        if version.last_id is None and version.folders:
            (max_id,) = self._scan(version.folders).agg(F.max(self.id_column)).head()
            version = replace(version, last_id=max_id)
            self._manifest.remember(version)
        return version.last_id or 0

    def has_batch(self, batch_id: str) -> bool:
        """Return whether this micro-batch is already committed. Only the last can be replayed."""
        return self._manifest.current().batch_id == batch_id

    def buckets(self) -> int:
        """Return the number of buckets, or 0 if the data is not bucketed."""
        return self._manifest.current().buckets

    def adopt(
        self, source: Location, buckets: int = 0, rows: int | None = None
    ) -> None:
        """Register existing Parquet data as the table's content. It is never copied or modified.

        Data inside the table's own directory may already be bucketed by its key into ``buckets``.
        ``rows`` is the row count, if the caller knows it.
        """
        folder = source.path.removeprefix(f"{self.location}/")
        version_number = self._manifest.current().number
        self._publish(
            Version(version_number, base=[folder], buckets=buckets, rows=rows)
        )

    def clear(self) -> None:
        """Truncate the table, creating it if it does not exist."""
        self._publish(Version(self._manifest.current().number))

    def replace(
        self,
        rows: DataFrame,
        measure: Mapping[str, Column] | None = None,
        *,
        check: Callable[[Metrics], None] | None = None,
        batch_id: str | None = None,
    ) -> Metrics:
        """Overwrite the table and return the write metrics.

        Args:
            rows: The new content.
            measure: Aggregate metrics to collect during the write. ``rows`` is always counted.
            check: Validates the metrics before the commit; raising leaves the table unchanged.
            batch_id: The micro-batch that this write belongs to.
        """
        version = self._manifest.current()
        buckets = version.buckets or self._default_buckets()
        folders, metrics = self._write(rows, buckets, measure, check)
        snapshot = Version(
            version.number, base=folders, buckets=buckets, batch_id=batch_id
        )
        self._publish(
            replace(snapshot, rows=metrics["rows"], last_id=metrics.get("last_id"))
        )
        return metrics

    def append(self, rows: DataFrame, *, batch_id: str | None = None) -> int:
        """Append rows and return their count. Their keys must not already be in the table."""
        return self.upsert(None, new=rows, batch_id=batch_id)

    def upsert(
        self,
        rows: DataFrame | None,
        *,
        new: DataFrame | None = None,
        batch_id: str | None = None,
        rereadable: bool = False,
    ) -> int:
        """Upsert ``rows``, which must be unique by key, and append ``new`` in a single commit.

        This is merge-on-read: base data is not rewritten. Upserted rows are kept in one updates
        directory that readers apply until :meth:`compact` merges it. Returns the input row count.

        Merging ``rows`` into that directory reads them twice, so they are first materialized in
        scratch space unless they are ``rereadable``: stored or literal data that is deterministic.
        """
        version = self._manifest.current()
        if not version.folders:
            version = replace(
                version, rows=0, buckets=version.buckets or self._default_buckets()
            )
        write = partial(self._write, buckets=version.buckets)
        writes = [
            partial(write, new),
            partial(write, rows, over=version.updates, rereadable=rereadable),
        ]
        (added, new_stats), (updates, upsert_stats) = concurrently(
            self.location.spark, writes
        )
        version = version.advanced(
            [new_stats.get("last_id"), upsert_stats.get("last_id")], batch_id
        )
        row_count = (
            None
            if updates or version.rows is None
            else version.rows + new_stats["rows"]
        )
        updates = updates or version.updates
        self._publish(
            replace(version, base=version.base + added, updates=updates, rows=row_count)
        )
        return new_stats["rows"] + upsert_stats["rows"]

    def compact(self, buckets: int | None = None) -> None:
        """Rewrite the table into a single directory, keeping the bucket count by default."""
        version = self._manifest.current()
        buckets = buckets or version.buckets or self._default_buckets()
        folders, metrics = self._write(self.read(), buckets)
        version = replace(version, rows=metrics["rows"], last_id=metrics.get("last_id"))
        self._publish(replace(version, base=folders, updates=[], buckets=buckets))

    def ensure_bucketed(self) -> None:
        """Bucket externally written data, shuffling once now instead of on every later load."""
        if not self.is_blank() and not self._manifest.current().buckets:
            self.compact()

    def unused_folders(self) -> list[Location]:
        """List directories left by old versions and aborted writes, for retention cleanup."""
        referenced = {
            name.partition("/")[0] for name in self._manifest.current().folders
        }
        referenced.add(self._manifest.folder.name)
        return [
            child for child in self.location.children() if child.name not in referenced
        ]

    def _default_buckets(self) -> int:
        shuffle_partitions = self.location.spark.conf.get(
            "spark.sql.shuffle.partitions"
        )
        return int(shuffle_partitions) if self.bucketed else 0

    def _scan(self, folders: Sequence[str], buckets: int = 0) -> DataFrame:
        spark = self.location.spark
        if not folders:
            return create_local_df(spark, [], self.schema)
        if buckets:
            return read_bucketed(self.location, folders, self.schema, self.key, buckets)
        patterns = [self._folder(name).pattern for name in folders]
        return spark.read.schema(self.schema).parquet(*patterns)

    def _folder(self, name: str) -> Location:
        return (
            Location(self.location.spark, name)
            if ":/" in name
            else self.location / name
        )

    def _overwritten(self, rows: DataFrame, updates_df: DataFrame) -> DataFrame:
        return self._untouched(rows, updates_df).union(updates_df)

    def _untouched(self, rows: DataFrame, updates_df: DataFrame) -> DataFrame:
        join_key = struct(*self.key) if len(self.key) > 1 else col(*self.key)
        updated_keys_df = updates_df.select(join_key.alias("_newer"))
        return rows.join(updated_keys_df, join_key == col("_newer"), "left_anti")

    def _write(
        self,
        rows: DataFrame | None,
        buckets: int,
        measure: Mapping[str, Column] | None = None,
        check: Callable[[Metrics], None] | None = None,
        over: Sequence[str] = (),
        rereadable: bool = False,
    ) -> tuple[list[str], Metrics]:
        """Write an uncommitted directory. Return its name (omitted for empty input) and metrics.

        Rows from the directories in ``over`` are carried over unless ``rows`` has the same key.
        """
        if rows is None:
            return [], {"rows": 0}
        if missing_columns := set(self.schema.names) - set(rows.columns):
            raise ValueError(
                f"rows for {self.location} lack {', '.join(sorted(missing_columns))}"
            )
        aggregates = {"rows": F.count("*"), **(measure or {})}
        if self.id_column:
            aggregates["last_id"] = F.max(self.id_column)
        needs_copy = bool(over) and not rereadable
        # Observe after repartitioning, because Spark drops metrics upstream of an empty shuffle.
        observation = Observation()
        source_df = rows if needs_copy else self._dealt(rows, buckets)
        rows = source_df.observe(
            observation, *[c.alias(name) for name, c in aggregates.items()]
        )
        rows = rows.to(self.schema)
        folder = self.location.new_child("data")
        try:
            with intermediates():
                if needs_copy:
                    rows = source_df = self._dealt(materialize(rows), buckets)
                if over:
                    # Put the observed rows first in the union so that the write runs in the session
                    # waiting for the metrics. A micro-batch has its own session.
                    rows = rows.union(
                        self._untouched(self._scan(over, buckets), source_df)
                    )
                self._save(rows, folder, buckets)
            if check:
                check(observation.get)
        except Exception:
            folder.discard()
            raise
        return [folder.name] if observation.get["rows"] else [], observation.get

    def _dealt(self, rows: DataFrame, buckets: int) -> DataFrame:
        return rows.repartition(buckets, *self.key) if buckets else rows

    def _save(self, rows: DataFrame, folder: Location, buckets: int) -> None:
        if buckets:
            write_bucketed(
                rows,
                folder,
                self.key,
                buckets,
                self.rows_per_file,
                sort_by=self.sort_by,
            )
        else:
            writer = rows.write.option("maxRecordsPerFile", self.rows_per_file)
            writer.parquet(folder.path, partitionBy=self.partition_by)

    def _publish(self, version: Version) -> None:
        self._manifest.publish(replace(version, schema=self.schema.simpleString()))
