"""Streaming extract, quarantine and load of landed records.

Late data is always accepted, so none of these jobs has a watermark. Rows are ranked by landing
time and then by content, which makes every result independent of arrival order and batch size.
Each table records its last batch id, so writes are idempotent if a batch is retried on restart.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull, lit, struct
from pyspark.sql.streaming import DataStreamWriter

from claimdock.concurrency import concurrently
from claimdock.entities import DEFAULT_SOURCE_SYSTEM, KEY, Entity
from claimdock.functions.hashing import alternate_key
from claimdock.operators.extract import convert_fields, typed_rows, with_alternate_key
from claimdock.operators.load import (
    UNCHANGED,
    change_code,
    find_foreign_keyed_rows,
    join_stored_rows,
)
from claimdock.operators.skew import SkewAwareLookup
from claimdock.operators.stage import hold_reason, is_valid, with_row_hash
from claimdock.plans.bulk import KEY_TAKEN
from claimdock.plans.layers import Layers
from claimdock.plans.phases import store_classified, upsert_changes
from claimdock.runs import Run, utc_now
from claimdock.sources.location import Location
from claimdock.sources.scratch import intermediates, materialized
from claimdock.sources.table import Table
from claimdock.streaming.source import write_batches


class StreamingDeduplicator:
    """Deduplicates a stream into a table of distinct typed rows."""

    def __init__(
        self,
        location: Location,
        entity: Entity,
        source_system: str = DEFAULT_SOURCE_SYSTEM,
    ) -> None:
        self.entity = entity
        self.source_system = source_system
        self.table = Table(location, entity.schema_of(KEY, *entity.columns, "row_hash"))

    def writer(self, landed_df: DataFrame) -> DataStreamWriter:
        """Return a writer that appends previously unseen rows from a stream of landed records."""
        deduped_df = (
            typed_rows(landed_df, self.entity)
            .select(*self.entity.columns)
            .dropDuplicates()
        )
        hashed_df = with_row_hash(
            _keyed(deduped_df, self.entity, self.source_system), self.entity
        )
        return write_batches(hashed_df, self._append)

    def _append(self, batch_df: DataFrame, batch_id: str) -> None:
        if self.table.has_batch(batch_id):
            # Force evaluation: the stream only commits its state for batches that are computed.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.table.append(batch_df, batch_id=batch_id)


class StreamingQuarantine:
    """Maintains a table of the records whose latest version is missing a required value.

    The streaming state also keeps the latest version of released records, so that an older,
    late-arriving row cannot quarantine them again.
    """

    def __init__(
        self,
        location: Location,
        entity: Entity,
        source_system: str = DEFAULT_SOURCE_SYSTEM,
    ) -> None:
        self.entity = entity
        self.source_system = source_system
        schema = entity.schema_of(KEY, *entity.columns, "hold_reason")
        self.table = Table(location, schema.add("landed_at", "timestamp_ntz"))

    def start_from(self, hold_df: DataFrame) -> None:
        """Revalidate an existing quarantine to seed the table. Any arrival supersedes its rows."""
        initial_df = hold_df.withColumn("landed_at", lit(None).cast("timestamp_ntz"))
        self.table.replace(self._invalid(initial_df))

    def writer(self, landed_df: DataFrame) -> DataStreamWriter:
        """Return a writer that updates the quarantine from a stream of landed records."""
        latest_df = _get_latest_arrivals(
            typed_rows(landed_df, self.entity), self.entity, self.source_system
        )
        return write_batches(latest_df, self._apply).outputMode("update")

    def _apply(self, batch_df: DataFrame, batch_id: str) -> None:
        """Overwrite the table, unless the batch neither quarantines nor releases any record."""
        with materialized(batch_df) as updates_df:
            quarantined_df = self.table.read()
            invalid_df = self._invalid(updates_df)
            if (
                invalid_df.isEmpty()
                and quarantined_df.join(updates_df, KEY, "left_semi").isEmpty()
            ):
                return
            unchanged_df = quarantined_df.join(updates_df, KEY, "left_anti")
            self.table.replace(unchanged_df.unionByName(invalid_df), batch_id=batch_id)

    def _invalid(self, df: DataFrame) -> DataFrame:
        invalid_df = df.filter(~is_valid(self.entity))
        with_reason_df = invalid_df.withColumn("hold_reason", hold_reason(self.entity))
        return with_reason_df.select(*self.table.schema.names)


class StreamingWarehouse:
    """Upserts a stream into a warehouse table and writes rejected rows to a separate table.

    Each row has a ``landed_at`` timestamp, and only a later arrival overwrites it. The warehouse
    therefore holds all state and the stream is stateless. The stream must be its only writer.
    """

    def __init__(
        self,
        location: Location,
        entity: Entity,
        source_system: str = DEFAULT_SOURCE_SYSTEM,
    ) -> None:
        self.entity = entity.requiring_all_that_must_be_filled()
        self.source_system = source_system
        self.table = Layers(
            location, entity, extra_columns="landed_at timestamp_ntz"
        ).dw
        self.set_aside = Table(
            location / "set_aside", entity.source_schema.add("reason", "string")
        )
        self._taken_keys = Table(
            location / "taken_keys", entity.schema_of(*entity.natural_key)
        )

    def writer(
        self, landed_df: DataFrame, run_id: int | None = None
    ) -> DataStreamWriter:
        """Return a writer that upserts each micro-batch of landed records.

        Natural keys already stored under a different alternate key are looked up once, on the first
        start, so that rejections do not depend on arrival order. An existing warehouse is bucketed
        at that point to avoid shuffling it in every batch.
        """
        self.table.ensure_bucketed()
        if self.entity.unique_across_sources and not self._taken_keys.exists():
            foreign_keyed_df = find_foreign_keyed_rows(
                self.table.read(), self.entity, self.source_system
            )
            self._taken_keys.replace(
                foreign_keyed_df.select(*self.entity.natural_key).distinct()
            )
        return write_batches(landed_df, partial(self._apply, run_id=run_id))

    def _apply(self, batch_df: DataFrame, batch_id: str, run_id: int | None) -> None:
        """Process a micro-batch, reading it once and deduplicating by key before joining."""
        observation = Observation()
        conflict_count = count_if("is_taken").alias("taken")
        batch_df.persist()
        try:
            with materialized(
                self._records(batch_df).observe(observation, conflict_count)
            ) as records_df:
                has_conflicts = observation.get["taken"] > 0
                writes = {
                    self.set_aside: partial(
                        self._set_aside, batch_df, records_df, has_conflicts, batch_id
                    ),
                    self.table: partial(self._upsert, records_df, run_id, batch_id),
                }
                pending_writes = [
                    write
                    for table, write in writes.items()
                    if not table.has_batch(batch_id)
                ]
                concurrently(batch_df.sparkSession, pending_writes)
        finally:
            batch_df.unpersist()

    def _records(self, batch_df: DataFrame) -> DataFrame:
        """Return the latest valid row per natural key, with a ``records`` count and ``is_taken``."""
        key_columns = list(self.entity.natural_key)
        entity = self.entity
        latest = F.max(_arrival_rank(entity, "load_date")).alias("latest")
        return (
            typed_rows(batch_df, entity)
            .filter(is_valid(entity))
            .groupBy(*key_columns)
            .agg(latest, count("*").alias("records"))
            .join(
                self._taken_keys.read().withColumn("is_taken", lit(True)),
                key_columns,
                "left",
            )
            .select("latest.*", "records", isnotnull("is_taken").alias("is_taken"))
        )

    @intermediates()
    def _set_aside(
        self,
        batch_df: DataFrame,
        records_df: DataFrame,
        has_conflicts: bool,
        batch_id: str,
    ) -> None:
        key_columns = list(self.entity.natural_key)
        is_taken = col("is_taken")
        typed_df = convert_fields(
            batch_df.select("*", struct("*").alias("_landed")), self.entity
        )
        with_reason_df = typed_df.withColumn("reason", hold_reason(self.entity))
        rejected_df = with_reason_df.dropna(subset="reason").select(
            "_landed.*", "reason"
        )
        if has_conflicts:
            lookup = SkewAwareLookup(
                records_df.select(*key_columns, "records", is_taken),
                key_columns,
                "records",
                only=is_taken,
            )
            conflicts_df = lookup.join(with_reason_df.filter(isnull("reason")))
            rejected_df = rejected_df.union(
                conflicts_df.select("_landed.*", lit(KEY_TAKEN))
            )
        self.set_aside.append(rejected_df, batch_id=batch_id)

    @intermediates()
    def _upsert(self, records_df: DataFrame, run_id: int | None, batch_id: str) -> None:
        entity = self.entity
        rank = _arrival_rank(self.entity, "landed_at")
        accepted_df = records_df.filter("NOT is_taken").withColumnRenamed(
            "landed_at", "load_date"
        )
        if num_buckets := self.table.buckets():
            # Shuffle once and reuse the partitioning for the ranking, the join and the writes.
            bucket_key = alternate_key(entity, lit(self.source_system))
            accepted_df = accepted_df.repartition(num_buckets, bucket_key)
        latest_df = _get_latest_arrivals(accepted_df, entity, self.source_system)
        code = change_code(isnull("_stored"), rank > col("_stored"))
        joined_df = join_stored_rows(latest_df, self.table.read(), entity, rank).filter(
            code != UNCHANGED
        )
        classified_df = joined_df.withColumn("data_change_code", code).drop("_stored")
        changes, counts = store_classified(
            with_row_hash(classified_df, entity), num_buckets
        )
        upsert_changes(
            self.table, changes, counts, entity, Run(run_id, utc_now()), batch_id
        )


def _keyed(df: DataFrame, entity: Entity, source_system: str) -> DataFrame:
    return with_alternate_key(
        df.withColumn("source_system", lit(source_system)), entity
    )


def _arrival_rank(entity: Entity, time: str) -> Column:
    """Return a sort key of landing time, with ties broken by field values (nulls lowest)."""
    return struct(col(time).alias("landed_at"), *entity.columns)


def _get_latest_arrivals(
    typed_df: DataFrame, entity: Entity, source_system: str
) -> DataFrame:
    """Return the highest-ranked row for each key, with its ``landed_at`` timestamp."""
    by_key = _keyed(typed_df, entity, source_system).groupBy(KEY)
    latest_df = by_key.agg(F.max(_arrival_rank(entity, "load_date")).alias("latest"))
    return latest_df.select(KEY, lit(source_system).alias("source_system"), "latest.*")
