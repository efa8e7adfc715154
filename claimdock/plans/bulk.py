"""Bulk jobs that load a feed's full history, rejecting individual records instead of failing."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit, when

from claimdock.concurrency import concurrently
from claimdock.entities import DEFAULT_SOURCE_SYSTEM, KEY, Entity
from claimdock.errors import UniqueKeyError
from claimdock.functions.text import exceeds_max_width
from claimdock.functions.values import landed_on
from claimdock.operators.checks import find_duplicate_keys
from claimdock.operators.extract import add_source_metadata, with_alternate_key
from claimdock.operators.load import (
    NEW,
    UNCHANGED,
    classify_by_value,
    find_foreign_keyed_rows,
    inserted_rows,
)
from claimdock.operators.stage import (
    hold_reason,
    is_valid,
    quarantine_rows,
    validate,
    with_row_hash,
)
from claimdock.operators.versions import deduplicate_deliveries, conflicting_rows
from claimdock.plans.layers import Layers
from claimdock.plans.phases import store_classified, upsert_changes
from claimdock.runs import Run
from claimdock.sources.scratch import materialize
from claimdock.sources.table import Table

CONFLICT = "differing rows in one delivery"
KEY_TOO_WIDE = "natural key too wide"
KEY_TAKEN = "natural key stored under another key"

HISTORY_COLUMNS = "first_delivery date, last_delivery date, valid_versions bigint"
ACTION_COLUMN = "action string"


def rejected_rows_table(layers: Layers) -> Table:
    """Return the table of rows rejected by the latest bulk job, each with its ``reason``."""
    schema = layers.entity.schema_of(*layers.entity.columns).add("delivery", "date")
    return Table(layers.location / "set_aside", schema.add("reason", "string"))


def rebuild_warehouse(
    feed: DataFrame,
    layers: Layers,
    run: Run,
    source_system: str = DEFAULT_SOURCE_SYSTEM,
) -> None:
    """Rebuild the warehouse and quarantine tables from the feed's full history.

    The warehouse gets each record's latest valid version, plus ``HISTORY_COLUMNS`` if its schema
    includes them. Records whose latest version is invalid are quarantined, and conflicting rows
    are rejected. Surrogate keys are reassigned from 1. Column widths are not validated, but
    ``UniqueKeyError`` is raised if two records would share an alternate key.
    """
    entity = layers.entity.requiring_all_that_must_be_filled()
    history = _build_history(feed, entity, run, source_system)
    latest = history.filter("is_last")
    latest_valid = history.filter("delivery = last_delivery")
    may_collide = entity.key_width or entity.keys_can_collide
    if may_collide and (duplicate_count := find_duplicate_keys(latest, [KEY]).count()):
        raise UniqueKeyError(f"{duplicate_count} keys would belong to several records")
    current = with_row_hash(latest_valid, entity)
    writes = [
        lambda: layers.dw.replace(inserted_rows(current, entity, run, after=0)),
        lambda: layers.hold.replace(
            quarantine_rows(validate(latest, entity), entity, run.now)
        ),
        lambda: rejected_rows_table(layers).replace(
            _find_conflicting_rows(feed, history, entity)
        ),
    ]
    with layers.exclusive():
        concurrently(feed.sparkSession, writes)


def merge_by_value(
    feed: DataFrame,
    layers: Layers,
    run: Run,
    source_system: str = DEFAULT_SOURCE_SYSTEM,
) -> None:
    """Upsert each record's latest valid version, comparing column values instead of row hashes.

    This detects changes even when row hashes are missing, stale or ambiguous. Records that would
    violate a constraint are rejected and the rest are loaded. If the warehouse has
    ``ACTION_COLUMN``, it records whether each written row was ``inserted`` or ``updated``.
    """
    entity = layers.entity.requiring_all_that_must_be_filled()
    code = col("data_change_code")
    is_rejected = isnotnull("reason")
    history = _build_history(feed, entity, run, source_system)
    with layers.exclusive():
        warehouse = layers.dw.read()
        incoming = history.filter("delivery = last_delivery")
        validated = _with_reject_reason(incoming, warehouse, entity, source_system)
        classified = classify_by_value(validated, warehouse, entity)
        outcomes, counts = store_classified(
            classified.filter(is_rejected | (code != UNCHANGED))
        )

        action = when(code == NEW, "inserted").otherwise("updated")
        accepted = with_row_hash(outcomes.filter(~is_rejected), entity).withColumn(
            "action", action
        )
        rejected = outcomes.filter(is_rejected)
        writes = [
            lambda: upsert_changes(layers.dw, accepted, counts, entity, run),
            lambda: rejected_rows_table(layers).replace(
                _build_rejected_rows(feed, history, rejected, entity)
            ),
        ]
        concurrently(feed.sparkSession, writes)


def _build_history(
    feed: DataFrame, entity: Entity, run: Run, source_system: str
) -> DataFrame:
    """Return the deduplicated deliveries with alternate keys, each record's ``HISTORY_COLUMNS``
    and an ``is_last`` flag marking its latest version."""
    record_window = Window.partitionBy(*entity.natural_key)
    version_date = when(~col("conflicting"), col("delivery"))
    valid_version_date = when(is_valid(entity), version_date)
    history = deduplicate_deliveries(feed, entity).withColumns(
        {
            "first_delivery": F.min(valid_version_date).over(record_window),
            "last_delivery": F.max(valid_version_date).over(record_window),
            "valid_versions": count(valid_version_date).over(record_window),
            "is_last": col("delivery") == F.max(version_date).over(record_window),
        }
    )
    return with_alternate_key(
        add_source_metadata(materialize(history), source_system, run.now), entity
    )


def _find_conflicting_rows(
    feed: DataFrame, history: DataFrame, entity: Entity
) -> DataFrame:
    """Return the conflicting rows, re-reading only the deliveries that contain conflicts."""
    days = [
        day
        for (day,) in history.filter("conflicting")
        .select("delivery")
        .distinct()
        .collect()
    ]
    landed = feed.filter(landed_on(days))
    deduplicated = history.filter(col("delivery").isin(days))
    return conflicting_rows(landed, deduplicated, entity).withColumn(
        "reason", lit(CONFLICT)
    )


def _build_rejected_rows(
    feed: DataFrame, history: DataFrame, rejected: DataFrame, entity: Entity
) -> DataFrame:
    """Union rejected records, invalid versions and conflicting rows, each with its ``reason``."""
    invalid = history.filter(~col("conflicting") & ~is_valid(entity))
    invalid_with_reason = invalid.withColumn("reason", hold_reason(entity))
    conflicts = _find_conflicting_rows(feed, history, entity)
    columns = conflicts.columns
    return conflicts.union(invalid_with_reason.select(*columns)).union(
        rejected.select(*columns)
    )


def _with_reject_reason(
    incoming: DataFrame, warehouse: DataFrame, entity: Entity, source_system: str
) -> DataFrame:
    """Add a ``reason`` for rows that would violate a warehouse constraint, null otherwise."""
    key_cols = list(entity.natural_key)
    reason = when(exceeds_max_width(map(entity.field, key_cols)), KEY_TOO_WIDE)
    if not entity.unique_across_sources:
        return incoming.withColumn("reason", reason)
    conflicting_keys = materialize(
        find_foreign_keyed_rows(warehouse, entity, source_system)
        .select(*key_cols)
        .distinct()
    )
    return (
        incoming.join(
            conflicting_keys.withColumn("_taken", lit(True)), key_cols, "left"
        )
        .withColumn("reason", reason.when(col("_taken"), KEY_TAKEN))
        .drop("_taken")
    )
