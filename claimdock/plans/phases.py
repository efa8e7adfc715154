"""The four phases of a load.

Each phase reads the persisted output of the previous one, so any phase can be rerun on its own. A
phase that rejects its input raises a ``LoadError`` and leaves its target table unchanged.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_set,
    concat_ws,
    count,
    count_if,
    isnotnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from claimdock.concurrency import concurrently
from claimdock.entities import DEFAULT_SOURCE_SYSTEM, KEY, Entity
from claimdock.errors import ConstraintError, LandingError, LoadError, UniqueKeyError
from claimdock.functions.hashing import alternate_key
from claimdock.functions.values import sum_money
from claimdock.operators.checks import excess_widths, forbidden_nulls
from claimdock.operators.extract import extract_batch, landed_since
from claimdock.operators.landing import as_source_rows
from claimdock.operators.load import (
    CHANGED,
    NEW,
    UNCHANGED,
    classify_by_hash,
    inserted_rows,
    is_insert_or_update,
    insert_only_columns,
    find_natural_key_conflicts,
    route_rows,
    updated_rows,
)
from claimdock.operators.stage import quarantine_rows, retried_rows, stage_rows
from claimdock.plans.layers import Layers
from claimdock.runs import Run
from claimdock.sources.inbox import Inbox, refusing_unreadable_files
from claimdock.sources.scratch import materialize, materialize_in_buckets
from claimdock.sources.table import Metrics, Table

logger = logging.getLogger(__name__)

Counts = dict[str, int]


@dataclass
class LoadResult:
    """The row counts of the phases that completed, and the phase that failed, if any."""

    counts: Counts = field(default_factory=dict)
    failed_phase: str | None = None
    error: str | None = None

    def as_row(self) -> dict[str, int | str | None]:
        """Return the failed phase and the counts as a flat dict for reporting."""
        return {"failed_phase": self.failed_phase, **self.counts}


def land(layers: Layers, records: DataFrame, run: Run) -> Counts:
    """Overwrite the source layer with a file's records; fail if it is unreadable or has rejects."""

    def raise_on_rejects(found: Metrics) -> None:
        if found["rejected"]:
            raise LandingError(
                f"{found['rejected']} records cannot land: {found['reasons']}"
            )

    reasons = concat_ws(", ", array_sort(collect_set("reject_reason")))
    with refusing_unreadable_files():
        write_metrics = layers.src.replace(
            as_source_rows(records, run.now),
            measure={"rejected": count("reject_reason"), "reasons": reasons},
            check=raise_on_rejects,
        )
    return {"landed": write_metrics["rows"]}


def extract(
    layers: Layers,
    run: Run,
    source_system: str = DEFAULT_SOURCE_SYSTEM,
    since: datetime | None = None,
) -> Counts:
    """Overwrite the raw layer with typed rows from the source layer; fail on key conflicts.

    If ``since`` is set, only rows that landed at or after that time are extracted.
    """
    entity = layers.entity
    write_metrics = layers.raw.replace(
        extract_batch(
            landed_since(layers.src.read(), since), entity, run.now, source_system
        ),
        measure=conflict_metrics(entity),
        check=lambda found: raise_on_key_conflicts(
            found["conflicts"], found["example"]
        ),
    )
    return {"extracted": write_metrics["rows"]}


def conflict_metrics(entity: Entity) -> dict[str, Column]:
    """Return aggregates for an extracted batch's conflicting key count and one example key."""
    example = F.min(when(col("conflicting"), concat_ws(", ", *entity.natural_key)))
    return {"conflicts": count_if("conflicting"), "example": example}


def raise_on_key_conflicts(conflict_count: int, example: str | None) -> None:
    """Fail a batch that has differing rows with the same key, rather than keep one arbitrarily."""
    if conflict_count:
        raise UniqueKeyError(
            f"{conflict_count} keys have differing rows, such as {example!r}"
        )


def stage(layers: Layers, run: Run) -> Counts:
    """Validate raw and quarantined rows together, then overwrite the staging layer and quarantine.

    Retried rows are appended to the raw layer before anything is overwritten, so the phase can be
    rerun after an interruption at any point without losing quarantined rows.
    """
    return _stage(layers, run, layers.stg.replace)


def _stage(layers: Layers, run: Run, store: Callable[[DataFrame], Metrics]) -> Counts:
    entity = layers.entity
    retried_count = 0
    if not layers.hold.is_blank():
        retry_df = retried_rows(layers.hold.read(), layers.raw.read(), entity, run.now)
        retried_count = layers.raw.append(retry_df)
    null_cols = dict.fromkeys(insert_only_columns(entity), lit(None))
    staged_df = stage_rows(layers.raw.read(), entity, run).withColumns(null_cols)
    stg_metrics, raw_count = concurrently(
        staged_df.sparkSession, [partial(store, staged_df), layers.raw.count]
    )
    # Duplicate warehouse keys fan out rows during classification, but each must be quarantined only once.
    validated_df = layers.stg.read() if stg_metrics["rows"] == raw_count else staged_df
    hold_metrics = layers.hold.replace(quarantine_rows(validated_df, entity, run.now))
    return {
        "retried": retried_count,
        "staged": raw_count - hold_metrics["rows"],
        "held": hold_metrics["rows"],
    }


def load(layers: Layers, run: Run, control_total: str | None = None) -> Counts:
    """Upsert the valid staged rows into the warehouse; fail if that would violate a constraint.

    The join reads only a few warehouse columns. Values that an update must preserve are staged with
    the change code, so writing the changes needs no second warehouse lookup.

    Args:
        control_total: An amount column. If set, the net change in its sum over the warehouse is
            reported as ``total_change``.
    """
    metrics = _store_classified(layers, layers.stg.read(), control_total)
    return _load_classified(layers, run, metrics)


def stage_and_load(
    layers: Layers,
    run: Run,
    control_total: str | None = None,
    rivals: DataFrame | None = None,
) -> dict[str, Callable[[], Counts]]:
    """Return the :func:`stage` and :func:`load` phases, keyed by name, to be run back to back.

    Rows are classified before they are staged, so the staging layer is written only once. Either
    phase can still be rerun on its own. Given ``rivals`` from :func:`find_potential_key_conflicts`,
    the warehouse is scanned for natural key conflicts only if a row conflicts with one of them.
    """
    metrics: Metrics = {}

    def classify_and_store(staged_df: DataFrame) -> Metrics:
        metrics.update(_store_classified(layers, staged_df, control_total))
        return metrics

    return {
        "stage": partial(_stage, layers, run, classify_and_store),
        "load": partial(_load_classified, layers, run, metrics, rivals),
    }


def _constraints(entity: Entity) -> dict[str, Column]:
    return forbidden_nulls(entity) | excess_widths(entity)


def _store_classified(
    layers: Layers, staged_df: DataFrame, control_total: str | None
) -> Metrics:
    """Overwrite the staging layer with classified rows, and return change and violation counts."""
    entity = layers.entity
    lookup_cols, metric_exprs = _key_violation_checks(entity)
    metric_exprs |= change_counts()
    for name, is_violation in _constraints(entity).items():
        metric_exprs[name] = count_if(is_insert_or_update() & is_violation)
    if control_total:
        lookup_cols["_amount"] = col(control_total)
        amount_change = zeroifnull(control_total) - zeroifnull("_amount")
        metric_exprs["total_change"] = sum_money(
            when(is_insert_or_update(), amount_change)
        )
    classified_df = classify_by_hash(staged_df, layers.dw.read(), entity, **lookup_cols)
    return layers.stg.replace(classified_df, metric_exprs)


def _load_classified(
    layers: Layers, run: Run, found: Metrics, rivals: DataFrame | None = None
) -> Counts:
    entity = layers.entity
    _, key_checks = _key_violation_checks(entity)
    if violations := [
        f"{found[n]} rows break {n!r}" for n in _constraints(entity) if found[n]
    ]:
        raise ConstraintError(", ".join(violations))
    if violations := [f"{found[name]} {name}" for name in key_checks if found[name]]:
        raise UniqueKeyError(", ".join(violations))
    if found["inserted"] or found["updated"]:
        classified_df = layers.stg.read()
        if entity.unique_across_sources:
            _check_natural_key_conflicts(classified_df, layers, rivals)
        upsert_changes(layers.dw, classified_df, found, entity, run)
    return {
        name: found[name]
        for name in (*change_counts(), "total_change")
        if name in found
    }


def _key_violation_checks(
    entity: Entity,
) -> tuple[dict[str, Column], dict[str, Column]]:
    """Return the warehouse columns to look up and the aggregates that count key violations."""
    is_key_in_use = (col("data_change_code") == NEW) & isnotnull(entity.surrogate_key)
    checks = {"keys are stored without a fingerprint": count_if(is_key_in_use)}
    if not entity.keys_can_collide:
        return {}, checks
    # A stored row whose values no longer hash to its key was edited manually and may be overwritten.
    natural_key = struct(*entity.natural_key)
    stored_natural_key = when(
        alternate_key(entity, col("source_system")) == col(KEY), natural_key
    )
    is_collision = ~col("is_error") & (col("_owner") != natural_key)
    return {"_owner": stored_natural_key}, checks | {
        "keys belong to other records": count_if(is_collision)
    }


def change_counts() -> dict[str, Column]:
    """Return aggregates that count the rows classified as inserted, updated and unchanged."""
    codes = {"inserted": NEW, "updated": CHANGED, "unchanged": UNCHANGED}
    return {
        name: count_if(col("data_change_code") == code) for name, code in codes.items()
    }


def store_classified(
    classified_df: DataFrame, buckets: int = 0
) -> tuple[DataFrame, Counts]:
    """Materialize classified rows and collect their :func:`change_counts` in the same pass.

    If ``buckets`` is set, the rows keep the warehouse's bucketing and are split by change code.
    """
    observation = Observation()
    count_exprs = [expr.alias(name) for name, expr in change_counts().items()]
    observed_df = classified_df.observe(observation, *count_exprs)
    if buckets:
        return (
            materialize_in_buckets(observed_df, [KEY], buckets, "data_change_code"),
            observation.get,
        )
    return materialize(observed_df), observation.get


def upsert_changes(
    warehouse: Table,
    classified_df: DataFrame,
    counts: Counts,
    entity: Entity,
    run: Run,
    batch_id: str | None = None,
) -> None:
    """Upsert the new and changed rows of a materialized, classified batch in a single commit."""
    routes = route_rows(classified_df)
    inserts_df = None
    updates_df = None
    if counts["inserted"]:
        inserts_df = inserted_rows(routes.new, entity, run, warehouse.last_id())
    if counts["updated"]:
        updates_df = updated_rows(routes.changed, run)
    warehouse.upsert(updates_df, new=inserts_df, batch_id=batch_id, rereadable=True)


def _check_natural_key_conflicts(
    classified_df: DataFrame, layers: Layers, rivals: DataFrame | None
) -> None:
    entity = layers.entity

    def get_conflict_examples(existing_df: DataFrame) -> list[Row]:
        return (
            find_natural_key_conflicts(classified_df, existing_df, entity)
            .orderBy(*entity.natural_key)
            .take(3)
        )

    if rivals is not None and not get_conflict_examples(rivals):
        return
    # A potential conflict may be stale or not loaded yet, so confirm it against the warehouse.
    if not (examples := get_conflict_examples(layers.dw.read())):
        return
    keys = ", ".join(repr(row[name]) for row in examples for name in entity.natural_key)
    raise UniqueKeyError(f"natural keys are already in use, such as {keys}")


def run_phases(phases: Mapping[str, Callable[[], Counts]]) -> LoadResult:
    """Run named phases in order, stopping at the first that raises a ``LoadError``."""
    result = LoadResult()
    for name, phase in phases.items():
        try:
            counts = phase()
        except LoadError as error:
            logger.warning("%s failed: %s", name, error)
            return LoadResult(result.counts, name, str(error))
        logger.info("%s: %s", name, counts)
        result.counts.update(counts)
    return result


def load_raw(layers: Layers, run: Run, control_total: str | None = None) -> LoadResult:
    """Stage and load the batch currently in the raw layer."""
    return run_phases(stage_and_load(layers, run, control_total))


def load_file(
    layers: Layers,
    inbox: Inbox,
    folder: str,
    name: str,
    run: Run,
    source_system: str = DEFAULT_SOURCE_SYSTEM,
) -> LoadResult:
    """Run all four phases on one CSV file. The load is idempotent."""
    phases = {
        "landing": lambda: land(
            layers, inbox.read_file(folder, name, layers.entity), run
        ),
        "extract": lambda: extract(layers, run, source_system),
        **stage_and_load(layers, run),
    }
    with layers.exclusive():
        return run_phases(phases)
