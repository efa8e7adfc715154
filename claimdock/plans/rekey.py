"""Migrate a target's warehouse and quarantine to a single source system.

Rows stored under another source system, or without a row hash, cause loads to fail when the same
records arrive again. After this migration they are updated normally.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, when

from claimdock.concurrency import concurrently
from claimdock.entities import DEFAULT_SOURCE_SYSTEM, KEY, Entity
from claimdock.errors import UniqueKeyError
from claimdock.functions.values import timestamp_ntz_literal
from claimdock.operators.checks import find_duplicate_keys
from claimdock.operators.extract import add_source_metadata, with_alternate_key
from claimdock.operators.stage import with_row_hash
from claimdock.plans.layers import Layers
from claimdock.runs import Run


def rekey(
    layers: Layers, run: Run, source_system: str = DEFAULT_SOURCE_SYSTEM
) -> dict[str, DataFrame]:
    """Set the source system on all warehouse and quarantine rows; recompute keys and row hashes.

    If either table would have duplicate keys, ``UniqueKeyError`` is raised before anything is
    written. The migration is idempotent, so it can be rerun after an interruption.

    Returns:
        The migrated ``dw`` and ``hold`` rows, each with its ``old_key`` and a ``changed`` flag.
    """
    with layers.exclusive():
        tables = {"dw": layers.dw, "hold": layers.hold}
        rekeyed_dfs = {
            name: _rekey_rows(table.read(), layers.entity, run, source_system)
            for name, table in tables.items()
        }
        for name, df in rekeyed_dfs.items():
            if duplicate_count := find_duplicate_keys(df, [KEY]).count():
                raise UniqueKeyError(
                    f"{duplicate_count} keys of {name} would belong to several rows"
                )
        writes = [partial(tables[name].replace, df) for name, df in rekeyed_dfs.items()]
        concurrently(layers.location.spark, writes)
    return rekeyed_dfs


def _rekey_rows(
    df: DataFrame, entity: Entity, run: Run, source_system: str
) -> DataFrame:
    tracked_fields = struct(
        sorted({KEY, "source_system", "row_hash"}.intersection(df.columns))
    )
    before_df = df.withColumns({"old_key": col(KEY), "_before": tracked_fields})
    after_df = with_row_hash(
        with_alternate_key(
            add_source_metadata(before_df, source_system, run.now), entity
        ),
        entity,
    )
    is_changed = tracked_fields != col("_before")
    audit_values = {
        "run_id": lit(run.id).cast("bigint"),
        "last_updated_date": timestamp_ntz_literal(run.now),
    }
    audit_cols = {
        name: when(is_changed, audit_values[name]).otherwise(col(name))
        for name in audit_values.keys() & df.columns
    }
    return after_df.withColumns(audit_cols).select(
        *df.columns, "old_key", is_changed.alias("changed")
    )
