"""Change detection and row preparation for an SCD Type 1 upsert."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    conv,
    explode,
    isnotnull,
    isnull,
    lit,
    row_number,
    rpad,
    struct,
    substring,
    when,
)

from claimdock.entities import KEY, Entity
from claimdock.functions.hashing import alternate_key
from claimdock.functions.values import timestamp_ntz_literal
from claimdock.operators.checks import find_duplicate_keys
from claimdock.operators.ordered import BLOCK, number_rows
from claimdock.runs import Run

UNCHANGED, NEW, CHANGED = 0, 1, 2


class RoutedRows(NamedTuple):
    """Classified rows split by load action. Unchanged rows need no write and are excluded."""

    errors: DataFrame
    new: DataFrame
    changed: DataFrame


def insert_only_columns(entity: Entity) -> list[str]:
    """Return the warehouse columns that are set on insert and never updated."""
    return [
        entity.surrogate_key,
        "is_current",
        "effective_start_date",
        "effective_end_date",
    ]


def join_stored_rows(
    df: DataFrame, warehouse: DataFrame, entity: Entity, value: Column
) -> DataFrame:
    """Left join the warehouse on ``KEY``, adding its insert-only columns and ``value`` (evaluated
    on the warehouse row) as ``_stored``. The added columns are null for unmatched rows.
    """
    existing = warehouse.select(
        KEY, *insert_only_columns(entity), value.alias("_stored")
    )
    return df.drop(*insert_only_columns(entity)).join(existing, KEY, "left")


def change_code(is_new: Column, is_changed: Column) -> Column:
    """Return ``NEW``, ``CHANGED`` or ``UNCHANGED``, in that order of precedence."""
    return when(is_new, NEW).when(is_changed, CHANGED).otherwise(UNCHANGED)


def classify_by_hash(
    staged: DataFrame, warehouse: DataFrame, entity: Entity, **extra_cols: Column
) -> DataFrame:
    """Set ``data_change_code`` on valid rows by comparing row hashes.

    A row is new whenever it has no stored row hash, even if its key exists in the warehouse.
    ``extra_cols`` specifies additional columns to add from the matched warehouse row.
    """
    stored = struct(
        "row_hash", *[value.alias(name) for name, value in extra_cols.items()]
    )
    stored_hash = col("_stored.row_hash")
    code = change_code(stored_hash.isNull(), col("row_hash") != stored_hash)
    return (
        join_stored_rows(staged, warehouse, entity, stored)
        .withColumn("data_change_code", when(~col("is_error"), code))
        .select("*", *[f"_stored.{name}" for name in extra_cols])
        .drop("_stored")
    )


def is_insert_or_update() -> Column:
    """Return whether a classified row is an insert or an update."""
    return col("data_change_code").isin(NEW, CHANGED)


def classify_by_value(df: DataFrame, warehouse: DataFrame, entity: Entity) -> DataFrame:
    """Set ``data_change_code`` using a null-safe comparison of the column values."""
    payload = struct("source_system", *entity.columns)
    code = change_code(isnull("_stored"), payload != col("_stored"))
    joined = join_stored_rows(df, warehouse, entity, payload)
    return joined.withColumn("data_change_code", code).drop("_stored")


def route_rows(classified: DataFrame) -> RoutedRows:
    """Split classified rows into those to quarantine, insert and update."""
    code = col("data_change_code")
    return RoutedRows(
        *map(classified.filter, (code.isNull(), code == NEW, code == CHANGED))
    )


def with_surrogate_keys(inserts: DataFrame, entity: Entity, after: int) -> DataFrame:
    """Assign deterministic, consecutive surrogate keys from ``after + 1`` in ``KEY`` order.

    Alternate keys are uniform hashes, so their prefixes give evenly sized blocks, several per
    shuffle partition, without sampling. Only the keys are sorted, so bucketed rows are not
    shuffled. ``inserts`` is read three times and should be materialized.
    """
    num_partitions = int(inserts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hash_prefix = rpad(F.hex(substring(KEY, 1, 4)), len(f"{4 * num_partitions:x}"), "0")
    blocks = inserts.select(KEY, conv(hash_prefix, 16, 10).cast("int").alias(BLOCK))
    numbered = number_rows(blocks, [KEY], "_first", after)
    first_ids = numbered.groupBy(KEY).agg(F.min("_first").alias("_first"))
    offset = row_number().over(Window.partitionBy(KEY).orderBy(*entity.natural_key)) - 1
    keyed = inserts.join(first_ids, KEY).withColumn(
        entity.surrogate_key, col("_first") + offset
    )
    return keyed.select(*dict.fromkeys([*inserts.columns, entity.surrogate_key]))


def updated_rows(updates: DataFrame, run: Run) -> DataFrame:
    """Set audit columns on changed rows. Updates overwrite every value, even with null."""
    return updates.withColumns(
        {
            "last_updated_date": timestamp_ntz_literal(run.now),
            "run_id": lit(run.id).cast("bigint"),
        }
    )


def inserted_rows(
    inserts: DataFrame, entity: Entity, run: Run, after: int
) -> DataFrame:
    """Prepare new rows for insert, with surrogate keys greater than ``after``."""
    return updated_rows(with_surrogate_keys(inserts, entity, after), run).withColumns(
        {
            "is_current": lit(True),
            "effective_start_date": timestamp_ntz_literal(run.now),
            "effective_end_date": lit(None).cast("timestamp_ntz"),
        }
    )


def find_natural_key_conflicts(
    classified: DataFrame, warehouse: DataFrame, entity: Entity
) -> DataFrame:
    """Return the natural keys that upserting the classified rows would duplicate.

    An insert may not reuse the natural key of any existing row. An update may reuse the natural
    key of a row that is assigned a different one in the same load.
    """
    key_cols = list(entity.natural_key)
    code = col("data_change_code")
    upserts = classified.filter(is_insert_or_update())
    existing = _pack_keys(warehouse, entity, "_holder")
    matches = existing.join(_pack_keys(upserts, entity, "_writer", code), key_cols)
    unpacked = matches.withColumns(
        {"_holder": _unpack_key(entity, "_holder"), KEY: _unpack_key(entity, "_writer")}
    )
    updated_keys = route_rows(classified).changed.select(col(KEY).alias("_overwritten"))
    is_reassigned = (col("_holder") == col("_overwritten")) & (code == CHANGED)
    candidates = unpacked.filter(col("_holder") != col(KEY))
    conflicts = candidates.join(updated_keys, is_reassigned, "left_anti")
    return conflicts.select(*key_cols).union(
        find_duplicate_keys(upserts, key_cols).select(*key_cols)
    )


def _pack_keys(
    df: DataFrame, entity: Entity, packed_col: str, *extra_cols: Column
) -> DataFrame:
    """Select natural keys and a struct from which :func:`_unpack_key` recovers the alternate key.

    Hashes do not compress, so a hash is shuffled only if it cannot be recomputed from its row.
    """
    is_derivable = alternate_key(entity, col("source_system")).eqNullSafe(col(KEY))
    packed = struct("source_system", when(~is_derivable, col(KEY)).alias(KEY))
    return df.filter(isnotnull(KEY)).select(
        *entity.natural_key, packed.alias(packed_col), *extra_cols
    )


def _unpack_key(entity: Entity, packed_col: str) -> Column:
    return coalesce(
        col(packed_col)[KEY], alternate_key(entity, col(packed_col)["source_system"])
    )


def find_potential_key_conflicts(
    warehouse: DataFrame, released: DataFrame, entity: Entity, source_system: str
) -> DataFrame:
    """Return all current or future warehouse keys that :func:`find_natural_key_conflicts` could
    flag, assuming only rows from one source system and ``released`` quarantine rows are loaded.

    That source always maps a natural key to the same alternate key, so one row of any conflicting
    pair must have a different alternate key. That row is either already in the warehouse, or is a
    released row that conflicts with a row from the source.
    """
    source_key = alternate_key(entity, lit(source_system))
    existing_keys, released_keys = (
        df.select(KEY, "source_system", *entity.natural_key).filter(
            col(KEY) != source_key
        )
        for df in (warehouse, released)
    )
    return existing_keys.union(
        released_keys.withColumn(KEY, explode(array(KEY, source_key)))
    )


def find_foreign_keyed_rows(
    warehouse: DataFrame, entity: Entity, source_system: str
) -> DataFrame:
    """Return warehouse rows whose natural key the given source would insert rather than update."""
    source_key = alternate_key(entity, lit(source_system))
    mismatched = warehouse.withColumn("_own_key", source_key).filter(
        col("_own_key") != col(KEY)
    )
    existing_keys = warehouse.select(col(KEY).alias("_own_key"))
    return mismatched.join(existing_keys, "_own_key", "left_anti").drop("_own_key")
