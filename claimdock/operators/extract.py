"""Convert landed text records into typed, keyed rows."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit, struct

from claimdock.entities import (
    DEFAULT_SOURCE_SYSTEM,
    KEY,
    SOURCE_SYSTEM_WIDTH,
    Entity,
    Field,
)
from claimdock.errors import ConstraintError
from claimdock.functions.casts import cast_field
from claimdock.functions.hashing import SEPARATOR, alternate_key, key_text
from claimdock.functions.values import any_null, timestamp_ntz_literal
from claimdock.operators.checks import find_duplicate_keys
from claimdock.operators.skew import SkewAwareLookup
from claimdock.sources.scratch import materialize


def drop_null_keys(landed: DataFrame, entity: Entity) -> DataFrame:
    """Drop rows with a null in any natural key column, since they can never be matched."""
    return landed.filter(~any_null(entity.natural_key))


def landed_since(landed: DataFrame, cutoff: datetime | None) -> DataFrame:
    """Keep rows that landed at or after ``cutoff``, or all rows if it is ``None``."""
    return (
        landed
        if cutoff is None
        else landed.filter(col("load_date") >= timestamp_ntz_literal(cutoff))
    )


def convert_fields(
    landed: DataFrame, entity: Entity, fields: Sequence[Field] | None = None
) -> DataFrame:
    """Cast the given fields, by default all dates and amounts. Unparseable values become null."""
    fields_to_cast = entity.converted_fields if fields is None else fields
    return landed.withColumns(
        {
            field.name: cast_field(field, entity.extra_date_formats)
            for field in fields_to_cast
        }
    )


def typed_rows(landed: DataFrame, entity: Entity) -> DataFrame:
    """Drop landed rows with an incomplete natural key, then cast dates and amounts."""
    return convert_fields(drop_null_keys(landed, entity), entity)


def add_source_metadata(df: DataFrame, source_system: str, now: datetime) -> DataFrame:
    """Set ``source_system`` and ``load_date``, overriding any values from the source file."""
    if len(source_system) > SOURCE_SYSTEM_WIDTH or SEPARATOR in source_system:
        constraints = (
            f"within {SOURCE_SYSTEM_WIDTH} characters and without {SEPARATOR!r}"
        )
        raise ConstraintError(
            f"source_system must be {constraints}, unlike {source_system!r}"
        )
    return df.withColumns(
        {"source_system": lit(source_system), "load_date": timestamp_ntz_literal(now)}
    )


def with_alternate_key(df: DataFrame, entity: Entity) -> DataFrame:
    """Add the alternate key, a hash of each row's ``source_system`` and natural key."""
    return df.withColumn(KEY, alternate_key(entity, col("source_system")))


def deduplicate_by_key(
    df: DataFrame, key_cols: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Return one row per key, with a ``records`` count and a ``conflicting`` flag.

    A key's rows are identical if and only if their min equals their max, so one aggregation both
    deduplicates and detects conflicts. Each task shuffles at most two rows per key, however many
    duplicates it has.
    """
    payload = struct(*value_cols)
    aggregated = df.groupBy(*key_cols).agg(
        F.min(payload).alias("least"),
        (F.min(payload) != F.max(payload)).alias("conflicting"),
        count("*").alias("records"),
    )
    return aggregated.select(*key_cols, "least.*", "conflicting", "records")


def filter_conflicting_rows(
    df: DataFrame, deduplicated: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the rows whose key :func:`deduplicate_by_key` flagged as conflicting."""
    key_stats = deduplicated.select(*key_cols, "records", "conflicting")
    conflicts = SkewAwareLookup(
        key_stats, key_cols, demand="records", only=col("conflicting")
    )
    return conflicts.join(df).select(*df.columns)


def extract_batch(
    landed: DataFrame,
    entity: Entity,
    now: datetime,
    source_system: str = DEFAULT_SOURCE_SYSTEM,
    within: Sequence[str] = (),
) -> DataFrame:
    """Return one raw row per key.

    A row flagged ``conflicting`` represents several differing rows and must not be loaded.
    ``within`` lists the columns that partition the landed rows into separate batches.
    """
    typed = typed_rows(landed, entity).withColumn(
        "_key", key_text(entity, lit(source_system))
    )
    deduplicated = deduplicate_by_key(typed, ["_key", *within], entity.columns)
    keyed = with_alternate_key(
        add_source_metadata(deduplicated, source_system, now), entity
    )
    return keyed.select(*within, *entity.raw_schema.names, "conflicting", "records")


def distinct_rows(
    landed: DataFrame, entity: Entity, within: Sequence[str] = ()
) -> DataFrame:
    """Drop exact duplicates after casting, so ``100`` and ``100.00`` count as equal."""
    return typed_rows(landed, entity).select(*within, *entity.columns).distinct()


def extract_batch_with_conflicts(
    landed: DataFrame,
    entity: Entity,
    now: datetime,
    source_system: str = DEFAULT_SOURCE_SYSTEM,
    within: Sequence[str] = (),
) -> DataFrame:
    """Like :func:`extract_batch`, but keep all ``conflicting`` rows so they can be repaired."""
    distinct = add_source_metadata(
        distinct_rows(landed, entity, within), source_system, now
    )
    keyed = materialize(with_alternate_key(distinct, entity))
    key_cols = [KEY, *within]
    duplicates = SkewAwareLookup(
        find_duplicate_keys(keyed, key_cols), key_cols, demand="row_count"
    )
    conflicting = isnotnull("row_count").alias("conflicting")
    return duplicates.join(keyed, "left").select(
        *within, *entity.raw_schema.names, conflicting
    )
