"""Retry quarantined rows, then hash and validate a batch."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat_ws, isnull, lit, when

from claimdock.entities import KEY, Entity
from claimdock.functions.hashing import row_hash
from claimdock.functions.values import any_null, timestamp_ntz_literal
from claimdock.runs import Run


def is_valid(entity: Entity) -> Column:
    """Return whether all required columns are non-null. Blank or implausible values still pass."""
    return ~any_null(entity.required)


def hold_reason(entity: Entity) -> Column:
    """What a row lacks, as in ``'MemberID; ProviderID; '``; null for a valid row."""
    missing = [
        when(isnull(name), f"{entity.field(name).header}; ") for name in entity.required
    ]
    return when(~is_valid(entity), concat_ws("", *missing))


def superseded_rows(quarantine: DataFrame, batch: DataFrame) -> DataFrame:
    """Return quarantined rows to drop because the batch has their key, even on an invalid row."""
    return quarantine.join(batch, KEY, "left_semi")


def retried_rows(
    quarantine: DataFrame, batch: DataFrame, entity: Entity, now: datetime
) -> DataFrame:
    """Return non-superseded quarantined rows as raw rows to retry, keeping their source system."""
    pending = quarantine.join(batch, KEY, "left_anti")
    return pending.withColumn("load_date", timestamp_ntz_literal(now)).select(
        *entity.raw_schema.names
    )


def add_lineage(raw: DataFrame, run: Run) -> DataFrame:
    """Set ``load_date`` and ``run_id`` from the run that stages the rows."""
    return raw.withColumns(
        {
            "load_date": timestamp_ntz_literal(run.now),
            "run_id": lit(run.id).cast("bigint"),
        }
    )


def with_row_hash(df: DataFrame, entity: Entity) -> DataFrame:
    """Add the ``row_hash`` used for change detection."""
    return df.withColumn("row_hash", row_hash(entity))


def validate(df: DataFrame, entity: Entity) -> DataFrame:
    """Add ``is_error`` and ``hold_reason``."""
    return df.withColumns(
        {"is_error": ~is_valid(entity), "hold_reason": hold_reason(entity)}
    )


def stage_rows(raw: DataFrame, entity: Entity, run: Run) -> DataFrame:
    """Build a batch's staging layer, including error rows, in one projection with no shuffle."""
    staged = validate(with_row_hash(add_lineage(raw, run), entity), entity)
    unclassified = staged.withColumn("data_change_code", lit(None).cast("int"))
    return unclassified.select(*entity.staging_schema.names)


def quarantine_rows(validated: DataFrame, entity: Entity, now: datetime) -> DataFrame:
    """Return error rows as the new quarantine. ``insert_date`` is reset even for retried rows."""
    errors = validated.filter("is_error").withColumn(
        "insert_date", timestamp_ntz_literal(now)
    )
    return errors.select(*entity.hold_schema.names)
