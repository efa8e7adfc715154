"""Parse CSV lines into string-typed records with an entity's columns."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, coalesce, col, get, lit, when

from claimdock.entities import Entity
from claimdock.functions.delimited import STANDARD_CSV, Dialect
from claimdock.functions.text import is_blank, exceeds_max_width
from claimdock.functions.values import prevent_filter_pushdown, timestamp_ntz_literal

BAD_SYNTAX = "bad_syntax"
FIELD_COUNT = "field_count"
TOO_WIDE = "too_wide"


def reject_reason(fields: Column, header_size: Column, exceeds_width: Column) -> Column:
    """Return the first reason to reject a parsed line, or null if it is valid."""
    return (
        when(fields.isNull(), BAD_SYNTAX)
        .when(array_size(fields) != header_size, FIELD_COUNT)
        .when(exceeds_width, TOO_WIDE)
    )


def parse_records(
    lines: DataFrame, header: str, entity: Entity, dialect: Dialect = STANDARD_CSV
) -> DataFrame:
    """Parse each non-blank ``line_text`` into the entity's string columns and a ``reject_reason``.

    Columns are matched to the header by exact name, using the first occurrence of a duplicate.
    Missing columns are null and unknown columns are ignored. Values are not trimmed or truncated.
    An existing ``reject_reason`` takes precedence.
    """
    header_names = dialect.names(header)
    fields = col("_fields")
    values = {
        field.name: (
            dialect.value(get(fields, header_names.index(field.header)))
            if field.header in header_names
            else lit(None).cast("string")
        )
        for field in entity.landed_fields
    }
    reason = reject_reason(
        fields, lit(len(header_names)), exceeds_max_width(entity.landed_fields)
    )
    if "reject_reason" in lines.columns:
        lines = lines.withColumnRenamed("reject_reason", "_unreadable")
        reason = coalesce("_unreadable", reason)
    return (
        lines.filter(~is_blank("line_text"))
        .withColumn("_fields", prevent_filter_pushdown(dialect.split(col("line_text"))))
        .withColumns(values)
        .withColumn("reject_reason", prevent_filter_pushdown(reason))
        .drop("_fields", "_unreadable")
    )


def as_source_rows(records: DataFrame, now: datetime) -> DataFrame:
    """Add the ingestion timestamp as ``load_date``."""
    return records.withColumn("load_date", timestamp_ntz_literal(now))
