"""Data quality checks that report violations of database-style constraints."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnull,
    length,
    lit,
    struct,
)

from claimdock.entities import SOURCE_SYSTEM_WIDTH, TEXT, Entity


def forbidden_nulls(entity: Entity) -> dict[str, Column]:
    """Map each warehouse NOT NULL constraint name to its violation predicate for typed rows."""
    return {
        f"{name} not null": isnull(name)
        for name in (*entity.natural_key, *entity.not_null)
    }


def excess_widths(entity: Entity) -> dict[str, Column]:
    """Map each warehouse column width constraint name to its violation predicate for typed rows."""
    widths = {field.name: field.width for field in entity.fields if field.type == TEXT}
    widths["source_system"] = SOURCE_SYSTEM_WIDTH
    return {
        f"{name} within {n} characters": length(name) > n for name, n in widths.items()
    }


def find_duplicate_keys(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return the keys that occur in more than one row, with their ``row_count``."""
    return (
        df.groupBy(*key_columns)
        .agg(count("*").alias("row_count"))
        .filter("row_count > 1")
    )


def find_orphan_keys(child: DataFrame, parent: DataFrame, column: str) -> DataFrame:
    """Return the non-null foreign keys missing from ``parent``, with their ``child_rows`` count.

    Both sides are deduplicated before the join to avoid skew from hot keys.
    """
    child_keys = (
        child.dropna(subset=column).groupBy(column).agg(count("*").alias("child_rows"))
    )
    return child_keys.join(parent.select(column).distinct(), column, "left_anti")


def count_column_violations(
    landed: DataFrame, entity: Entity, by: Sequence[str] = ()
) -> DataFrame:
    """Count nulls and width violations for each landed column in a single pass.

    ``passed`` is false if a value exceeds the column width, or a key or required column has nulls.
    """
    column_stats = [
        struct(
            lit(field.name).alias("column_name"),
            count_if(isnull(field.name)).alias("null_count"),
            count_if(length(field.name) > field.width).alias("too_wide_count"),
            F.max(length(field.name)).alias("max_length"),
        )
        for field in entity.landed_fields
    ]
    is_required = col("column_name").isin(*entity.natural_key, *entity.required)
    has_violations = (col("too_wide_count") > 0) | (
        is_required & (col("null_count") > 0)
    )
    return (
        landed.groupBy(*by)
        .agg(array(*column_stats).alias("findings"))
        .select(*by, inline("findings"))
        .withColumn("passed", ~has_violations)
    )
