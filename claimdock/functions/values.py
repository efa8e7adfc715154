"""Column helpers for predicates, monetary amounts, dates and timestamps."""

import operator
from collections.abc import Collection, Iterable, Mapping
from datetime import date, datetime, time
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    explode,
    isnull,
    lit,
    trunc,
    when,
)

MONEY_TOTAL = "decimal(28,2)"


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR. Return false if there are none."""
    return reduce(operator.or_, conditions, lit(False))


def any_null(columns: Iterable[str]) -> Column:
    """Check whether any of the columns is null."""
    return any_of(isnull(name) for name in columns)


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the names whose condition is true as a comma-separated string, preserving order."""
    return concat_ws(
        ",", *[when(condition, name) for name, condition in conditions.items()]
    )


def prevent_filter_pushdown(column: Column) -> Column:
    """Wrap an expression so that downstream filters reuse its result.

    Spark pushes filters through projections by inlining column expressions, so an expensive
    expression is recomputed for every reference. An explode acts as an optimization barrier.
    """
    return explode(array(column))


def sum_money(amount: Column | str) -> Column:
    """Return the exact sum of the amounts, treating nulls and empty groups as 0."""
    return coalesce(F.sum(amount), lit(0)).cast(MONEY_TOTAL)


def timestamp_ntz_literal(value: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal, independent of the session and system time zones."""
    return lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """Return whole seconds between two ``timestamp_ntz`` values; negative if ``end`` is earlier."""
    return (end - start).cast("bigint")


def month_start(date_column: str) -> Column:
    """Truncate a date or timestamp column to the first day of the month."""
    return trunc(col(date_column).cast("date"), "month")


def delivery_day() -> Column:
    """Return a row's delivery date: the date part of ``load_date``."""
    return col("load_date").cast("date").alias("delivery")


def landed_on(dates: Collection[date]) -> Column:
    """Check whether a row landed on one of the dates, with bounds for Parquet filter pushdown."""
    if not dates:
        return lit(False)
    start = datetime.combine(min(dates), time.min)
    end = datetime.combine(max(dates), time.max)
    load_date = col("load_date")
    return load_date.between(
        timestamp_ntz_literal(start), timestamp_ntz_literal(end)
    ) & load_date.cast("date").isin(*dates)
