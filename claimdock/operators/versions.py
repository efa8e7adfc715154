"""Record version history in a feed. A version is a record's typed row in one delivery."""

from pyspark.sql import DataFrame, Window, WindowSpec

from claimdock.entities import Entity
from claimdock.functions.values import delivery_day
from claimdock.operators.extract import (
    distinct_rows,
    filter_conflicting_rows,
    deduplicate_by_key,
    typed_rows,
)
from claimdock.operators.stage import is_valid


def deduplicate_deliveries(feed: DataFrame, entity: Entity) -> DataFrame:
    """Return one row per natural key and ``delivery``, flagged ``conflicting`` if rows differ."""
    typed = typed_rows(feed, entity).select(delivery_day(), *entity.columns)
    value_cols = [name for name in entity.columns if name not in entity.natural_key]
    return deduplicate_by_key(typed, [*entity.natural_key, "delivery"], value_cols)


def get_versions(feed: DataFrame, entity: Entity) -> DataFrame:
    """Return all versions. A record has no version for a delivery in which its rows conflict."""
    return (
        deduplicate_deliveries(feed, entity)
        .filter("NOT conflicting")
        .drop("conflicting")
    )


def get_valid_versions(feed: DataFrame, entity: Entity) -> DataFrame:
    """Return the versions in which all required columns are non-null."""
    return get_versions(feed, entity).filter(is_valid(entity))


def conflicting_rows(
    feed: DataFrame, deduplicated: DataFrame, entity: Entity
) -> DataFrame:
    """Return the distinct typed rows of each conflict flagged by :func:`deduplicate_deliveries`."""
    landed = feed.select(delivery_day(), *entity.columns)
    conflicts = filter_conflicting_rows(
        landed, deduplicated, ["delivery", *entity.natural_key]
    )
    return distinct_rows(conflicts, entity, within=["delivery"])


def delivery_order_window(entity: Entity) -> WindowSpec:
    """Return a window over a record's versions (at most one a day even if resent), oldest first."""
    return Window.partitionBy(*entity.natural_key).orderBy("delivery")
