"""Lookup joins for skewed data, where one key may account for a large fraction of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    desc,
    isnull,
    lit,
    when,
)

from claimdock.functions.values import any_null
from claimdock.sources.scratch import materialize

# Minimum row count of a hot key. Any key outside the top MAX_HOT_KEYS has under 0.01% of all rows.
HOT_KEY_ROWS = 10_000
MAX_HOT_KEYS = 10_000


class SkewAwareLookup:
    """A materialized lookup table, one row per key, for joining with arbitrarily skewed data.

    Up to ``MAX_HOT_KEYS`` of the hottest keys are broadcast, so their rows are never shuffled.
    All other keys use a regular join, which Spark plans using the materialized table's size.

    Args:
        values: One row per key, typically an aggregate of the rows that will be joined.
        key: The join key columns.
        demand: The column of ``values`` that holds each key's approximate row count.
        only: A predicate selecting the lookup rows to use. Pre-filtering ``values`` instead would
            hide hot keys that have no match, so all rows of such a key would be shuffled to a
            single task.
    """

    def __init__(
        self,
        values: DataFrame,
        key: Sequence[str],
        demand: str,
        only: Column | None = None,
    ) -> None:
        self.key = list(key)
        self._is_used = lit(True) if only is None else only
        is_hot = col(demand) >= HOT_KEY_ROWS
        observation = Observation()
        hot_count = count_if(is_hot).alias("hot_keys")
        lookup = materialize(
            values.filter(self._is_used | is_hot).observe(observation, hot_count)
        )
        self.values = lookup.filter(self._is_used)
        self._hot = None
        if observation.get["hot_keys"]:
            sorted_hot_keys = lookup.filter(is_hot).orderBy(desc(demand), *self.key)
            self._hot = materialize(sorted_hot_keys.limit(MAX_HOT_KEYS))

    def join(
        self, rows: DataFrame, how: str = "inner", spread_by: str | None = None
    ) -> DataFrame:
        """Join ``rows`` to the lookup (``inner`` or ``left``), reading it twice if any key is hot.

        If ``rows`` is expensive to compute, set ``spread_by`` to a high-cardinality column of the
        key's type. It is then read once, and rows with hot or null keys are shuffled by that column.
        """
        if self._hot is None:
            return rows.join(self.values, self.key, how)
        if spread_by:
            return self._join_in_one_pass(rows, how, spread_by)
        hot_keys = broadcast(self._hot)
        hot_values = broadcast(self._hot.filter(self._is_used))
        hot_joined = rows.join(hot_keys, self.key, "left_semi").join(
            hot_values, self.key, how
        )
        cold_joined = rows.join(hot_keys, self.key, "left_anti").join(
            self.values, self.key, how
        )
        return cold_joined.union(hot_joined)

    def _join_in_one_pass(self, rows: DataFrame, how: str, spread_by: str) -> DataFrame:
        def prefix_columns(lookup: DataFrame, prefix: str) -> DataFrame:
            flagged = lookup.withColumn("_used", self._is_used)
            return flagged.toDF(*[f"{prefix}_{name}" for name in flagged.columns])

        def get_value(name: str) -> Column:
            return coalesce(f"_hot_{name}", f"_cold_{name}")

        is_cold = isnull(f"_hot_{self.key[0]}") & ~any_null(self.key)
        hot_conditions = [col(name) == col(f"_hot_{name}") for name in self.key]
        cold_conditions = [
            when(is_cold, col(name)).otherwise(col(spread_by)) == col(f"_cold_{name}")
            for name in self.key
        ]
        with_hot = rows.join(
            broadcast(prefix_columns(self._hot, "_hot")), hot_conditions, "left"
        )
        joined = with_hot.join(
            prefix_columns(self.values, "_cold"), [is_cold, *cold_conditions], "left"
        )
        if how == "inner":
            joined = joined.filter(get_value("_used"))
        value_cols = [name for name in self.values.columns if name not in self.key]
        values = [
            when(get_value("_used"), get_value(name)).alias(name) for name in value_cols
        ]
        return joined.select(*dict.fromkeys([*self.key, *rows.columns]), *values)
