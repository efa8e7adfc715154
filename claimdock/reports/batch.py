"""Dry-run reports on how a pending raw batch would affect the warehouse and quarantine."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from claimdock.entities import CLAIM, KEY, Entity
from claimdock.functions.hashing import row_hash
from claimdock.functions.values import (
    prevent_filter_pushdown,
    sum_money,
    concat_matching_names,
)
from claimdock.operators.load import CHANGED, NEW, classify_by_hash
from claimdock.operators.stage import hold_reason, is_valid, validate, with_row_hash


def plan_routes(
    batch_df: DataFrame, warehouse_df: DataFrame, entity: Entity
) -> DataFrame:
    """Return each row's change code and ``route``: ``insert``, ``update``, ``skip`` or ``hold``."""
    change_code = col("data_change_code")
    route = (
        when(col("is_error"), "hold")
        .when(change_code == NEW, "insert")
        .when(change_code == CHANGED, "update")
        .otherwise("skip")
    )
    staged_df = validate(with_row_hash(batch_df, entity), entity)
    return classify_by_hash(staged_df, warehouse_df, entity).select(
        KEY,
        *entity.natural_key,
        entity.surrogate_key,
        change_code,
        route.alias("route"),
    )


def get_retry_outcomes(
    hold_df: DataFrame, batch_df: DataFrame, entity: Entity
) -> DataFrame:
    """Return the retry ``outcome`` of each quarantined row.

    If its key is in the batch, it is ``repaired`` by a valid row or ``replaced`` by an invalid one.
    Otherwise it is revalidated unchanged, and either ``released`` or ``retained``.
    """
    incoming_df = batch_df.select(
        KEY, struct(hold_reason(entity).alias("reason")).alias("arrival")
    )
    is_in_batch = isnotnull("arrival")
    new_reason = when(is_in_batch, col("arrival.reason")).otherwise(hold_reason(entity))
    outcome = (
        when(is_in_batch & new_reason.isNull(), "repaired")
        .when(is_in_batch, "replaced")
        .when(new_reason.isNull(), "released")
        .otherwise("retained")
    )
    return hold_df.join(incoming_df, KEY, "left").select(
        KEY,
        *entity.natural_key,
        col("hold_reason").alias("old_reason"),
        outcome.alias("outcome"),
        new_reason.alias("new_reason"),
    )


def find_field_changes(
    batch_df: DataFrame, warehouse_df: DataFrame, entity: Entity
) -> DataFrame:
    """Return the old and new values, as strings, of each field changed by a valid batch row."""
    compared_columns = [*entity.columns, "source_system"]
    old_df = warehouse_df.select(
        KEY, entity.surrogate_key, struct(*compared_columns).alias("old")
    )
    new_df = batch_df.filter(is_valid(entity)).select(
        KEY, struct(*compared_columns).alias("new")
    )
    value_pairs = [
        struct(
            lit(name).alias("column_name"),
            col(f"old.{name}").cast("string").alias("old_value"),
            col(f"new.{name}").cast("string").alias("new_value"),
        )
        for name in compared_columns
    ]
    return (
        new_df.join(old_df, KEY)
        .filter("old != new")
        .select(entity.surrogate_key, inline(array(*value_pairs)))
        .filter("old_value IS DISTINCT FROM new_value")
    )


def find_undetected_changes(
    batch_df: DataFrame, warehouse_df: DataFrame, entity: Entity
) -> DataFrame:
    """Find warehouse rows that a load would skip because row hashes match although values differ.

    The ``cause`` is ``ambiguous_hash`` if both versions produce the same hash, and ``stale_hash``
    if the stored values were edited without updating the row hash.
    """
    row_values = struct(*entity.columns)
    valid_df = batch_df.filter(is_valid(entity))
    change_conditions = {
        name: ~col(name).eqNullSafe(col(f"new.{name}")) for name in entity.columns
    }
    cause = when(row_hash(entity) == col("row_hash"), "ambiguous_hash").otherwise(
        "stale_hash"
    )
    return (
        valid_df.select(
            KEY,
            prevent_filter_pushdown(row_hash(entity)).alias("row_hash"),
            row_values.alias("new"),
        )
        .join(warehouse_df, [KEY, "row_hash"])
        .filter(row_values != col("new"))
        .select(
            entity.surrogate_key,
            *entity.natural_key,
            concat_matching_names(change_conditions).alias("differing_columns"),
            cause.alias("cause"),
        )
    )


def reconcile(layers: Mapping[str, DataFrame]) -> DataFrame:
    """Count claim keys by the layers that contain them, with billed totals and mismatch counts.

    The layers are unioned and grouped by key, which takes one shuffle and avoids outer joins.
    """
    row_values = struct(*CLAIM.columns)
    unioned_df = reduce(
        DataFrame.union,
        [
            df.select(KEY, lit(name).alias("layer"), *CLAIM.columns)
            for name, df in layers.items()
        ],
    )
    layer_conditions = {name: col("layer") == name for name in layers}
    by_key_df = unioned_df.groupBy(KEY).agg(
        (F.min(row_values) != F.max(row_values)).alias("disagrees"),
        *[
            bool_or(in_layer).alias(f"in_{name}")
            for name, in_layer in layer_conditions.items()
        ],
        *[
            F.max(when(in_layer, col("billed_amount"))).alias(name)
            for name, in_layer in layer_conditions.items()
        ],
    )
    return by_key_df.groupBy(*[f"in_{name}" for name in layers]).agg(
        count("*").alias("key_count"),
        count_if("disagrees").alias("disagreeing"),
        *[sum_money(name).alias(f"{name}_billed") for name in layers],
    )
