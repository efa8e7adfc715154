"""Data quality reports on landed data, before it is loaded."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_position,
    array_size,
    bool_and,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    exists,
    explode,
    get,
    inline,
    isnotnull,
    isnull,
    lag,
    length,
    lit,
    octet_length,
    split,
    struct,
    when,
    zeroifnull,
)

from claimdock.entities import CLAIM, DEFAULT_SOURCE_SYSTEM, ENTITIES, KEY, Entity
from claimdock.functions.casts import is_cast_failure
from claimdock.functions.delimited import STANDARD_CSV
from claimdock.functions.hashing import alternate_key
from claimdock.functions.text import is_blank, normal_id
from claimdock.functions.values import (
    prevent_filter_pushdown,
    delivery_day,
    sum_money,
    concat_matching_names,
)
from claimdock.operators.checks import find_duplicate_keys
from claimdock.operators.extract import convert_fields, drop_null_keys
from claimdock.operators.landing import reject_reason
from claimdock.operators.load import find_foreign_keyed_rows
from claimdock.operators.skew import SkewAwareLookup
from claimdock.operators.stage import is_valid
from claimdock.sources.scratch import materialize


def find_rejected_lines(
    files: DataFrame, lines: DataFrame, entities: Mapping[str, Entity] = ENTITIES
) -> DataFrame:
    """Return archived lines rejected at landing, with their first ``reason`` and ``field_count``.

    Width limits come from the layout for the file's ``entity_name``; unknown layouts and columns
    have no limits. Neither side of the join is aggregated, so Spark can broadcast ``files`` when
    it is small and otherwise split skewed partitions automatically.
    """
    header = split("header_text", STANDARD_CSV.separator)
    limit_cases = [
        when(col("entity_name") == name, _width_limits(header, entity))
        for name, entity in entities.items()
    ]
    file_metadata = files.select(
        "file_id",
        "folder_path",
        "file_name",
        array_size(header).alias("header_size"),
        coalesce(*limit_cases).alias("limits"),
    )
    fields = col("fields")

    def exceeds_width(limit: Column) -> Column:
        field = get(fields, limit["position"])
        width = limit["width"]
        return (octet_length(field) > width) & (
            length(STANDARD_CSV.value(field)) > width
        )

    reason = reject_reason(fields, col("header_size"), exists("limits", exceeds_width))
    return (
        lines.filter(~is_blank("line_text"))
        .join(file_metadata, "file_id")
        .withColumn(
            "fields", prevent_filter_pushdown(STANDARD_CSV.split(col("line_text")))
        )
        .select(
            "line_id",
            "folder_path",
            "file_name",
            reason.alias("reason"),
            array_size(fields).alias("field_count"),
        )
        .filter(isnotnull("reason"))
    )


def _width_limits(header: Column, entity: Entity) -> Column:
    """Return each field's maximum ``width`` and zero-based header ``position`` (-1 if absent)."""
    return array(
        *[
            struct(
                (array_position(header, field.header) - 1)
                .cast("int")
                .alias("position"),
                lit(field.width).alias("width"),
            )
            for field in entity.landed_fields
        ]
    )


def find_header_drift(
    files: DataFrame, lines: DataFrame, entities: Mapping[str, Entity] = ENTITIES
) -> DataFrame:
    """Return header columns that deviate from each file's layout, with the affected line count.

    Header drift does not fail a load. A ``missing`` column silently lands as null, and an
    ``unknown`` or ``repeated`` column is ignored, so renaming a column upstream loses its data.
    """
    actual = col("names")
    expected = col("expected")
    header_cases = [
        when(col("entity_name") == name, lit([f.header for f in entity.landed_fields]))
        for name, entity in entities.items()
    ]
    duplicates = F.filter(
        actual, lambda name, index: array_position(actual, name) <= index
    )
    findings = {
        "missing": array_except(expected, actual),
        "unknown": array_except(actual, expected),
        "repeated": array_distinct(duplicates),
    }
    file_cols = ["file_id", "folder_path", "file_name"]
    return (
        files.withColumn("names", split("header_text", STANDARD_CSV.separator))
        .withColumn("expected", coalesce(*header_cases))
        .withColumns(findings)
        .unpivot(file_cols, list(findings), "finding", "columns")
        .join(lines.groupBy("file_id").count(), "file_id", "left")
        .select(
            "folder_path",
            "file_name",
            explode("columns").alias("column_name"),
            "finding",
            zeroifnull("count").alias("line_count"),
        )
    )


def find_key_conflicts(feed: DataFrame, entity: Entity) -> DataFrame:
    """Return natural keys with conflicting rows in a delivery, and the columns that differ.

    Most keys are unique, so only rows with duplicate keys are cast and then compared.
    """
    key_cols = ["delivery", *entity.natural_key]
    landed = drop_null_keys(feed, entity).select(delivery_day(), *entity.columns)
    duplicates = SkewAwareLookup(
        find_duplicate_keys(landed, key_cols), key_cols, demand="row_count"
    ).join(landed)
    distinct_rows = (
        convert_fields(duplicates, entity)
        .groupBy("delivery", *entity.columns)
        .agg(count("*").alias("copies"))
    )
    conflict_checks = {
        name: (F.min(name) != F.max(name)) | count(name).between(1, count("*") - 1)
        for name in entity.columns
        if name not in entity.natural_key
    }
    return (
        distinct_rows.groupBy(*key_cols)
        .agg(
            F.sum("copies").alias("record_count"),
            count("*").alias("distinct_rows"),
            concat_matching_names(conflict_checks).alias("differing_columns"),
        )
        .filter("distinct_rows > 1")
    )


def find_cast_failures(feed: DataFrame) -> DataFrame:
    """Return date and amount strings that cast to null, with their column, counts and dates."""
    failures = [
        when(
            is_cast_failure(field),
            struct(
                lit(field.name).alias("column_name"), col(field.name).alias("lost_text")
            ),
        )
        for field in CLAIM.converted_fields
    ]
    return (
        feed.select("claim_id", "load_date", explode(array(*failures)).alias("loss"))
        .filter(isnotnull("loss"))
        .groupBy("loss.column_name", "loss.lost_text")
        .agg(
            count("*").alias("row_count"),
            count_distinct("claim_id").alias("claim_count"),
            F.min("load_date").alias("first_seen"),
            F.max("load_date").alias("last_seen"),
        )
    )


def profile_columns(feed: DataFrame, entity: Entity) -> DataFrame:
    """Compute each column's exact distinct count, mode and missing-value rate per delivery.

    ``previous_missing_share`` holds the rate from the previous delivery, to help detect drift.
    """
    column_names = [field.name for field in entity.landed_fields]
    frequencies = (
        feed.select(delivery_day(), *column_names)
        .unpivot("delivery", column_names, "column_name", "value")
        .groupBy("delivery", "column_name", "value")
        .agg(count("*").alias("rows"))
    )
    row_count = col("rows")
    has_value = isnotnull("value")
    mode = F.min(when(has_value, struct((-row_count).alias("rank"), "value")))
    missing_count = F.sum(when(~has_value | is_blank("value"), row_count).otherwise(0))
    column_window = Window.partitionBy("column_name").orderBy("delivery")
    return (
        frequencies.groupBy("delivery", "column_name")
        .agg(
            F.sum(row_count).alias("row_count"),
            count("value").alias("distinct_count"),
            mode["value"].alias("top_value"),
            zeroifnull(-mode["rank"]).alias("top_count"),
            (missing_count / F.sum(row_count)).alias("missing_share"),
        )
        .withColumn("previous_missing_share", lag("missing_share").over(column_window))
    )


def compute_control_totals(feed: DataFrame) -> DataFrame:
    """Compute record counts and amounts by delivery and ``fate`` that reconcile to the landed data.

    Each record is classified as ``no_key``, ``repeat``, ``conflict``, ``held`` or ``valid``.
    """
    distinct_rows = (
        convert_fields(feed, CLAIM)
        .groupBy(delivery_day(), *CLAIM.columns)
        .agg((count("*") - 1).alias("repeats"))
    )

    def subtotal(outcome: Column, weight: Column) -> Column:
        return struct(
            when(isnull("claim_id"), "no_key").otherwise(outcome).alias("fate"),
            F.sum(weight).alias("records"),
            sum_money(weight * col("paid_amount")).alias("paid"),
            sum_money(weight * col("billed_amount")).alias("billed"),
        )

    outcome = when(count("*") > 1, "conflict").when(bool_and(is_valid(CLAIM)), "valid")
    subtotals = [
        subtotal(outcome.otherwise("held"), lit(1)),
        subtotal(lit("repeat"), col("repeats")),
    ]
    return (
        distinct_rows.groupBy("delivery", "claim_id")
        .agg(array(*subtotals).alias("shares"))
        .select("delivery", inline("shares"))
        .filter("records > 0")
        .groupBy("delivery", "fate")
        .agg(
            F.sum("records").alias("record_count"),
            sum_money("paid").alias("paid_total"),
            sum_money("billed").alias("billed_total"),
        )
    )


def find_id_variants(feed: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Return claim IDs that share a ``normal_id``, with row counts for each variant."""
    feed_ids, warehouse_ids = (
        df.select("claim_id", lit(is_feed).alias("is_feed"))
        for df, is_feed in ((feed, True), (warehouse, False))
    )
    id_counts = materialize(
        drop_null_keys(feed_ids.union(warehouse_ids), CLAIM)
        .groupBy("claim_id")
        .agg(
            count_if("is_feed").alias("feed_rows"),
            count_if(~col("is_feed")).alias("warehouse_rows"),
        )
        .withColumn("normal_id", normal_id("claim_id"))
    )
    collisions = find_duplicate_keys(id_counts, ["normal_id"]).withColumnRenamed(
        "row_count", "spellings"
    )
    return (
        SkewAwareLookup(collisions, ["normal_id"], demand="spellings")
        .join(id_counts)
        .select("claim_id", "normal_id", "spellings", "feed_rows", "warehouse_rows")
    )


def find_blocked_claims(
    feed: DataFrame, warehouse: DataFrame, source_system: str = DEFAULT_SOURCE_SYSTEM
) -> DataFrame:
    """Return valid feed claims that would fail to load, each with the blocking warehouse row."""
    valid_claims = (
        drop_null_keys(feed, CLAIM)
        .filter(is_valid(CLAIM))
        .select("claim_id", delivery_day())
        .groupBy("claim_id")
        .agg(
            F.min("delivery").alias("first_delivery"),
            count_distinct("delivery").alias("delivery_count"),
        )
    )
    source_key = alternate_key(CLAIM, lit(source_system))
    # Blocking rows match on the alternate key if their hash is missing, else on the exact claim ID.
    missing_hashes = warehouse.filter(isnull("row_hash")).withColumn(
        "reason", lit("missing_hash")
    )
    id_conflicts = find_foreign_keyed_rows(warehouse, CLAIM, source_system).withColumns(
        {KEY: source_key, "reason": lit("claim_id_taken")}
    )
    blocking_rows = missing_hashes.unionByName(id_conflicts).withColumnsRenamed(
        {"claim_id": "stored_id", "source_system": "stored_source"}
    )
    return (
        valid_claims.withColumn(KEY, source_key)
        .join(blocking_rows, KEY)
        .filter("reason = 'missing_hash' OR stored_id = claim_id")
        .select(
            "claim_id",
            "claim_sk",
            "reason",
            "stored_source",
            "first_delivery",
            "delivery_count",
        )
    )
