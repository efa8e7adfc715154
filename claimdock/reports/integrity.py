"""Completeness, consistency and plausibility checks for stored tables."""

from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from claimdock.entities import KEY, MEMBER, Entity
from claimdock.functions.hashing import alternate_key, row_hash
from claimdock.functions.text import is_blank
from claimdock.functions.values import any_of, sum_money
from claimdock.operators.checks import find_orphan_keys
from claimdock.operators.skew import SkewAwareLookup
from claimdock.operators.stage import is_valid
from claimdock.operators.versions import deduplicate_deliveries


class ForeignKey(NamedTuple):
    """A foreign key from a child column to the parent column of the same name."""

    child: DataFrame
    parent: DataFrame
    column: str


def count_rows_by_layer(layers: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``row_count`` of each ``layer``, including 0 for empty layers."""
    counts = [
        df.agg(lit(name).alias("layer"), count("*").alias("row_count"))
        for name, df in layers.items()
    ]
    return reduce(DataFrame.union, counts)


def find_foreign_key_violations(relations: Mapping[str, ForeignKey]) -> DataFrame:
    """Return the child key values that have no matching parent, for each ``relation``."""
    violations = [
        find_orphan_keys(*relation).select(
            lit(name).alias("relation"),
            col(relation.column).cast("string").alias("missing_value"),
            "child_rows",
        )
        for name, relation in relations.items()
    ]
    return reduce(DataFrame.union, violations)


def find_orphaned_details(
    details: Mapping[str, DataFrame],
    warehouse: DataFrame,
    quarantine: DataFrame,
    pending: DataFrame,
) -> DataFrame:
    """Return the claim IDs in each detail table that are missing from the warehouse.

    ``claim_state`` is the first that applies: ``held`` if the claim is quarantined, ``arriving``
    if it is in a file that has not been loaded yet, or ``unknown``.
    """
    relations = {
        name: ForeignKey(df, warehouse, "claim_id") for name, df in details.items()
    }
    orphans = find_foreign_key_violations(relations).toDF(
        "entity_name", "claim_id", "detail_rows"
    )
    claim_states = (
        quarantine.select("claim_id", lit(True).alias("is_held"))
        .union(pending.select("claim_id", lit(False)))
        .groupBy("claim_id")
        .agg(when(F.max("is_held"), "held").otherwise("arriving").alias("state"))
    )
    state = coalesce("state", lit("unknown")).alias("claim_state")
    return orphans.join(claim_states, "claim_id", "left").select(
        *orphans.columns, state
    )


def find_uncovered_claims(claims: DataFrame, member_feed: DataFrame) -> DataFrame:
    """Return claims without coverage in the member roster, with the reason in ``finding``.

    The member's latest valid version determines whether the service date is ``before_coverage`` or
    ``after_coverage``; null coverage dates are unbounded. Members without a valid version are
    reported as ``no_plan``, or as ``conflicting_rows`` if all their versions have conflicts.
    Members that never appeared in the roster are reported as ``unknown_member``.
    """
    is_conflict_free = ~col("conflicting")
    version = struct(
        (is_conflict_free & is_valid(MEMBER)).alias("is_valid"),
        is_conflict_free.alias("is_sound"),
        "delivery",
        "coverage_start_date",
        "coverage_end_date",
    )
    members = (
        deduplicate_deliveries(member_feed, MEMBER)
        .groupBy("member_id")
        .agg(F.max(version).alias("member"))
    )
    service_date = col("service_from_date")
    finding = (
        when(isnull("member"), "unknown_member")
        .when(~col("member.is_sound"), "conflicting_rows")
        .when(~col("member.is_valid"), "no_plan")
        .when(service_date < col("member.coverage_start_date"), "before_coverage")
        .when(service_date > col("member.coverage_end_date"), "after_coverage")
    )
    claim_counts = claims.groupBy("member_id").count()
    return (
        SkewAwareLookup(
            claim_counts.join(members, "member_id", "left"),
            ["member_id"],
            demand="count",
        )
        .join(claims)
        .select(
            "claim_sk",
            "member_id",
            service_date,
            finding.alias("finding"),
            "paid_amount",
        )
        .filter(isnotnull("finding"))
    )


def find_hash_mismatches(warehouse: DataFrame, entity: Entity) -> DataFrame:
    """Return rows whose stored alternate key or row hash differs from the recomputed value."""
    hash_state = (
        when(isnull("row_hash"), "missing")
        .when(col("row_hash") != col("expected_hash"), "stale")
        .otherwise("ok")
    )
    expected_cols = {
        "expected_key": alternate_key(entity, col("source_system")),
        "expected_hash": row_hash(entity),
    }
    return (
        warehouse.withColumns(expected_cols)
        .select(
            entity.surrogate_key,
            *entity.natural_key,
            (col(KEY) == col("expected_key")).alias("key_ok"),
            hash_state.alias("hash_state"),
            *expected_cols,
        )
        .filter("NOT key_ok OR hash_state != 'ok'")
    )


def find_implausible_claims(warehouse: DataFrame) -> DataFrame:
    """Return one row per claim and plausibility ``finding``; validation only checks for nulls."""
    service_date = col("service_from_date")
    paid = col("paid_amount")
    billed = col("billed_amount")
    rules = {
        "blank_member": is_blank("member_id"),
        "blank_provider": is_blank("provider_id"),
        "dates_reversed": col("service_to_date") < service_date,
        "decided_before_service": col("adjudication_date") < service_date,
        "negative_amount": (paid < 0) | (billed < 0),
        "paid_over_billed": paid > billed,
    }
    findings = array(*[when(condition, name) for name, condition in rules.items()])
    return (
        warehouse.filter(any_of(rules.values()))
        .select("claim_sk", explode(findings).alias("finding"), "claim_id")
        .filter(isnotnull("finding"))
    )


def summarize_claims_by_run(warehouse: DataFrame, run_log: DataFrame) -> DataFrame:
    """Aggregate claims by the run that last wrote them, and add details from the run log.

    Claims are aggregated before the join to avoid skew when one run wrote most of them.
    """
    was_updated = col("last_updated_date") > col("effective_start_date")
    run_totals = warehouse.groupBy("run_id").agg(
        count("*").alias("claim_count"),
        count_if(was_updated).alias("updated_count"),
        sum_money("paid_amount").alias("paid_total"),
    )
    return run_totals.join(
        run_log.withColumn("found", lit(True)), "run_id", "left"
    ).select(
        "run_id",
        isnotnull("found").alias("logged"),
        "group_name",
        "status",
        "start_time",
        "claim_count",
        "updated_count",
        "paid_total",
    )
