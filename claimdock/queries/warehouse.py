"""Warehouse audit and reporting queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, zeroifnull

from claimdock.entities import CLAIM, CLAIM_ADJUSTMENT, CLAIM_DIAGNOSIS
from claimdock.plans.marts import (
    ProviderTotals,
    build_publication_manifest,
    publish_claims_by_month,
)
from claimdock.queries.shared import create_archive, with_hex_hashes
from claimdock.reports import duplicates, integrity, payments
from claimdock.reports.integrity import ForeignKey
from claimdock.sources.dataset import Dataset
from claimdock.sources.scratch import new_scratch_folder


def check_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return foreign key values that reference a missing group, run or member."""
    data = Dataset(spark, data_dir)
    groups_df = data["table_group"]
    run_log_df = data["run_log"]
    claims_df = data["dw_claim"]
    return integrity.find_foreign_key_violations(
        {
            "entity_group": ForeignKey(
                data["source_table_load"], groups_df, "group_id"
            ),
            "run_group": ForeignKey(run_log_df, groups_df, "group_name"),
            "claim_run": ForeignKey(claims_df, run_log_df, "run_id"),
            "call_run": ForeignKey(data["run_calls"], run_log_df, "run_id"),
            "claim_member": ForeignKey(claims_df, data["member_feed"], "member_id"),
        }
    )


def orphan_claim_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delivered diagnoses and adjustments with no warehouse claim, and the claim's state."""
    data = Dataset(spark, data_dir)
    archive = create_archive(data)
    accepted_by_entity = {
        entity.name: archive.read_layout(entity).filter(isnull("reject_reason"))
        for entity in (CLAIM, CLAIM_DIAGNOSIS, CLAIM_ADJUSTMENT)
    }
    claims_df = accepted_by_entity.pop(CLAIM.name)
    return integrity.find_orphaned_details(
        accepted_by_entity, data["dw_claim"], data["hold_claim"], claims_df
    )


def claims_outside_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return warehouse claims with no coverage in the member roster, and their paid amounts."""
    data = Dataset(spark, data_dir)
    return integrity.find_uncovered_claims(data["dw_claim"], data["member_feed"])


def warehouse_hash_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return warehouse rows whose stored key or row hash differs from the recomputed value."""
    return with_hex_hashes(
        integrity.find_hash_mismatches(Dataset(spark, data_dir)["dw_claim"], CLAIM)
    )


def warehouse_plausibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return warehouse claims that fail plausibility checks."""
    return integrity.find_implausible_claims(Dataset(spark, data_dir)["dw_claim"])


def run_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize warehouse rows by the run that last wrote them, showing failed or unlogged runs."""
    data = Dataset(spark, data_dir)
    return integrity.summarize_claims_by_run(data["dw_claim"], data["run_log"])


def duplicate_claim_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clusters of likely duplicate warehouse claims, with the total paid per cluster."""
    return duplicates.cluster_duplicate_claims(Dataset(spark, data_dir)["dw_claim"])


def warehouse_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the warehouse by service month, and return the publication manifest."""
    claims_df = Dataset(spark, data_dir)["dw_claim"]
    return build_publication_manifest(
        publish_claims_by_month(
            claims_df, new_scratch_folder(spark, "published")
        ).read()
    )


def provider_totals_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild provider totals, merge in the pending batch, and return totals and changes."""
    data = Dataset(spark, data_dir)
    totals = ProviderTotals(new_scratch_folder(spark, "provider_totals"))
    totals.rebuild(data["dw_claim"])
    changes_df = totals.apply(data["raw_claim"], data["dw_claim"])
    joined_df = totals.table.read().join(changes_df, "provider_id", "left")
    return joined_df.withColumns(
        {c: zeroifnull(c) for c in ("claim_change", "paid_change")}
    )


def claims_monthly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate claim and member counts and amounts by service month and status, with subtotals."""
    return payments.build_monthly_rollup(Dataset(spark, data_dir)["dw_claim"])


def provider_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank providers by total paid, with member count, denial rate and share of all payments."""
    return payments.build_provider_scorecard(Dataset(spark, data_dir)["dw_claim"])


def member_paid_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's claim timeline with the year-to-date paid amount."""
    return payments.build_member_timelines(Dataset(spark, data_dir)["dw_claim"])


def adjudication_lag_triangle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cumulative payments by service month and adjudication lag."""
    return payments.build_lag_triangle(Dataset(spark, data_dir)["dw_claim"])


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 1% sample of each provider's claims for manual audit."""
    return payments.sample_per_provider(Dataset(spark, data_dir)["dw_claim"])
