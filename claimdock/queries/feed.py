"""Data quality, sizing and history queries for the claim feed."""

from pyspark.sql import DataFrame, SparkSession

from claimdock.entities import CLAIM
from claimdock.functions.values import delivery_day
from claimdock.operators.checks import count_column_violations
from claimdock.queries.shared import write_and_read_back
from claimdock.reports import duplicates, estimates, feed_quality, history
from claimdock.sources.dataset import Dataset


def landing_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivered line that would be rejected at landing, with the reason."""
    data = Dataset(spark, data_dir)
    return feed_quality.find_rejected_lines(
        data["landing_files"], data["landing_lines"]
    )


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing, unknown or duplicate header columns, which cause silent data loss on load."""
    data = Dataset(spark, data_dir)
    return feed_quality.find_header_drift(data["landing_files"], data["landing_lines"])


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find claims with conflicting rows that would fail their delivery's extract phase."""
    return feed_quality.find_key_conflicts(
        Dataset(spark, data_dir)["claim_feed"], CLAIM
    )


def check_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls and values exceeding the maximum length, per delivery and column."""
    feed_df = Dataset(spark, data_dir)["claim_feed"]
    return count_column_violations(
        feed_df.select("*", delivery_day()), CLAIM, by=["delivery"]
    )


def cast_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dates and amounts that fail to cast and are silently loaded as null."""
    return feed_quality.find_cast_failures(Dataset(spark, data_dir)["claim_feed"])


def feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column per delivery, including drift in its missing-value rate."""
    return feed_quality.profile_columns(Dataset(spark, data_dir)["claim_feed"], CLAIM)


def delivery_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return landed record counts and amount totals per delivery and load outcome."""
    return feed_quality.compute_control_totals(Dataset(spark, data_dir)["claim_feed"])


def key_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find claim IDs that differ only in case, padding or zeros but load as separate claims."""
    data = Dataset(spark, data_dir)
    return feed_quality.find_id_variants(data["claim_feed"], data["dw_claim"])


def load_blockers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find delivered claims the warehouse would reject and the existing rows they conflict with."""
    data = Dataset(spark, data_dir)
    return feed_quality.find_blocked_claims(data["claim_feed"], data["dw_claim"])


def approx_feed_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct claim, member and provider counts per delivery, for sizing loads."""
    return estimates.estimate_cardinalities(Dataset(spark, data_dir)["claim_feed"])


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount quantiles per delivery to detect files with shifted or mis-scaled values."""
    return estimates.estimate_amount_quantiles(Dataset(spark, data_dir)["claim_feed"])


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which IDs, such as placeholders, appear in at least 1% of feed rows."""
    feed_df = Dataset(spark, data_dir)["claim_feed"]
    return estimates.find_heavy_hitters(
        feed_df, ["claim_id", "member_id", "provider_id"]
    )


def claim_history_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 history of the delivered claims."""
    return write_and_read_back(
        history.build_scd2_history(Dataset(spark, data_dir)["claim_feed"], CLAIM),
        "claim_history",
    )


def claim_status_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return claim counts and amount totals by status as of each delivery."""
    return history.build_status_snapshots(Dataset(spark, data_dir)["claim_feed"])


def stale_overwrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find late-arriving versions that overwrite a newer adjudication under last-write-wins."""
    return history.find_stale_versions(Dataset(spark, data_dir)["claim_feed"])


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize status transitions between consecutive delivered versions of each claim."""
    return history.summarize_status_transitions(Dataset(spark, data_dir)["claim_feed"])


def hold_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quarantined claims' ages from the feed, since each run resets their insert date."""
    return history.compute_quarantine_ages(Dataset(spark, data_dir)["claim_feed"])


def member_id_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster member IDs that replaced one another on a claim and may identify the same person."""
    return duplicates.cluster_member_ids(Dataset(spark, data_dir)["claim_feed"])
