"""Detection of likely duplicate records using connected components."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from claimdock.functions.text import is_blank, normal_id
from claimdock.functions.values import sum_money
from claimdock.operators.components import connected_components
from claimdock.operators.skew import SkewAwareLookup
from claimdock.sources.scratch import materialize

SERVICE_KEY_COLUMNS = ("member_id", "provider_id", "service_from_date", "billed_amount")
UNKNOWN_MEMBER = "UNKNOWN"


def cluster_duplicate_claims(claims_df: DataFrame) -> DataFrame:
    """Cluster claims that share a service key or normalized ID, with the total paid per cluster."""
    services_df = claims_df.select("claim_sk", *SERVICE_KEY_COLUMNS).dropna()
    ids_df = claims_df.select("claim_sk", normal_id("claim_id").alias("normal_id"))
    edges_df = _build_edges(services_df, "claim_sk", SERVICE_KEY_COLUMNS).union(
        _build_edges(ids_df, "claim_sk", ["normal_id"])
    )
    components_df = connected_components(edges_df).withColumnRenamed("node", "claim_sk")
    linked_df = claims_df.select("claim_sk", "claim_id", "paid_amount").join(
        components_df, "claim_sk"
    )
    clustered_df = _with_cluster_totals(
        materialize(linked_df),
        F.min("claim_sk").alias("cluster_sk"),
        sum_money("paid_amount").alias("cluster_paid"),
    )
    return clustered_df.select(
        "claim_sk", "claim_id", "cluster_sk", "cluster_size", "cluster_paid"
    )


def cluster_member_ids(feed_df: DataFrame) -> DataFrame:
    """Cluster member IDs that appear on the same claim, ignoring blank and placeholder IDs."""
    has_valid_ids = (
        ~is_blank("claim_id")
        & ~is_blank("member_id")
        & (col("member_id") != UNKNOWN_MEMBER)
    )
    pairs_df = feed_df.filter(has_valid_ids).select("claim_id", "member_id")
    components_df = connected_components(
        _build_edges(pairs_df, "member_id", ["claim_id"])
    )
    clustered_df = _with_cluster_totals(
        components_df, F.min("node").alias("cluster_id")
    )
    return clustered_df.select(
        col("node").alias("member_id"), "cluster_id", "cluster_size"
    )


def _build_edges(
    df: DataFrame, node_column: str, match_keys: Sequence[str]
) -> DataFrame:
    """Link each node to the minimum node with the same match keys, avoiding all-pairs edges."""
    groups_df = df.groupBy(*match_keys).agg(
        F.min(node_column).alias("right"),
        F.max(node_column).alias("greatest"),
        count("*").alias("rows"),
    )
    matched_df = SkewAwareLookup(
        groups_df, match_keys, demand="rows", only=expr("right != greatest")
    ).join(df)
    return matched_df.select(col(node_column).alias("left"), "right").filter(
        "left != right"
    )


def _with_cluster_totals(components_df: DataFrame, *agg_exprs: Column) -> DataFrame:
    totals_df = components_df.groupBy("component").agg(
        count("*").alias("cluster_size"), *agg_exprs
    )
    return SkewAwareLookup(totals_df, ["component"], demand="cluster_size").join(
        components_df
    )
