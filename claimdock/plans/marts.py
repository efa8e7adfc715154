"""Reporting data marts derived from the warehouse."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_format,
    lit,
    posexplode,
    when,
    zeroifnull,
)

from claimdock.entities import BATCH_ROWS, CLAIM, KEY
from claimdock.functions.values import MONEY_TOTAL, sum_money
from claimdock.operators.skew import SkewAwareLookup
from claimdock.operators.stage import is_valid
from claimdock.sources.location import Location
from claimdock.sources.scratch import materialize
from claimdock.sources.table import Table


def publish_claims_by_month(claims_df: DataFrame, location: Location) -> Table:
    """Write the claims partitioned by ``service_month``, overwriting any previous output.

    The rebalance hint keeps the file count per month low, while still splitting months that are
    too large for one task.
    """
    month = coalesce(date_format("service_from_date", "yyyy-MM"), lit("unknown"))
    output_df = claims_df.withColumn("service_month", month)
    table = Table(
        location,
        output_df.schema,
        partition_by=["service_month"],
        rows_per_file=BATCH_ROWS,
    )
    table.replace(output_df.hint("rebalance", "service_month"))
    return table


def build_publication_manifest(published_df: DataFrame) -> DataFrame:
    """Return control totals per published month, so consumers can reconcile their copy."""
    return published_df.groupBy("service_month").agg(
        count("*").alias("claim_count"),
        sum_money("paid_amount").alias("paid_total"),
        sum_money("billed_amount").alias("billed_total"),
        F.min("claim_sk").alias("min_claim_sk"),
        F.max("claim_sk").alias("max_claim_sk"),
        F.max("last_updated_date").alias("last_updated"),
    )


def build_claim_mart(
    claims_df: DataFrame,
    members_df: DataFrame,
    providers_df: DataFrame,
    diagnoses_df: DataFrame,
    adjustments_df: DataFrame,
) -> DataFrame:
    """Join loaded tables into one row per claim with its plan, provider, diagnoses and adjustments.

    Details are aggregated per claim before the join to avoid fan-out. The claims are scanned twice:
    once to find skewed member and provider keys, whose rows are broadcast, and once for the join.
    """
    first_diagnosis = F.max(when(col("sequence_no") == "1", col("diagnosis_code")))
    details_df = (
        diagnoses_df.select("claim_id", "sequence_no", "diagnosis_code")
        .unionByName(
            adjustments_df.select("claim_id", "adjustment_id", "adjustment_amount"),
            allowMissingColumns=True,
        )
        .groupBy("claim_id")
        .agg(
            count("sequence_no").alias("diagnosis_count"),
            first_diagnosis.alias("first_diagnosis"),
            count("adjustment_id").alias("adjustment_count"),
            sum_money("adjustment_amount").alias("adjustment_total"),
        )
    )
    id_cols = ("claim_sk", KEY, "claim_id", "member_id", "provider_id")
    mart_df = claims_df.select(
        *id_cols, "service_from_date", "claim_status", "paid_amount", "billed_amount"
    )
    dimensions = {
        "member_id": members_df.select("member_id", "member_sk", "plan_code"),
        "provider_id": providers_df.select(
            "provider_id", "provider_sk", "provider_name", "specialty"
        ),
    }
    foreign_keys_df = claims_df.select(
        posexplode(array(*dimensions)).alias("dimension", "id")
    )
    key_counts_df = materialize(foreign_keys_df.groupBy("dimension", "id").count())
    for index, (join_key, dim_df) in enumerate(dimensions.items()):
        counts_df = key_counts_df.filter(col("dimension") == index).select(
            col("id").alias(join_key), "count"
        )
        lookup = SkewAwareLookup(
            counts_df.join(dim_df, join_key, "left"), [join_key], demand="count"
        )
        mart_df = lookup.join(mart_df, "left", spread_by="claim_id").drop("count")
    agg_cols = ("diagnosis_count", "adjustment_count", "adjustment_total")
    joined_df = mart_df.join(details_df, "claim_id", "left").withColumns(
        {c: zeroifnull(c) for c in agg_cols}
    )
    return joined_df.select(
        *id_cols, *[name for name in joined_df.columns if name not in id_cols]
    )


class ProviderTotals:
    """Claim counts and paid totals per provider, maintained incrementally."""

    def __init__(self, location: Location) -> None:
        schema = f"provider_id string, claim_count bigint, paid_total {MONEY_TOTAL}"
        self.table = Table(location, schema, key=["provider_id"])

    def rebuild(self, warehouse_df: DataFrame) -> None:
        """Recompute the totals from the full warehouse."""
        self.table.replace(
            warehouse_df.groupBy("provider_id").agg(
                count("*").alias("claim_count"),
                sum_money("paid_amount").alias("paid_total"),
            )
        )

    def apply(self, batch_df: DataFrame, warehouse_df: DataFrame) -> DataFrame:
        """Update the totals from a raw batch that is not yet in ``warehouse_df``.

        Each valid row is added to its provider's totals, and the row it replaces is subtracted from
        its previous provider's. Returns ``claim_change`` and ``paid_change`` per affected provider.
        """
        incoming_df = batch_df.filter(is_valid(CLAIM))
        replaced_df = warehouse_df.join(incoming_df, KEY, "left_semi")
        added_df, removed_df = (
            df.select("provider_id", "paid_amount", lit(sign).alias("sign"))
            for df, sign in ((incoming_df, 1), (replaced_df, -1))
        )
        changes_df = materialize(
            added_df.union(removed_df)
            .groupBy("provider_id")
            .agg(
                F.sum("sign").alias("claim_change"),
                sum_money(col("sign") * col("paid_amount")).alias("paid_change"),
            )
        )
        self.table.upsert(
            changes_df.join(self.table.read(), "provider_id", "left").select(
                "provider_id",
                (zeroifnull("claim_count") + col("claim_change")).alias("claim_count"),
                (zeroifnull("paid_total") + col("paid_change")).alias("paid_total"),
            )
        )
        return changes_df
