"""Queries that train models on warehouse data and score its claims."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from claimdock.models.anomaly import AnomalyModel
from claimdock.models.denial import DenialModel, is_denied
from claimdock.models.payment import PaymentModel, is_settled
from claimdock.sources.dataset import Dataset

TRAIN_BEFORE = date(2024, 7, 1)


def _split_by_date(claims: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    is_before_cutoff = col("service_from_date") < lit(cutoff.isoformat()).cast("date")
    return claims.filter(is_before_cutoff), claims.filter(~is_before_cutoff)


def denial_risk_model(
    spark: SparkSession, data_dir: str, split: date = TRAIN_BEFORE
) -> DataFrame:
    """Train on claims with service dates before ``split``; score denial risk from that date on."""
    train_df, test_df = _split_by_date(Dataset(spark, data_dir)["dw_claim"], split)
    scored_df = DenialModel.fit(train_df).score(test_df)
    return scored_df.select("claim_sk", is_denied().alias("denied"), "denial_risk")


def paid_amount_model(
    spark: SparkSession, data_dir: str, split: date = TRAIN_BEFORE
) -> DataFrame:
    """Train on claims with service dates before ``split``; predict payments from that date on."""
    billed_df = Dataset(spark, data_dir)["dw_claim"].filter("billed_amount > 0")
    train_df, test_df = _split_by_date(billed_df, split)
    actual_paid = when(is_settled(), col("paid_amount")).alias("actual_paid")
    scored_df = PaymentModel.fit(train_df).score(test_df)
    return scored_df.select("claim_sk", "billed_amount", actual_paid, "expected_paid")


def claim_anomaly_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each warehouse claim's anomaly score relative to its provider and flag outliers."""
    claims = Dataset(spark, data_dir)["dw_claim"]
    output_columns = (
        "claim_sk",
        "claim_id",
        "provider_id",
        "anomaly_score",
        "top_measure",
        "needs_review",
    )
    return AnomalyModel.fit(claims).score(claims).select(*output_columns)
