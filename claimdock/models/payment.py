"""Predict a claim's final paid amount, for reserving against pending claims."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, coalesce, col, greatest, least, lit

from claimdock.models.effects import KeyEffects


def is_settled() -> Column:
    """Return whether a claim was paid an amount between zero and its positive billed amount."""
    billed = col("billed_amount")
    in_range = (billed > 0) & col("paid_amount").between(0, billed)
    return (col("claim_status") == "PAID") & in_range


@dataclass(frozen=True)
class PaymentModel:
    """Models the paid-to-billed ratio as the overall mean plus a provider random effect,
    since the ratio depends on each provider's contracted rates."""

    mean_share: float
    providers: KeyEffects

    @classmethod
    def fit(cls, claims: DataFrame) -> PaymentModel:
        """Fit the model on settled claims. If there are none, it predicts payment in full."""
        settled = claims.filter(is_settled())
        paid_ratio = col("paid_amount").cast("double") / col("billed_amount").cast(
            "double"
        )
        (mean,) = settled.agg(coalesce(avg(paid_ratio), lit(1.0))).head()
        return cls(
            mean, KeyEffects.fit(settled, "provider_id", paid_ratio - mean, lit(1.0))
        )

    def score(self, claims: DataFrame) -> DataFrame:
        """Add ``expected_paid``, clipped between zero and the billed amount."""
        baseline = claims.withColumn("_share", lit(self.mean_share))
        adjusted = self.providers.add_to(baseline, "_share")
        paid_ratio = least(greatest("_share", lit(0.0)), lit(1.0))
        expected_paid = paid_ratio * col("billed_amount").cast("double")
        return adjusted.withColumn("expected_paid", expected_paid).drop("_share")
