"""Detect claims that pass validation but are outliers for their provider."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    col,
    count,
    datediff,
    get,
    greatest,
    lit,
    percentile_approx,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from claimdock.operators.skew import SkewAwareLookup

REVIEW_SCORE = 5.0

# Claim count at which a provider's own profile and the overall profile are weighted equally.
_PRIOR_CLAIMS = 5
# The 10th and 90th percentiles of a normal distribution are this many standard deviations apart.
_DECILE_RANGE = 2.563
# Floor on each measure's spread, so that near-constant data doesn't make every deviation extreme.
_MIN_SPREAD = {
    "billed_amount": 0.1,
    "paid_share": 0.02,
    "stay_days": 0.5,
    "decision_days": 0.25,
}


def _measures() -> dict[str, Column]:
    """Return the measures used to compare claims, transformed to be roughly symmetric."""
    paid = col("paid_amount").cast("double")
    billed = col("billed_amount").cast("double")
    return {
        "billed_amount": asinh(billed),
        "paid_share": when(
            col("claim_status") == "PAID", asinh(try_divide(paid, billed))
        ),
        "stay_days": asinh(datediff("service_to_date", "service_from_date") / 3),
        "decision_days": asinh(datediff("adjudication_date", "service_from_date") / 10),
    }


def _deciles(measure: Column) -> Column:
    return percentile_approx(measure, [0.1, 0.5, 0.9])


@dataclass(frozen=True)
class AnomalyModel:
    """Robust estimates of each measure's centre and spread, overall and per provider.

    Percentiles are used because the training data itself contains anomalies. Estimates for
    providers with few claims are shrunk towards the overall profile.
    """

    overall: dict[str, list[float]]
    providers: SkewAwareLookup

    @classmethod
    def fit(cls, claims: DataFrame) -> AnomalyModel:
        """Profile claims with mergeable sketches, so that large providers don't cause task skew."""
        measures = _measures()
        overall = claims.agg(
            *[_deciles(value).alias(name) for name, value in measures.items()]
        )
        profiles = [
            struct(
                count(value).alias("claims"), _deciles(value).alias("deciles")
            ).alias(name)
            for name, value in measures.items()
        ]
        providers = claims.groupBy("provider_id").agg(
            count("*").alias("_rows"), struct(*profiles).alias("_profile")
        )
        deciles = {
            name: values or [0.0] * 3
            for name, values in overall.head().asDict().items()
        }
        return cls(deciles, SkewAwareLookup(providers, ["provider_id"], demand="_rows"))

    def score(
        self, claims: DataFrame, review_threshold: float = REVIEW_SCORE
    ) -> DataFrame:
        """Add ``anomaly_score``, the ``top_measure`` that produced it, and a ``needs_review`` flag.

        The score is the claim's largest absolute robust z-score relative to its provider. It is 0
        if all of the claim's measures are null.
        """
        z_scores = [
            struct(
                self._distance(name, value).alias("score"), lit(name).alias("measure")
            )
            for name, value in _measures().items()
        ]
        score = col("_top.score")
        return (
            self.providers.join(claims, "left")
            .withColumn("_top", greatest(*z_scores))
            .select(
                *claims.columns,
                zeroifnull(score).alias("anomaly_score"),
                when(score.isNotNull(), col("_top.measure")).alias("top_measure"),
                (zeroifnull(score) >= review_threshold).alias("needs_review"),
            )
        )

    def _distance(self, name: str, value: Column) -> Column:
        n_claims = col(f"_profile.{name}.claims")
        weight = n_claims / (n_claims + _PRIOR_CLAIMS)
        p10, median, p90 = (
            overall
            + zeroifnull(weight * (get(f"_profile.{name}.deciles", index) - overall))
            for index, overall in enumerate(self.overall[name])
        )
        spread = greatest((p90 - p10) / _DECILE_RANGE, lit(_MIN_SPREAD[name]))
        return F.abs(value - median) / spread
