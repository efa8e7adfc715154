"""Predict a claim's denial probability from features available at submission time."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    exp,
    greatest,
    isnull,
    least,
    lit,
    log1p,
    weekday,
    when,
    zeroifnull,
)

from claimdock.models.effects import KeyEffects

_EFFECT_KEYS = ("provider_id", "member_id")
_LOG_ODDS_LIMIT = 12.0


def is_denied() -> Column:
    """Return true for denied claims, false for paid claims, and null for any other status."""
    status = col("claim_status")
    return when(status.isin("DENIED", "PAID"), status == "DENIED")


def _features() -> list[Column]:
    billed = col("billed_amount").cast("double")
    stay_days = datediff("service_to_date", "service_from_date")
    features = [
        log1p(greatest(billed, lit(0))),
        billed.isNull() | (billed <= 0),
        log1p(greatest(stay_days, lit(0))),
        weekday("service_from_date") >= 5,
        isnull("service_from_date"),
    ]
    return [zeroifnull(feature.cast("double")) for feature in features]


def _probability() -> Column:
    clipped = least(greatest("_log_odds", lit(-_LOG_ODDS_LIMIT)), lit(_LOG_ODDS_LIMIT))
    return 1 / (1 + exp(-clipped))


@dataclass(frozen=True)
class DenialModel:
    """Logistic regression on billed amount, length of stay and weekend service, plus random
    intercepts for provider and member."""

    intercept: float
    coefficients: tuple[float, ...] = ()
    effects: tuple[KeyEffects, ...] = ()

    @classmethod
    def fit(cls, claims: DataFrame) -> DenialModel:
        """Fit the model on adjudicated (paid or denied) claims."""
        labelled = claims.withColumn("label", is_denied().cast("double")).dropna(
            subset="label"
        )
        n_claims, n_denied = labelled.agg(count("*"), count_if(is_denied())).head()
        if n_denied in (0, n_claims):
            return cls(intercept=math.log((n_denied + 1) / (n_claims - n_denied + 1)))

        examples = labelled.select(
            "label", array_to_vector(array(*_features())).alias("features")
        )
        regression = LogisticRegression(regParam=1 / n_claims, tol=1e-4).fit(examples)
        model = cls(regression.intercept, tuple(map(float, regression.coefficients)))
        risk = _probability()
        for key in _EFFECT_KEYS:
            scored = model._with_log_odds(labelled)
            effects = KeyEffects.fit(
                scored, key, col("label") - risk, risk * (1 - risk)
            )
            model = cls(model.intercept, model.coefficients, (*model.effects, effects))
        return model

    def score(self, claims: DataFrame) -> DataFrame:
        """Add ``denial_risk``, a probability that is never null."""
        scored = self._with_log_odds(claims).withColumn("denial_risk", _probability())
        return scored.drop("_log_odds")

    def _with_log_odds(self, claims: DataFrame) -> DataFrame:
        terms = (
            weight * feature for weight, feature in zip(self.coefficients, _features())
        )
        scored = claims.withColumn("_log_odds", sum(terms, lit(self.intercept)))
        for effects in self.effects:
            scored = effects.add_to(scored, "_log_odds")
        return scored
