"""Per-provider and per-member random effects, with stronger shrinkage for keys with less data."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide, when, zeroifnull

from claimdock.operators.skew import SkewAwareLookup


@dataclass(frozen=True)
class KeyEffects:
    """An additive effect for each value of a key column.

    Attributes:
        sums: Lookup table of residual and weight sums per key. May be arbitrarily large.
        prior_weight: Weight of the zero-mean prior, or None if all effects are zero.
    """

    sums: SkewAwareLookup
    prior_weight: float | None

    @classmethod
    def fit(
        cls, df: DataFrame, key: str, residual: Column, weight: Column
    ) -> KeyEffects:
        """Estimate a random intercept per key from a model's residuals.

        Each key's weighted mean residual is shrunk towards zero. The amount of shrinkage depends on
        the ratio of within-key to between-key variance, estimated by the DerSimonian-Laird method
        of moments. If the keys differ by no more than sampling noise, all effects are zero.

        Args:
            df: The training data.
            key: The grouping column to estimate effects for.
            residual: Observed minus predicted value.
            weight: 1 for a linear model, and ``p * (1 - p)`` for a logistic one.
        """
        per_key = df.groupBy(key).agg(
            count("*").alias("_rows"),
            F.sum(residual).alias("_residual"),
            F.sum(weight).alias("_weight"),
            F.sum(residual * residual / weight).alias("_squares"),
        )
        sums = SkewAwareLookup(per_key, [key], demand="_rows")
        explained_ss = F.sum(col("_residual") ** 2 / col("_weight"))
        within_var = try_divide(
            F.sum("_squares") - explained_ss, F.sum("_rows") - count("*")
        )
        between_var = try_divide(
            explained_ss - (count("*") - 1) * within_var,
            F.sum("_weight") - F.sum(col("_weight") ** 2) / F.sum("_weight"),
        )
        prior_weight = when(
            (count("*") > 1) & (between_var > 0), F.abs(within_var) / between_var
        )
        return cls(sums, sums.values.agg(prior_weight).head()[0])

    def add_to(self, df: DataFrame, column: str) -> DataFrame:
        """Add the effect for each row's key to ``column``. Unseen keys have zero effect."""
        if self.prior_weight is None:
            return df
        effect = zeroifnull(col("_residual") / (col("_weight") + self.prior_weight))
        adjusted = self.sums.join(df, "left").withColumn(column, col(column) + effect)
        return adjusted.select(*df.columns)
