"""Approximate feed statistics using fixed-size sketches, without shuffling the feed's rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    posexplode,
    when,
    xxhash64,
)

from claimdock.entities import AMOUNT
from claimdock.functions.casts import to_amount
from claimdock.functions.values import delivery_day
from claimdock.sources.frames import create_local_df

# 2^15 registers give distinct counts with a standard error of 0.6 percent.
_HLL_REGISTER_BITS = 15
# This KLL sketch size keeps the quantile rank error below 0.1 percent.
_KLL_SIZE = 4096


def estimate_cardinalities(feed_df: DataFrame) -> DataFrame:
    """Estimate distinct claims, members and providers per delivery, and distinct claims to date."""
    id_columns = {
        "claims": "claim_id",
        "members": "member_id",
        "providers": "provider_id",
    }
    sketches_df = feed_df.groupBy(delivery_day()).agg(
        count("*").alias("record_count"),
        *[_distinct_sketch(column).alias(name) for name, column in id_columns.items()],
    )
    # The unpartitioned window is cheap because there is only one sketch per day.
    cumulative_sketch = hll_union_agg("claims").over(Window.orderBy("delivery"))
    return sketches_df.select(
        "delivery",
        "record_count",
        *[hll_sketch_estimate(name).alias(name) for name in id_columns],
        hll_sketch_estimate(cumulative_sketch).alias("claims_to_date"),
    )


def _distinct_sketch(column: str) -> Column:
    """Build an HLL sketch of non-null values, hashed first so empty strings are not skipped."""
    return hll_sketch_agg(when(isnotnull(column), xxhash64(column)), _HLL_REGISTER_BITS)


def estimate_amount_quantiles(
    feed_df: DataFrame,
    columns: Sequence[str] = ("paid_amount", "billed_amount"),
    percentiles: Sequence[int] = (1, 25, 50, 75, 99),
) -> DataFrame:
    """Estimate percentiles of the parseable amounts in each delivery.

    The sketch stores integer cents, so every reported amount is an actual value from the feed.
    """
    cents = (to_amount(col("text")) * 100).cast("bigint")
    sketches_df = (
        feed_df.select(delivery_day(), *columns)
        .unpivot("delivery", list(columns), "column_name", "text")
        .withColumn("cents", cents)
        .groupBy("delivery", "column_name")
        .agg(
            count("cents").alias("value_count"),
            kll_sketch_agg_bigint("cents", _KLL_SIZE).alias("sketch"),
        )
        .filter("value_count > 0")
    )
    ranks = lit([percentile / 100 for percentile in percentiles])
    quantiles = kll_sketch_get_quantile_bigint("sketch", ranks)
    return sketches_df.select(
        "*", posexplode(quantiles).alias("index", "cents")
    ).select(
        "delivery",
        "column_name",
        get(lit(list(percentiles)), "index").alias("percent"),
        "value_count",
        (col("cents").cast("decimal(20,0)") / 100).cast(AMOUNT).alias("amount"),
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_support: float = 0.01
) -> DataFrame:
    """Find non-null string values that occur in at least a ``min_support`` fraction of rows.

    The first pass keeps ``2 / min_support`` counters per column, so it has no false negatives.
    The second pass counts only those candidates to remove false positives.
    """
    frequent_items = df.freqItems(list(columns), min_support / 2).head()
    candidates_df = create_local_df(
        df.sparkSession,
        [
            {"column_name": name, "value": value, "key_value": value}
            for name, values in zip(columns, frequent_items)
            for value in values
        ],
        "column_name string, value string, key_value string",
    )
    total_rows = F.sum("estimated_rows").over(Window.partitionBy("column_name"))
    return (
        df.unpivot([], list(columns), "column_name", "value")
        .join(broadcast(candidates_df), ["column_name", "value"], "left")
        .groupBy("column_name", "key_value")
        .agg(count("*").alias("estimated_rows"))
        .withColumn("share", col("estimated_rows") / total_rows)
        .filter(isnotnull("key_value") & (col("share") >= min_support))
        .drop("share")
    )
