"""Reports on claim history across feed deliveries, which the load overwrites in the warehouse."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    count,
    datediff,
    explode,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    row_number,
    stack,
    struct,
    when,
    zeroifnull,
)

from claimdock.entities import CLAIM, Entity
from claimdock.functions.text import normalize_code
from claimdock.functions.values import MONEY_TOTAL, delivery_day, sum_money
from claimdock.operators.stage import hold_reason, is_valid
from claimdock.operators.versions import (
    delivery_order_window,
    get_valid_versions,
    get_versions,
)


def build_scd2_history(feed: DataFrame, entity: Entity) -> DataFrame:
    """Build SCD Type 2 history, with a row per valid version that differs from the previous one.

    End dates are exclusive and equal the next row's start date. Each record's latest row is
    flagged ``is_current``.
    """
    version_window = delivery_order_window(entity)
    record = struct(*entity.columns)
    next_start = lead("delivery").over(version_window)
    return (
        get_valid_versions(feed, entity)
        .withColumn("is_repeat", record.eqNullSafe(lag(record).over(version_window)))
        .filter("NOT is_repeat")
        .select(
            *entity.columns,
            row_number().over(version_window).alias("version_no"),
            col("delivery").alias("effective_start_date"),
            next_start.alias("effective_end_date"),
            next_start.isNull().alias("is_current"),
        )
    )


def build_status_snapshots(feed: DataFrame) -> DataFrame:
    """Compute claim counts and amounts by status as of each delivery.

    Snapshots use each claim's latest valid version. A version adds to its status totals when it is
    delivered and is subtracted when it is superseded. A running sum of these deltas avoids
    expanding every claim to one row per day.
    """
    metric_cols = ("claim_count", "paid_total", "billed_total")
    replaced_on = lead("delivery").over(delivery_order_window(CLAIM))
    signed_events = stack(lit(2), "delivery", lit(1), "replaced_on", lit(-1))
    daily_deltas = (
        get_valid_versions(feed, CLAIM)
        .withColumn("replaced_on", replaced_on)
        .select(
            "claim_status",
            "paid_amount",
            "billed_amount",
            signed_events.alias("day", "sign"),
        )
        .filter(isnotnull("day"))
        .groupBy("claim_status", "day")
        .agg(
            F.sum("sign").alias("claim_count"),
            sum_money(col("sign") * col("paid_amount")).alias("paid_total"),
            sum_money(col("sign") * col("billed_amount")).alias("billed_total"),
        )
    )
    status_window = Window.partitionBy("claim_status").orderBy("day")
    balances = daily_deltas.select(
        "claim_status",
        "day",
        lead("day").over(status_window).alias("next_day"),
        *[F.sum(name).over(status_window).alias(name) for name in metric_cols],
    )

    def is_effective(as_of: Column) -> Column:
        return (as_of >= col("day")) & (isnull("next_day") | (as_of < col("next_day")))

    delivery_days = feed.select(delivery_day()).agg(collect_set("delivery"))
    return (
        balances.filter("claim_count > 0")
        .withColumn("days", delivery_days.scalar())
        .select(
            explode(F.filter("days", is_effective)).alias("as_of"),
            "claim_status",
            "claim_count",
            col("paid_total").cast(MONEY_TOTAL),
            col("billed_total").cast(MONEY_TOTAL),
        )
    )


def find_stale_versions(feed: DataFrame) -> DataFrame:
    """Return late-arriving valid versions that would overwrite a more recent adjudication."""
    version_window = delivery_order_window(CLAIM)
    preceding_window = version_window.rowsBetween(Window.unboundedPreceding, -1)
    adjudication_date = col("adjudication_date")
    max_prior_date = col("newest_earlier_date")
    return (
        get_valid_versions(feed, CLAIM)
        .select(
            "claim_id",
            "delivery",
            "claim_status",
            adjudication_date,
            F.max(adjudication_date)
            .over(preceding_window)
            .alias("newest_earlier_date"),
            lead("delivery").over(version_window).isNull().alias("is_latest"),
        )
        .filter(
            max_prior_date.isNotNull()
            & (adjudication_date.isNull() | (adjudication_date < max_prior_date))
        )
    )


def summarize_status_transitions(feed: DataFrame) -> DataFrame:
    """Count consecutive claim version pairs by status, with payment change and mean days apart."""
    version_window = delivery_order_window(CLAIM)
    paid = zeroifnull("paid_amount")
    return (
        get_versions(feed, CLAIM)
        .withColumn("status", normalize_code("claim_status"))
        .select(
            col("status").alias("from_status"),
            lead("status").over(version_window).alias("to_status"),
            (lead(paid).over(version_window) - paid).alias("paid_change"),
            datediff(lead("delivery").over(version_window), "delivery").alias("days"),
        )
        .filter(isnotnull("days"))
        .groupBy("from_status", "to_status")
        .agg(
            count("*").alias("pair_count"),
            sum_money("paid_change").alias("paid_change"),
            avg("days").alias("mean_days"),
        )
    )


def compute_quarantine_ages(feed: DataFrame) -> DataFrame:
    """Compute the quarantine age of claims whose latest version is invalid, measured from the
    first invalid version after the last valid one to the feed's latest delivery."""
    last_valid_delivery = F.max(when(is_valid(CLAIM), col("delivery")))
    last_delivery = feed.agg(F.max("load_date").cast("date")).scalar()
    return (
        get_versions(feed, CLAIM)
        .withColumn(
            "last_valid", last_valid_delivery.over(Window.partitionBy("claim_id"))
        )
        .filter("last_valid IS NULL OR delivery > last_valid")
        .groupBy("claim_id")
        .agg(
            F.min("delivery").alias("held_since"),
            count("*").alias("invalid_versions"),
            F.max("last_valid").isNotNull().alias("ever_valid"),
            max_by(hold_reason(CLAIM), "delivery").alias("hold_reason"),
            max_by("billed_amount", "delivery").alias("billed_amount"),
        )
        .select(
            "claim_id",
            "held_since",
            datediff(last_delivery, "held_since").alias("age_days"),
            "invalid_versions",
            "ever_valid",
            "hold_reason",
            "billed_amount",
        )
    )
