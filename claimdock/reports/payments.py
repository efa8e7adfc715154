"""Claim volume and payment reports by month, provider and member."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    get,
    grouping_id,
    isnotnull,
    lit,
    md5,
    month,
    try_divide,
    year,
)

from claimdock.functions.text import normalize_code
from claimdock.functions.values import MONEY_TOTAL, sum_money, month_start
from claimdock.operators.ordered import (
    preceding_max,
    number_rows,
    running_count,
    running_sum,
    assign_range_blocks,
    split_large_groups,
    with_group_size,
    with_running_aggregates,
)
from claimdock.sources.frames import create_local_df


def build_monthly_rollup(claims: DataFrame) -> DataFrame:
    """Roll up claim counts, exact distinct member counts and amounts by service month and status,
    with monthly subtotals and a grand total. ``grain`` identifies the aggregation level.
    """
    projected = claims.select(
        month_start("service_from_date").alias("service_month"),
        normalize_code("claim_status").alias("status"),
        "claim_sk",
        "member_id",
        "paid_amount",
        "billed_amount",
    )
    # An all-null row ensures a grand total for empty input without affecting any aggregate.
    padded = projected.union(
        create_local_df(claims.sparkSession, [{}], projected.schema.toNullable())
    )
    grain = get(
        lit(["month_status", "month", None, "total"]), grouping_id().cast("int")
    )
    return (
        padded.rollup("service_month", "status")
        .agg(
            grain.alias("grain"),
            count("claim_sk").alias("claim_count"),
            count_distinct("member_id").alias("member_count"),
            sum_money("paid_amount").alias("paid_total"),
            sum_money("billed_amount").alias("billed_total"),
        )
        .filter("claim_count > 0 OR grain = 'total'")
        .select(
            "grain",
            "service_month",
            "status",
            "claim_count",
            "member_count",
            "paid_total",
            "billed_total",
        )
    )


def build_provider_scorecard(claims: DataFrame) -> DataFrame:
    """Compute each provider's claim volume, denial rate, and share and rank by amount paid."""
    is_adjudicated = isnotnull("adjudication_date")
    is_denied = is_adjudicated & (normalize_code("claim_status") == "DENIED")
    totals = claims.groupBy("provider_id").agg(
        count("*").alias("claim_count"),
        count_distinct("member_id").alias("member_count"),
        sum_money("paid_amount").alias("paid_total"),
        sum_money("billed_amount").alias("billed_total"),
        try_divide(count_if(is_denied), count_if(is_adjudicated)).alias("denial_rate"),
    )
    order_cols = [desc("paid_total"), "provider_id"]
    blocks = assign_range_blocks(totals, *order_cols)
    ranked = number_rows(blocks, order_cols, "place")
    ranked = with_running_aggregates(
        ranked, ["paid_total"], ["provider_id"], place_in_tie=running_count()
    )
    paid_grand_total = blocks.agg(F.sum("paid_total").cast("double")).scalar()
    return ranked.select(
        *totals.columns,
        try_divide(col("paid_total").cast("double"), paid_grand_total).alias(
            "paid_share"
        ),
        (col("place") - col("place_in_tie") + 1).alias("paid_rank"),
    )


def build_member_timelines(claims: DataFrame) -> DataFrame:
    """Sequence each member's dated claims, with days since the previous claim and YTD payments."""
    order_cols = ["service_from_date", "claim_sk"]
    dated_claims = claims.filter(isnotnull("service_from_date")).select(
        "member_id", *order_cols, "paid_amount"
    )
    timelines = with_running_aggregates(
        split_large_groups(dated_claims, ["member_id"], order_cols).withColumn(
            "year", year(order_cols[0])
        ),
        ["member_id"],
        order_cols,
        claim_no=running_count(),
        previous_date=preceding_max("service_from_date"),
    )
    timelines = with_running_aggregates(
        timelines, ["member_id", "year"], order_cols, paid=running_sum("paid_amount")
    )
    return timelines.select(
        "claim_sk",
        "member_id",
        "service_from_date",
        "claim_no",
        datediff("service_from_date", "previous_date").alias("days_since_previous"),
        col("paid").cast(MONEY_TOTAL).alias("paid_year_to_date"),
    )


def build_lag_triangle(claims: DataFrame) -> DataFrame:
    """Compute incremental and cumulative payments by service month and adjudication lag.

    The lag is measured in calendar months.
    """
    service_month, adjudication_month = (
        year(name) * 12 + month(name)
        for name in ("service_from_date", "adjudication_date")
    )
    lag_window = Window.partitionBy("service_month").orderBy("lag_months")
    return (
        claims.filter(col("adjudication_date") >= col("service_from_date"))
        .groupBy(
            month_start("service_from_date").alias("service_month"),
            (adjudication_month - service_month).alias("lag_months"),
        )
        .agg(
            count("*").alias("claim_count"),
            sum_money("paid_amount").alias("paid_total"),
        )
        .withColumn(
            "paid_cumulative", F.sum("paid_total").over(lag_window).cast(MONEY_TOTAL)
        )
    )


def sample_per_provider(
    claims: DataFrame, one_in_n: int = 100, seed: str = "audit-1"
) -> DataFrame:
    """Return a deterministic stratified sample of one in N claims per provider, rounded up.

    Claims are selected in order of a hash of the seed and claim ID. Only providers too large for
    a single task are split; the rest use a regular window.
    """
    output_cols = ["claim_sk", "provider_id", "claim_id", "paid_amount"]
    order_cols = ["ticket", "claim_sk"]
    hashed = claims.select(
        *output_cols, md5(concat(lit(f"{seed}~"), "claim_id")).alias("ticket")
    )
    blocks = split_large_groups(hashed, ["provider_id"], order_cols)
    numbered = with_running_aggregates(
        blocks, ["provider_id"], order_cols, draw_no=running_count()
    )
    return (
        with_group_size(numbered, blocks, ["provider_id"], "provider_claims")
        .filter((col("draw_no") - 1) * one_in_n < col("provider_claims"))
        .select(*output_cols, "draw_no", "provider_claims")
    )
