"""Row numbers and running aggregates over groups that may be too large for one task.

A window function processes each group in a single task. To avoid that, rows are first
range-partitioned into blocks by sort order. The window is evaluated within each block, then
combined with the group's carry-over from preceding blocks, using a summary with one row per block.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    row_number,
    spark_partition_id,
    struct,
    zeroifnull,
)

from claimdock.sources.frames import create_local_df
from claimdock.sources.scratch import materialize

BLOCK = "_block"
_UNSPLIT = -1


def assign_range_blocks(df: DataFrame, *order_cols: Column | str) -> DataFrame:
    """Range-partition rows into blocks of roughly equal size and add the ``BLOCK`` number.

    There is at most one block per shuffle partition. Range boundaries are sampled, so the result
    is materialized to ensure that every reader and retried task sees the same blocks.
    """
    return materialize(
        df.repartitionByRange(*order_cols).withColumn(BLOCK, spark_partition_id())
    )


def split_large_groups(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column | str]
) -> DataFrame:
    """Apply :func:`assign_range_blocks` only to groups larger than the average shuffle partition.

    Use this when most groups are small, as those cost no more than with a plain window. There
    are fewer large groups than partitions, which bounds the broadcast size.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sizes = df.groupBy(*group_cols).count()
    threshold = sizes.agg(F.sum("count") / num_partitions).scalar()
    large_keys = (
        sizes.filter(col("count") > threshold)
        .select(struct(*group_cols).alias("_large"))
        .toArrow()
    )
    if not large_keys.num_rows:
        return df.withColumn(BLOCK, lit(_UNSPLIT))
    large_groups = broadcast(df.sparkSession.createDataFrame(large_keys))
    is_large = struct(*group_cols) == col("_large")
    unsplit = df.join(large_groups, is_large, "left_anti").withColumn(
        BLOCK, lit(_UNSPLIT)
    )
    return unsplit.union(
        assign_range_blocks(
            df.join(large_groups, is_large, "left_semi"), *group_cols, *order_cols
        )
    )


def number_rows(
    blocks: DataFrame,
    order_cols: Sequence[Column | str],
    output_col: str,
    after: int = 0,
) -> DataFrame:
    """Number rows consecutively from ``after + 1``, ordered by ``BLOCK`` then ``order_cols``."""
    sizes = sorted(blocks.groupBy(BLOCK).count().collect())
    starts = accumulate((size for _, size in sizes), initial=after)
    offsets = create_local_df(
        blocks.sparkSession,
        [{BLOCK: block, "_offset": start} for (block, _), start in zip(sizes, starts)],
        f"{BLOCK} int, _offset bigint",
    )
    position = row_number().over(Window.partitionBy(BLOCK).orderBy(*order_cols))
    numbered = blocks.withColumn(output_col, position).join(broadcast(offsets), BLOCK)
    return numbered.withColumn(output_col, col("_offset") + col(output_col)).drop(
        "_offset"
    )


@dataclass(frozen=True)
class Running:
    """A cumulative aggregate within a group, and the functions that combine its partial results."""

    aggregate: Column
    merge: Callable[[str], Column]
    combine: Callable[[Column, Column], Column]
    include_row: bool = True


def running_sum(value: Column | str) -> Running:
    """Return the cumulative sum through the current row, treating nulls as 0."""
    return Running(F.sum(value), F.sum, lambda a, b: zeroifnull(a) + zeroifnull(b))


def running_count() -> Running:
    """Return the 1-based row number within the group."""
    return running_sum(lit(1))


def preceding_min(value: Column | str) -> Running:
    """Return the minimum over the preceding rows, or null if there is none."""
    return Running(F.min(value), F.min, least, include_row=False)


def preceding_max(value: Column | str) -> Running:
    """Return the maximum over the preceding rows, or null if there is none."""
    return Running(F.max(value), F.max, greatest, include_row=False)


def with_running_aggregates(
    blocks: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    **measures: Running,
) -> DataFrame:
    """Add running aggregates per group, treating null as a regular grouping key.

    ``blocks`` must be partitioned so that each group is contiguous and sorted by ``order_cols``.
    At most one group then carries over into each block, which bounds the broadcast size.
    """
    preceding = (
        Window.partitionBy(*group_cols)
        .orderBy(BLOCK)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_over = (
        blocks.filter(col(BLOCK) != _UNSPLIT)
        .groupBy(BLOCK, *group_cols)
        .agg(*[measure.aggregate.alias(name) for name, measure in measures.items()])
        .select(
            col(BLOCK).alias("_into"),
            struct(*group_cols).alias("_group"),
            count("*").over(preceding).alias("_earlier_blocks"),
            *[
                m.merge(name).over(preceding).alias(f"_{name}")
                for name, m in measures.items()
            ],
        )
        .filter("_earlier_blocks > 0")
    )
    join_condition = (col(BLOCK) == col("_into")) & (
        struct(*group_cols) == col("_group")
    )
    block_window = Window.partitionBy(BLOCK, *group_cols).orderBy(*order_cols)
    block_aggs = {
        name: measure.aggregate.over(
            block_window.rowsBetween(
                Window.unboundedPreceding, 0 if measure.include_row else -1
            )
        )
        for name, measure in measures.items()
    }
    final_aggs = {
        name: m.combine(col(f"_{name}"), col(name)) for name, m in measures.items()
    }
    return (
        blocks.withColumns(block_aggs)
        .join(broadcast(carry_over), join_condition, "left")
        .withColumns(final_aggs)
        .drop(*carry_over.columns)
    )


def with_group_size(
    df: DataFrame, blocks: DataFrame, group_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add each group's row count to the result of :func:`with_running_aggregates` on ``blocks``.

    ``blocks`` must come from :func:`split_large_groups`, which splits few groups and so bounds the
    broadcast size. Other groups are counted in their existing partitions, with no extra shuffle.
    """
    split_counts = blocks.filter(col(BLOCK) != _UNSPLIT).groupBy(*group_cols).count()
    sizes = split_counts.select(
        struct(*group_cols).alias("_group"), col("count").alias("_size")
    )
    return (
        df.withColumn(
            output_col, count("*").over(Window.partitionBy(BLOCK, *group_cols))
        )
        .join(broadcast(sizes), struct(*group_cols) == col("_group"), "left")
        .withColumn(output_col, coalesce("_size", output_col))
        .drop(*sizes.columns)
    )
