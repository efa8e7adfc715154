"""Load monitoring reports built from the run log and the load configuration.

The log may be heavily skewed toward one group, so no report shuffles a whole group to one task.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    get,
    isnotnull,
    lit,
    min_by,
    posexplode,
    regexp_replace,
    sequence,
    sort_array,
    struct,
    substring_index,
    when,
    zeroifnull,
)

from claimdock.functions.values import month_start, seconds_between
from claimdock.operators.configuration import active_entries
from claimdock.operators.ordered import (
    preceding_min,
    running_count,
    running_sum,
    assign_range_blocks,
    with_running_aggregates,
)
from claimdock.runs import FAILED, RUN_TIMEOUT, RUNNING, SUCCEEDED

RUNS_PER_SLICE = 1_000


def _duration() -> Column:
    return seconds_between(col("start_time"), col("end_time"))


def _has_valid_duration() -> Column:
    """Return whether a run succeeded and has a non-negative duration."""
    return (col("status") == SUCCEEDED) & (col("end_time") >= col("start_time"))


def check_file_readiness(
    groups: DataFrame, entries: DataFrame, files: DataFrame, lines: DataFrame
) -> DataFrame:
    """Return each active entry's load position, whether its file is archived and its line count."""
    line_counts = lines.groupBy("file_id").agg(F.count("*").alias("lines"))
    archived_files = files.join(line_counts, "file_id", "left").select(
        col("folder_path").alias("source_folder_path"),
        col("file_name").alias("source_file_name"),
        zeroifnull("lines").alias("line_count"),
    )
    return (
        active_entries(groups, entries)
        .join(archived_files, ["source_folder_path", "source_file_name"], "left")
        .select(
            "source_table_load_id",
            "group_name",
            "load_position",
            "source_table_name",
            "target_schema_name",
            "target_table_name",
            isnotnull("line_count").alias("file_found"),
            "line_count",
        )
    )


def get_latest_runs(run_log: DataFrame, count: int = 5) -> DataFrame:
    """Return the ``count`` runs with the highest IDs, with their ``recency`` rank and duration."""
    output_cols = ("run_id", "status", "error_activity", "start_time", "end_time")
    latest_runs = run_log.select(*output_cols).orderBy(desc("run_id")).limit(count)
    sorted_runs = sort_array(collect_list(struct(*output_cols)), asc=False)
    return (
        latest_runs.select(posexplode(sorted_runs).alias("index", "run"))
        .select((col("index") + 1).alias("recency"), "run.*")
        .withColumn("duration_sec", _duration())
    )


def compute_sla_metrics(
    run_log: DataFrame, target: timedelta = timedelta(minutes=10)
) -> DataFrame:
    """Compute run status counts, row volume and exact duration percentiles per group and month.

    Percentiles are derived from a histogram with one row per distinct duration in whole seconds.
    """
    group_cols = ("group_name", "run_month")
    statuses = {"succeeded": SUCCEEDED, "failed": FAILED, "running": RUNNING}
    histogram = run_log.groupBy(
        "group_name",
        month_start("start_time").alias("run_month"),
        when(_has_valid_duration(), _duration()).alias("seconds"),
    ).agg(
        F.count("*").alias("runs"),
        F.sum("rows_processed").alias("rows"),
        *[
            count_if(col("status") == status).alias(name)
            for name, status in statuses.items()
        ],
    )
    seconds = col("seconds")
    run_count = col("runs")
    timed_count = F.sum(when(seconds.isNotNull(), run_count))
    month_window = Window.partitionBy(*group_cols)

    def percentile(percent: int) -> Column:
        reaches_percentile = col("timed_so_far") * 100 >= col("timed") * percent
        return F.min(when(reaches_percentile, seconds)).alias(f"p{percent}_sec")

    return (
        histogram.withColumn(
            "timed_so_far", timed_count.over(month_window.orderBy(seconds))
        )
        .withColumn("timed", timed_count.over(month_window))
        .groupBy(*group_cols)
        .agg(
            F.sum(run_count).alias("run_count"),
            *[F.sum(name).alias(name) for name in statuses],
            F.sum(
                when(seconds <= target.total_seconds(), run_count).otherwise(0)
            ).alias("within_sla"),
            percentile(50),
            percentile(95),
            zeroifnull(F.sum("rows")).alias("rows_total"),
        )
    )


def _with_next_success(runs: DataFrame) -> DataFrame:
    """Add the ``run_id`` and ``end_time`` of a group's next successful run as ``next_success``."""
    newest_first = [desc("run_id")]
    success = when(col("status") == SUCCEEDED, struct("run_id", "end_time"))
    projected = runs.select("run_id", "group_name", "status", "start_time", "end_time")
    blocks = assign_range_blocks(projected, "group_name", *newest_first)
    return with_running_aggregates(
        blocks, ["group_name"], newest_first, next_success=preceding_min(success)
    )


def find_abandoned_runs(
    run_log: DataFrame, timeout: timedelta = RUN_TIMEOUT
) -> DataFrame:
    """Return runs still marked as running after ``timeout``, with the next successful run's ID.

    Elapsed time is measured up to the latest start time in the log.
    """
    elapsed = run_log.agg(F.max("start_time")).scalar() - col("start_time")
    return (
        _with_next_success(run_log.filter(col("status").isin(RUNNING, SUCCEEDED)))
        .filter(col("status") == RUNNING)
        .withColumn("open_for", elapsed)
        .filter(col("open_for") > lit(timeout))
        .select(
            "run_id",
            "group_name",
            "start_time",
            expr("open_for DIV INTERVAL 1 HOUR").alias("open_hours"),
            when(isnotnull("group_name"), col("next_success.run_id")).alias(
                "next_success_id"
            ),
        )
    )


def find_consecutive_failures(run_log: DataFrame) -> DataFrame:
    """Return each group's failure streaks and their time to recovery.

    Failures belong to the same streak if and only if they share the same next successful run.
    """
    streak_start = min_by("start_time", "run_id")
    return (
        _with_next_success(run_log.filter(col("status").isin(FAILED, SUCCEEDED)))
        .filter(col("status") == FAILED)
        .groupBy("group_name", "next_success")
        .agg(
            F.min("run_id").alias("first_run_id"),
            F.max("run_id").alias("last_run_id"),
            F.count("*").alias("failure_count"),
            streak_start.alias("began_at"),
            col("next_success.run_id").alias("recovery_run_id"),
            seconds_between(streak_start, col("next_success.end_time")).alias(
                "recovery_sec"
            ),
        )
        .drop("next_success")
    )


def find_overlapping_runs(run_log: DataFrame) -> DataFrame:
    """Return runs that overlap others in their group, counting all overlaps and earlier starts.

    Uses a sweep line over each group's start and end events to avoid a self-join. A run's overlap
    count is the number of other runs started before its end, minus those ended by its start.
    """
    run_cols = ("run_id", "group_name", "start_time", "end_time")
    # Events with equal timestamps sort as end, probe, start; the probe reads the counts just before
    # a run starts. Back-to-back runs therefore do not overlap, and runs that start simultaneously
    # do not count each other as already running.
    event_type, (end, probe, start) = col("step"), range(3)
    events = (
        run_log.filter(isnotnull("group_name") & (col("end_time") > col("start_time")))
        .select(*run_cols, explode(lit([end, probe, start])).alias("step"))
        .withColumn(
            "at", when(event_type == end, col("end_time")).otherwise(col("start_time"))
        )
    )
    order_cols = ["at", "step", "run_id"]
    event_counts = with_running_aggregates(
        assign_range_blocks(events, "group_name", *order_cols),
        ["group_name"],
        order_cols,
        started=running_sum((event_type == start).cast("int")),
        ended=running_sum((event_type == end).cast("int")),
    )
    started, ended = col("started"), col("ended")
    return (
        event_counts.filter(event_type != start)
        .groupBy(*run_cols)
        .agg(
            (F.sum(when(event_type == probe, -ended).otherwise(started)) - 1).alias(
                "overlap_count"
            ),
            F.max(when(event_type == probe, started - ended)).alias("already_running"),
        )
        .filter("overlap_count > 0")
    )


def summarize_failure_patterns(run_log: DataFrame) -> DataFrame:
    """Group failed runs by activity and first line of the error message, with numbers masked."""
    pattern = regexp_replace(substring_index("error_message", "\n", 1), "[0-9]+", "#")
    return (
        run_log.filter(col("status") == FAILED)
        .groupBy("error_activity", pattern.alias("message_pattern"))
        .agg(
            F.count("*").alias("failure_count"),
            count_distinct("group_name").alias("group_count"),
            F.min("start_time").alias("first_seen"),
            F.max("start_time").alias("last_seen"),
            F.max("run_id").alias("latest_run_id"),
        )
    )


def find_slow_runs(run_log: DataFrame, lookback: int = 9, factor: int = 3) -> DataFrame:
    """Return successful runs that took over ``factor`` times their group's trailing median.

    Runs are numbered within each group and partitioned into slices. The last ``lookback`` runs of
    a slice are replicated into the next, so each slice can compute its medians independently.
    """
    duration = _duration().alias("duration_sec")
    durations = run_log.filter(_has_valid_duration()).select(
        "run_id", "group_name", duration
    )
    blocks = assign_range_blocks(durations, "group_name", "run_id")
    numbered = with_running_aggregates(
        blocks, ["group_name"], ["run_id"], position=running_count()
    )

    slice_size = max(RUNS_PER_SLICE, lookback)
    primary_slice, overlap_slice = (
        expr(f"(position + {offset}) DIV {slice_size}") for offset in (0, lookback)
    )
    trailing_window = (
        Window.partitionBy("group_name", "slice")
        .orderBy("position")
        .rowsBetween(-lookback, -1)
    )
    median = get(
        sort_array(collect_list("duration_sec").over(trailing_window)), lookback // 2
    )
    return (
        numbered.withColumn("slice", explode(sequence(primary_slice, overlap_slice)))
        .withColumn("baseline_sec", median)
        .filter((col("slice") == primary_slice) & (col("position") > lookback))
        .filter(col("duration_sec") > factor * col("baseline_sec"))
        .select("run_id", "group_name", "duration_sec", "baseline_sec")
    )
