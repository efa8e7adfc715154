"""Reference SQL for the queries in :mod:`claimdock.queries.runs`."""


def _seconds(start: str = "start_time", end: str = "end_time") -> str:
    return f"CAST(trunc((epoch_us({end}) - epoch_us({start})) / 1000000) AS BIGINT)"


RUN_LOG_START = """
SELECT * FROM run_log
UNION ALL
SELECT (SELECT coalesce(max(run_id), 0) FROM run_log)
        + row_number() OVER (ORDER BY called_at, call_id),
    job_name, group_name, called_at, NULL, 'Running', NULL, NULL, NULL
FROM run_calls WHERE call_kind = 'start' AND job_name IS NOT NULL
"""

RUN_LOG_END = """
WITH endings AS (
    SELECT * FROM run_calls WHERE call_kind = 'end'
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY called_at DESC, call_id DESC) = 1
)
SELECT * FROM run_log ANTI JOIN endings USING (run_id)
UNION ALL
SELECT run_id, l.job_name, l.group_name, start_time, called_at, coalesce(e.status, 'Succeeded'),
    e.error_activity, e.error_message, e.rows_processed
FROM run_log l JOIN endings e USING (run_id)
"""

RECENT_RUNS = f"""
SELECT CAST(row_number() OVER (ORDER BY run_id DESC) AS INT) AS recency, run_id, status,
    error_activity, start_time, end_time, {_seconds()} AS duration_sec
FROM run_log QUALIFY recency <= 5
"""

_IS_TIMED = "status = 'Succeeded' AND end_time >= start_time"

RUN_SLA_MONTHLY = f"""
SELECT group_name, CAST(date_trunc('month', start_time) AS DATE) AS run_month,
    count(*) AS run_count, count(*) FILTER (status = 'Succeeded') AS succeeded,
    count(*) FILTER (status = 'Failed') AS failed, count(*) FILTER (status = 'Running') AS running,
    count(*) FILTER (sec <= 600) AS within_sla,
    list(sec ORDER BY sec NULLS LAST)[(count(sec) * 50 + 99) // 100] AS p50_sec,
    list(sec ORDER BY sec NULLS LAST)[(count(sec) * 95 + 99) // 100] AS p95_sec,
    CAST(coalesce(sum(rows_processed), 0) AS BIGINT) AS rows_total
FROM (SELECT *, CASE WHEN {_IS_TIMED} THEN {_seconds()} END AS sec FROM run_log)
GROUP BY group_name, run_month
"""

STUCK_RUNS = f"""
SELECT run_id, group_name, start_time, {_seconds(end="latest")} // 3600 AS open_hours,
    (
        SELECT min(s.run_id) FROM run_log s
        WHERE s.group_name = r.group_name AND s.status = 'Succeeded' AND s.run_id > r.run_id
    ) AS next_success_id
FROM (SELECT *, max(start_time) OVER () AS latest FROM run_log) r
WHERE status = 'Running' AND start_time + INTERVAL 12 HOUR < latest
"""

OVERLAPPING_RUNS = """
WITH runs AS (SELECT * FROM run_log WHERE end_time > start_time)
SELECT a.run_id, a.group_name, a.start_time, a.end_time, count(*) AS overlap_count,
    count(*) FILTER (b.start_time < a.start_time) AS already_running
FROM runs a JOIN runs b ON a.group_name = b.group_name AND a.run_id <> b.run_id
    AND a.start_time < b.end_time AND b.start_time < a.end_time
GROUP BY ALL
"""

FAILURE_STREAKS = f"""
WITH finished AS (
    SELECT *, count(*) FILTER (status = 'Succeeded') OVER in_order AS successes,
        lead(run_id) OVER in_order AS next_run_id
    FROM run_log WHERE status IN ('Succeeded', 'Failed')
    WINDOW in_order AS (PARTITION BY group_name ORDER BY run_id)
),
streaks AS (
    SELECT group_name, min(run_id) AS first_run_id, max(run_id) AS last_run_id,
        count(*) AS failure_count, first(start_time ORDER BY run_id) AS began_at,
        last(next_run_id ORDER BY run_id) AS recovery_run_id
    FROM finished WHERE status = 'Failed' GROUP BY group_name, successes
)
SELECT s.*, {_seconds("began_at")} AS recovery_sec
FROM streaks s LEFT JOIN run_log ON run_id = recovery_run_id
"""

FAILURE_CAUSES = """
SELECT error_activity,
    regexp_replace(string_split(error_message, chr(10))[1], '[0-9]+', '#', 'g') AS message_pattern,
    count(*) AS failure_count, count(DISTINCT group_name) AS group_count,
    min(start_time) AS first_seen, max(start_time) AS last_seen, max(run_id) AS latest_run_id
FROM run_log WHERE status = 'Failed' GROUP BY error_activity, message_pattern
"""

RUN_DURATION_OUTLIERS = f"""
SELECT run_id, group_name, duration_sec,
    quantile_disc(duration_sec, 0.5) OVER recent AS baseline_sec
FROM (SELECT *, {_seconds()} AS duration_sec FROM run_log WHERE {_IS_TIMED})
WINDOW recent AS (PARTITION BY group_name ORDER BY run_id ROWS BETWEEN 9 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER recent = 9 AND duration_sec > 3 * baseline_sec
"""
