"""SQL for the expected final output of the jobs in :mod:`claimdock.queries.streams`."""

from claimdock.queries.runs_sql import RUN_LOG_END
from claimdock.queries.shared_sql import (
    AMOUNTS,
    DATES,
    FIELDS,
    HOLD_REASON,
    LAYERS_CTE,
    SENDERS_CTE,
    SOURCE,
    TYPED_FEED_CTE,
    VALID,
    format_each,
    row_hash_sql,
    alternate_key_sql,
    total,
    cast_column_sql,
)

STREAM_FILE_LANDING = f"""
WITH {SENDERS_CTE}
SELECT file_name, count(*) - count(reject_reason) AS landed, count(reject_reason) AS rejected,
    count(*) FILTER (reject_reason IS NULL AND claim_id IS NULL) AS without_claim_id,
    {total(cast_column_sql("billed_amount"), "FILTER (reject_reason IS NULL)")} AS billed_total
FROM records GROUP BY file_name
"""

_KEYED_CTE = f"""{TYPED_FEED_CTE},
keyed AS (
    SELECT {alternate_key_sql(SOURCE, "claim_id")} AS alternate_key, {FIELDS}, load_date AS landed_at
    FROM typed_feed WHERE claim_id IS NOT NULL
)"""

_ONLY_LATEST = f"""QUALIFY row_number() OVER (
    PARTITION BY alternate_key ORDER BY landed_at DESC, {format_each("{0} DESC NULLS LAST")}
) = 1"""

STREAM_CLAIM_DEDUPE = f"""
WITH {_KEYED_CTE}
SELECT DISTINCT alternate_key, {FIELDS}, {row_hash_sql(f"{FIELDS}, {SOURCE}")} AS row_hash FROM keyed
"""

# The surrogate key is omitted because its assignment to new claims depends on batch boundaries.
STREAMED_WAREHOUSE_CONTENT = f"""
WITH {_KEYED_CTE}, {LAYERS_CTE},
winners AS (
    SELECT * FROM keyed
    WHERE {VALID} AND (
        alternate_key IN (SELECT alternate_key FROM dw) OR claim_id NOT IN (SELECT claim_id FROM dw)
    )
    {_ONLY_LATEST}
)
SELECT alternate_key, {SOURCE} AS source_system, {FIELDS}, landed_at FROM winners
UNION ALL
SELECT alternate_key, source_system, {FIELDS}, NULL FROM dw ANTI JOIN winners USING (alternate_key)
"""

STREAM_QUARANTINE = f"""
WITH {_KEYED_CTE}, {LAYERS_CTE}
SELECT alternate_key, {FIELDS}, {HOLD_REASON} AS hold_reason, landed_at
FROM (
    SELECT * FROM keyed {_ONLY_LATEST}
    UNION ALL
    SELECT alternate_key, {FIELDS}, NULL FROM hold ANTI JOIN keyed USING (alternate_key)
)
WHERE NOT {VALID}
"""

_UNREADABLE = " OR ".join(
    f"({c} IS NOT NULL AND {cast_column_sql(c)} IS NULL)" for c in DATES + AMOUNTS
)

STREAM_LANDING_MONITOR = f"""
SELECT time_bucket(INTERVAL 10 MINUTE, load_date) AS window_start, source_system,
    count(*) AS record_count, count(*) - count(claim_id) AS no_key_count,
    count(claim_id) FILTER (NOT {VALID}) AS invalid_count,
    count(*) FILTER ({_UNREADABLE}) AS unreadable_count,
    {total(cast_column_sql("billed_amount"))} AS billed_total
FROM claim_feed GROUP BY window_start, source_system
"""

STREAM_RUN_STATUS = f"""
SELECT group_name, status, count(*) AS run_count
FROM (
    SELECT group_name, status FROM ({RUN_LOG_END})
    UNION ALL
    SELECT group_name, 'Running' FROM run_calls WHERE call_kind = 'start' AND job_name IS NOT NULL
)
GROUP BY group_name, status
"""
