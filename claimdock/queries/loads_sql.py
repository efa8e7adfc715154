"""Reference SQL for the queries in :mod:`claimdock.queries.loads`."""

from claimdock.queries.shared_sql import (
    CLAIM_FILE_CTE,
    CLAIM_HEADERS,
    DIAGNOSIS_FILE_CTE,
    FIELDS,
    IS_CLAIM_FILE,
    MAX_CLAIM_SK,
    LAYERS_CTE,
    LOAD_CTE,
    LOADED_BATCH_CTE,
    NOW,
    RUN_ID,
    SENDERS_CTE,
    SOURCE,
    STAGED_BATCH_CTE,
    TYPED_FEED_CTE,
    TYPED_FIELDS,
    VALID,
    VERSIONS_CTE,
    date_of,
    format_each,
    row_hash_sql,
    alternate_key_sql,
    new_rows_sql,
    staged_cte,
)

CLAIM_FILE_LANDING = f"""
WITH {CLAIM_FILE_CTE}
SELECT {FIELDS}, source_system, {NOW} AS load_date, reject_reason IS NOT NULL AS too_wide
FROM records WHERE coalesce(reject_reason, 'too_wide') = 'too_wide'
"""

FOLDER_LANDING = f"""
WITH {SENDERS_CTE}
SELECT file_name, {FIELDS}, source_system FROM records WHERE reject_reason IS NULL
"""

_RAW_COLUMNS = f"""{alternate_key_sql(SOURCE, "claim_id")} AS alternate_key, {SOURCE} AS source_system,
    {FIELDS}, {NOW} AS load_date"""

CLAIM_EXTRACT = f"""
WITH {TYPED_FEED_CTE}
SELECT *, count(*) OVER (PARTITION BY delivery, alternate_key) > 1 AS conflicting
FROM (SELECT DISTINCT delivery, {_RAW_COLUMNS} FROM typed_feed WHERE claim_id IS NOT NULL)
"""

CLAIM_EXTRACT_INCREMENTAL = f"""
WITH {TYPED_FEED_CTE}
SELECT *, count(*) OVER (PARTITION BY alternate_key) > 1 AS conflicting
FROM (
    SELECT DISTINCT {_RAW_COLUMNS} FROM typed_feed
    WHERE claim_id IS NOT NULL AND typed_feed.load_date >= TIMESTAMP '2025-02-24 02:10:00'
)
"""

CLAIM_STAGE = f"""
WITH {STAGED_BATCH_CTE}
SELECT alternate_key, source_system, {FIELDS}, {NOW} AS load_date, {RUN_ID} AS run_id, is_error,
    hold_reason, CAST(NULL AS INT) AS data_change_code, row_hash
FROM staged
"""

_STRICTLY_MISSING = ", ".join(
    f"CASE WHEN {name} IS NULL THEN '{CLAIM_HEADERS[name]}; ' END"
    for name in (
        "member_id",
        "provider_id",
        "service_from_date",
        "billed_amount",
        "claim_status",
    )
)

QUARANTINE_BY_REQUIRED_LIST = f"""
WITH {STAGED_BATCH_CTE}
SELECT alternate_key, source_system, {FIELDS}, {NOW} AS insert_date,
    concat({_STRICTLY_MISSING}) AS hold_reason
FROM staged WHERE concat({_STRICTLY_MISSING}) <> ''
"""

CLAIM_UPSERT = f"WITH {LOADED_BATCH_CTE} SELECT * FROM loaded"

CLAIM_INITIAL_LOAD = f"""
WITH {LAYERS_CTE},
accepted AS (SELECT *, {row_hash_sql()} AS row_hash FROM waiting WHERE {VALID})
{new_rows_sql("accepted", "0")}
WHERE (SELECT count(*) = count(DISTINCT claim_id) FROM accepted)
"""

_LOADED_FILE_CTE = f"""{CLAIM_FILE_CTE}, {LAYERS_CTE},
candidates AS (
    SELECT DISTINCT {_RAW_COLUMNS}
    FROM (SELECT {TYPED_FIELDS} FROM records WHERE claim_id IS NOT NULL)
),
passed AS (
    SELECT EXISTS (FROM landing_files WHERE {IS_CLAIM_FILE})
            AND NOT EXISTS (FROM records WHERE reject_reason IS NOT NULL) AS landed,
        (SELECT count(*) = count(DISTINCT alternate_key) FROM candidates) AS keys_unique
),
{staged_cte("candidates", runs="(SELECT landed AND keys_unique FROM passed)")},
{LOAD_CTE}"""

CLAIM_FILE_LOAD = f"WITH {_LOADED_FILE_CTE} SELECT * FROM loaded"

LAYER_COUNTS = f"""
WITH {_LOADED_FILE_CTE}
SELECT 'src' AS layer, count(*) AS row_count FROM records WHERE (SELECT landed FROM passed)
UNION ALL SELECT unnest(['raw', 'stg']), count(*) FROM staged
UNION ALL
SELECT 'hold', if(landed AND keys_unique,
    (SELECT count(*) FROM staged WHERE is_error), (SELECT count(*) FROM hold))
FROM passed
UNION ALL SELECT 'dw', count(*) FROM loaded
"""

DIAGNOSIS_FILE_LOAD = f"""
WITH {DIAGNOSIS_FILE_CTE},
merged AS (
    SELECT DISTINCT {alternate_key_sql(SOURCE, "claim_id", "sequence_no")} AS alternate_key, claim_id,
        sequence_no, diagnosis_code, {date_of("onset_date")} AS onset_date
    FROM records WHERE claim_id IS NOT NULL AND sequence_no IS NOT NULL
)
SELECT row_number() OVER (ORDER BY alternate_key) AS diagnosis_sk, *,
    {row_hash_sql(f"claim_id, sequence_no, diagnosis_code, onset_date, {SOURCE}")} AS row_hash
FROM merged
WHERE diagnosis_code IS NOT NULL
    AND NOT EXISTS (FROM records WHERE reject_reason IS NOT NULL)
    AND (SELECT count(*) = count(DISTINCT alternate_key) FROM merged)
"""

_MEMBER_DATES = ("birth_date", "coverage_start_date", "coverage_end_date")
_MEMBER_FIELDS = f"member_id, member_name, plan_code, {', '.join(_MEMBER_DATES)}"

MEMBER_LOAD = f"""
WITH landed AS (SELECT *, CAST(load_date AS DATE) AS delivery FROM member_feed),
merged AS (
    SELECT DISTINCT delivery, member_id, member_name, plan_code,
        {", ".join(f"{date_of(name)} AS {name}" for name in _MEMBER_DATES)}
    FROM landed WHERE member_id IS NOT NULL
),
skipped AS (
    SELECT delivery FROM landed WHERE length(member_name) > 100
        OR {format_each("length({0}) > 20", ("member_id", "plan_code", *_MEMBER_DATES), " OR ")}
    UNION
    SELECT delivery FROM merged GROUP BY delivery, member_id HAVING count(*) > 1
),
writes AS (
    SELECT *, {row_hash_sql(f"{_MEMBER_FIELDS}, {SOURCE}")} AS row_hash
    FROM merged ANTI JOIN skipped USING (delivery) WHERE plan_code IS NOT NULL
    QUALIFY row_hash IS DISTINCT FROM lag(row_hash) OVER (PARTITION BY member_id ORDER BY delivery)
),
members AS (
    SELECT {alternate_key_sql(SOURCE, "member_id")} AS alternate_key, {_MEMBER_FIELDS},
        min(delivery) OVER (PARTITION BY member_id) AS inserted_on, delivery AS written_on, row_hash
    FROM writes QUALIFY delivery = max(delivery) OVER (PARTITION BY member_id)
)
SELECT row_number() OVER (ORDER BY inserted_on, alternate_key) AS member_sk, * FROM members
"""

CLAIM_BACKFILL = f"""
WITH {VERSIONS_CTE}
SELECT row_number() OVER (ORDER BY {alternate_key_sql(SOURCE, "claim_id", width=None)}) AS claim_sk, *
FROM (
    SELECT {FIELDS}, min(delivery) OVER claim AS first_delivery, delivery AS last_delivery,
        count(*) OVER claim AS valid_versions
    FROM valid_versions WINDOW claim AS (PARTITION BY claim_id)
    QUALIFY delivery = max(delivery) OVER claim
)
"""

CLAIM_UPSERT_BY_VALUE = f"""
WITH {VERSIONS_CTE}, {LAYERS_CTE},
incoming AS (
    SELECT {alternate_key_sql(SOURCE, "claim_id")} AS alternate_key, {SOURCE} AS source_system, {FIELDS}
    FROM valid_versions WHERE length(claim_id) <= 20
    QUALIFY delivery = max(delivery) OVER (PARTITION BY claim_id)
),
written AS (
    SELECT claim_sk, i.*, {RUN_ID} AS run_id, 'updated' AS action
    FROM incoming i JOIN dw d USING (alternate_key)
    WHERE {format_each("i.{0} IS DISTINCT FROM d.{0}", list(CLAIM_HEADERS), " OR ")}
    UNION ALL
    SELECT {MAX_CLAIM_SK} + row_number() OVER (ORDER BY alternate_key), *, {RUN_ID}, 'inserted'
    FROM incoming
    WHERE alternate_key NOT IN (SELECT alternate_key FROM dw)
        AND claim_id NOT IN (SELECT claim_id FROM dw)
)
SELECT * FROM written
UNION ALL
SELECT claim_sk, alternate_key, source_system, {FIELDS}, run_id, 'kept'
FROM dw ANTI JOIN written USING (alternate_key)
"""
