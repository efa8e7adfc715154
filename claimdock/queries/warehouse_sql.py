"""SQL equivalents of the queries in :mod:`claimdock.queries.warehouse`, except clustering."""

from claimdock.queries.shared_sql import (
    ADJUSTMENT_HEADERS,
    CLAIM_HEADERS,
    DIAGNOSIS_HEADERS,
    LAYERS_CTE,
    VALID,
    date_of,
    row_hash_sql,
    alternate_key_sql,
    records_cte,
    total,
    upper_trim_sql,
)

CHECK_REFERENCES = " UNION ALL ".join(
    f"""
    SELECT '{relation}' AS relation, CAST({column} AS TEXT) AS missing_value, count(*) AS child_rows
    FROM {child} ANTI JOIN {parent} USING ({column}) WHERE {column} IS NOT NULL GROUP BY {column}"""
    for relation, child, parent, column in [
        ("entity_group", "source_table_load", "table_group", "group_id"),
        ("run_group", "run_log", "table_group", "group_name"),
        ("claim_run", "dw_claim", "run_log", "run_id"),
        ("call_run", "run_calls", "run_log", "run_id"),
        ("claim_member", "dw_claim", "member_feed", "member_id"),
    ]
)

_DELIVERED_CLAIM_IDS = " UNION ALL ".join(
    f"""(WITH {records_cte(f"entity_name = '{layout}'", headers)}
    SELECT entity_name, claim_id FROM records
    WHERE reject_reason IS NULL AND claim_id IS NOT NULL)"""
    for layout, headers in [
        ("Claim", CLAIM_HEADERS),
        ("ClaimDiagnosis", DIAGNOSIS_HEADERS),
        ("ClaimAdjustment", ADJUSTMENT_HEADERS),
    ]
)

ORPHAN_CLAIM_DETAILS = f"""
WITH delivered AS ({_DELIVERED_CLAIM_IDS})
SELECT entity_name, claim_id, count(*) AS detail_rows,
    CASE WHEN claim_id IN (SELECT claim_id FROM hold_claim) THEN 'held'
        WHEN claim_id IN (SELECT claim_id FROM delivered WHERE entity_name = 'Claim')
        THEN 'arriving' ELSE 'unknown' END AS claim_state
FROM delivered ANTI JOIN dw_claim USING (claim_id)
WHERE entity_name <> 'Claim' GROUP BY entity_name, claim_id
"""

CLAIMS_OUTSIDE_COVERAGE = f"""
WITH merged AS (
    SELECT DISTINCT CAST(load_date AS DATE) AS delivery, member_id, member_name, plan_code,
        {date_of("birth_date")} AS born, {date_of("coverage_start_date")} AS starts,
        {date_of("coverage_end_date")} AS ends
    FROM member_feed
),
sound AS (FROM merged QUALIFY count(*) OVER (PARTITION BY member_id, delivery) = 1),
members AS (
    SELECT * FROM sound
    WHERE plan_code IS NOT NULL QUALIFY delivery = max(delivery) OVER (PARTITION BY member_id)
)
SELECT claim_sk, member_id, service_from_date,
    CASE WHEN (member_id IN (SELECT member_id FROM merged)) IS NOT TRUE THEN 'unknown_member'
        WHEN (member_id IN (SELECT member_id FROM sound)) IS NOT TRUE THEN 'conflicting_rows'
        WHEN delivery IS NULL THEN 'no_plan'
        WHEN service_from_date < starts THEN 'before_coverage'
        WHEN service_from_date > ends THEN 'after_coverage' END AS finding,
    paid_amount
FROM dw_claim LEFT JOIN members USING (member_id) WHERE finding IS NOT NULL
"""

WAREHOUSE_HASH_AUDIT = f"""
WITH {LAYERS_CTE},
recomputed AS (
    SELECT *, {alternate_key_sql("source_system", "claim_id")} AS expected_key, {row_hash_sql()} AS expected_hash
    FROM dw
)
SELECT claim_sk, claim_id, alternate_key = expected_key AS key_ok,
    CASE WHEN row_hash IS NULL THEN 'missing' WHEN row_hash = expected_hash THEN 'ok'
        ELSE 'stale' END AS hash_state,
    expected_key, expected_hash
FROM recomputed WHERE NOT key_ok OR hash_state <> 'ok'
"""

WAREHOUSE_PLAUSIBILITY = " UNION ALL ".join(
    f"SELECT claim_sk, '{finding}' AS finding, claim_id FROM dw_claim WHERE {condition}"
    for finding, condition in [
        ("blank_member", "trim(member_id, ' ') = ''"),
        ("blank_provider", "trim(provider_id, ' ') = ''"),
        ("dates_reversed", "service_to_date < service_from_date"),
        ("decided_before_service", "adjudication_date < service_from_date"),
        ("negative_amount", "paid_amount < 0 OR billed_amount < 0"),
        ("paid_over_billed", "paid_amount > billed_amount"),
    ]
)

RUN_LINEAGE = f"""
SELECT d.run_id, l.run_id IS NOT NULL AS logged, group_name, status, start_time,
    count(*) AS claim_count,
    count(*) FILTER (last_updated_date > effective_start_date) AS updated_count,
    {total("paid_amount")} AS paid_total
FROM dw_claim d LEFT JOIN run_log l ON l.run_id = d.run_id GROUP BY ALL
"""

_MONEY = (
    f"{total('paid_amount')} AS paid_total, {total('billed_amount')} AS billed_total"
)
_SERVICE_MONTH = "CAST(date_trunc('month', service_from_date) AS DATE) AS service_month"

WAREHOUSE_PUBLISH = f"""
SELECT coalesce(left(CAST(service_from_date AS TEXT), 7), 'unknown') AS service_month,
    count(*) AS claim_count, {_MONEY}, min(claim_sk) AS min_claim_sk, max(claim_sk) AS max_claim_sk,
    max(last_updated_date) AS last_updated
FROM dw_claim GROUP BY service_month
"""

PROVIDER_TOTALS_REFRESH = f"""
WITH arriving AS (SELECT * FROM raw_claim WHERE {VALID}),
states AS (
    SELECT provider_id, paid_amount, -1 AS side FROM dw_claim
    UNION ALL SELECT provider_id, paid_amount, 1 FROM arriving
    UNION ALL
    SELECT provider_id, paid_amount, 1 FROM dw_claim ANTI JOIN arriving USING (alternate_key)
)
SELECT provider_id, count(*) FILTER (side = 1) AS claim_count,
    {total("paid_amount", "FILTER (side = 1)")} AS paid_total,
    CAST(sum(side) AS BIGINT) AS claim_change,
    {total("if(side = 1, paid_amount, -paid_amount)")} AS paid_change
FROM states GROUP BY provider_id
"""

_ROLLUP_MEASURES = (
    f"count(*) AS claim_count, count(DISTINCT member_id) AS member_count, {_MONEY}"
)

CLAIMS_MONTHLY_ROLLUP = f"""
WITH claims AS (SELECT *, {_SERVICE_MONTH}, {upper_trim_sql("claim_status")} AS status FROM dw_claim)
SELECT 'month_status' AS grain, service_month, status, {_ROLLUP_MEASURES}
FROM claims GROUP BY service_month, status
UNION ALL SELECT 'month', service_month, NULL, {_ROLLUP_MEASURES} FROM claims GROUP BY service_month
UNION ALL SELECT 'total', NULL, NULL, {_ROLLUP_MEASURES} FROM claims
"""

PROVIDER_SCORECARD = f"""
SELECT *,
    CAST(paid_total AS DOUBLE) / CAST(nullif(sum(paid_total) OVER (), 0) AS DOUBLE) AS paid_share,
    rank() OVER (ORDER BY paid_total DESC) AS paid_rank
FROM (
    SELECT provider_id, {_ROLLUP_MEASURES},
        count(adjudication_date) FILTER ({upper_trim_sql("claim_status")} = 'DENIED')
            / nullif(count(adjudication_date), 0) AS denial_rate
    FROM dw_claim GROUP BY provider_id
)
"""

MEMBER_PAID_TO_DATE = f"""
SELECT claim_sk, member_id, service_from_date, row_number() OVER ever AS claim_no,
    CAST(service_from_date - lag(service_from_date) OVER ever AS INT) AS days_since_previous,
    {total("paid_amount", "OVER yearly")} AS paid_year_to_date
FROM dw_claim WHERE service_from_date IS NOT NULL
WINDOW ever AS (PARTITION BY member_id ORDER BY service_from_date, claim_sk),
    yearly AS (PARTITION BY member_id, year(service_from_date) ORDER BY service_from_date, claim_sk)
"""

ADJUDICATION_LAG_TRIANGLE = f"""
SELECT *,
    {total("paid_total", "OVER (PARTITION BY service_month ORDER BY lag_months)")}
        AS paid_cumulative
FROM (
    SELECT {_SERVICE_MONTH},
        CAST(date_diff('month', service_from_date, adjudication_date) AS INT) AS lag_months,
        count(*) AS claim_count, {total("paid_amount")} AS paid_total
    FROM dw_claim WHERE adjudication_date >= service_from_date GROUP BY service_month, lag_months
)
"""

AUDIT_SAMPLE = """
SELECT claim_sk, provider_id, claim_id, paid_amount,
    row_number() OVER (PARTITION BY provider_id ORDER BY md5('audit-1~' || claim_id), claim_sk)
        AS draw_no,
    count(*) OVER (PARTITION BY provider_id) AS provider_claims
FROM dw_claim QUALIFY draw_no <= ceil(provider_claims / 100)
"""
