"""SQL equivalents of the queries in :mod:`claimdock.queries.batch`."""

from claimdock.queries.shared_sql import (
    FIELDS,
    HOLD_REASON,
    LANDED_NAMES,
    LAYERS_CTE,
    VALID,
    format_each,
    row_hash_sql,
    total,
)

_BATCH_CTE = f"""{LAYERS_CTE},
batch AS (
    SELECT *, {VALID} AS is_valid, {HOLD_REASON} AS reason, {row_hash_sql()} AS row_hash FROM waiting
)"""

CLASSIFY_CHANGES = f"""
WITH {_BATCH_CTE}
SELECT alternate_key, b.claim_id, claim_sk,
    CASE WHEN NOT is_valid THEN NULL WHEN d.row_hash IS NULL THEN 1
        WHEN d.row_hash <> b.row_hash THEN 2 ELSE 0 END AS data_change_code,
    coalesce(['skip', 'insert', 'update'][data_change_code + 1], 'hold') AS route
FROM batch b LEFT JOIN dw d USING (alternate_key)
"""

_FIELD_CHANGE = """
SELECT claim_sk, '{0}' AS column_name, CAST(d.{0} AS TEXT) AS old_value,
    CAST(b.{0} AS TEXT) AS new_value
FROM batch b JOIN dw d USING (alternate_key) WHERE is_valid AND b.{0} IS DISTINCT FROM d.{0}"""

CLAIM_CHANGE_FEED = (
    f"WITH {_BATCH_CTE} {format_each(_FIELD_CHANGE, LANDED_NAMES, ' UNION ALL')}"
)

MISSED_CHANGES = f"""
WITH {_BATCH_CTE}
SELECT claim_sk, d.claim_id,
    concat_ws(',', {format_each("CASE WHEN b.{0} IS DISTINCT FROM d.{0} THEN '{0}' END")})
        AS differing_columns,
    if(own_hash = row_hash, 'ambiguous_hash', 'stale_hash') AS cause
FROM batch b JOIN (SELECT *, {row_hash_sql()} AS own_hash FROM dw) d USING (alternate_key, row_hash)
WHERE is_valid AND differing_columns <> ''
"""

LAYER_RECONCILIATION = f"""
WITH r AS (SELECT alternate_key, billed_amount, ({FIELDS}) AS fields FROM raw_claim),
h AS (SELECT alternate_key, billed_amount, ({FIELDS}) AS fields FROM hold_claim),
d AS (SELECT alternate_key, billed_amount, ({FIELDS}) AS fields FROM dw_claim)
SELECT r.alternate_key IS NOT NULL AS in_raw, h.alternate_key IS NOT NULL AS in_hold,
    d.alternate_key IS NOT NULL AS in_warehouse, count(*) AS key_count,
    count(*) FILTER (list_unique([r.fields, h.fields, d.fields]) > 1) AS disagreeing,
    {total("r.billed_amount")} AS raw_billed, {total("h.billed_amount")} AS hold_billed,
    {total("d.billed_amount")} AS warehouse_billed
FROM r FULL JOIN h USING (alternate_key) FULL JOIN d USING (alternate_key)
GROUP BY in_raw, in_hold, in_warehouse
"""

HOLD_RETRY = f"""
WITH {_BATCH_CTE}
SELECT alternate_key, h.claim_id, hold_reason AS old_reason,
    if(is_valid, 'repaired', 'replaced') AS outcome, reason AS new_reason
FROM hold h JOIN batch USING (alternate_key)
UNION ALL
SELECT alternate_key, claim_id, hold_reason, if({VALID}, 'released', 'retained'), {HOLD_REASON}
FROM hold ANTI JOIN batch USING (alternate_key)
"""

HOLD_EXPOSURE = f"""
SELECT source_system, hold_reason, in_warehouse, count(*) AS claim_count,
    {total("paid_amount")} AS paid_total, {total("billed_amount")} AS billed_total,
    min(service_from_date) AS oldest_service_date
FROM (
    SELECT *, alternate_key IN (SELECT alternate_key FROM dw_claim) AS in_warehouse FROM hold_claim
)
GROUP BY source_system, hold_reason, in_warehouse
"""

HOLD_PROVIDER_SUGGESTIONS = f"""
WITH {LAYERS_CTE}
SELECT h.alternate_key, h.claim_id, d.provider_id AS suggested_provider_id,
    claim_sk AS evidence_claim_sk,
    CAST(abs(d.service_from_date - h.service_from_date) AS INT) AS days_apart
FROM hold h LEFT JOIN dw d ON d.member_id = h.member_id AND trim(h.member_id, ' ') <> ''
    AND d.service_from_date IS NOT NULL AND h.service_from_date IS NOT NULL
WHERE h.provider_id IS NULL
QUALIFY row_number() OVER (
    PARTITION BY h.alternate_key ORDER BY days_apart, d.service_from_date, claim_sk
) = 1
"""
