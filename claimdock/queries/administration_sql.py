"""SQL equivalents of the queries in :mod:`claimdock.queries.administration`."""

from collections.abc import Mapping, Sequence

from claimdock.queries.loads_sql import (
    CLAIM_FILE_LOAD,
    DIAGNOSIS_FILE_LOAD,
    MEMBER_LOAD,
)
from claimdock.queries.shared_sql import (
    ADJUSTMENT_HEADERS,
    FIELDS,
    IS_CLAIM_FILE,
    LAYERS_CTE,
    LOAD_CTE,
    NOW,
    RUN_ID,
    SOURCE,
    EXCEEDS_WAREHOUSE_WIDTH,
    VALID,
    amount_of,
    date_of,
    format_each,
    row_hash_sql,
    alternate_key_sql,
    records_cte,
    staged_cte,
    total,
)

_CLEARING_HOUSE = "'NORTHERN-CLEARING-HOUSE-WEEKLY-REMITTANCE-IMPORT'"
_IS_PROVIDER_FILE = "folder_path = 'inbox/provider/' AND file_name = 'providers.csv'"
_IS_ADJUSTMENT_FILE = (
    "folder_path = 'inbox/adjustment/' AND file_name = 'adjustments.csv'"
)
_PROVIDER_HEADERS = {
    "provider_name": "ProviderName",
    "provider_id": "ProviderID",
    "specialty": "Specialty",
}
_PAYMENT_HEADERS = {
    "claim_id": "ClaimID",
    "provider_id": "ProviderID",
    "paid_amount": "PaidAmount",
    "adjudication_date": "AdjudicationDate",
}


def _extract_sql(
    file_filter: str, headers: Mapping[str, str], key: Sequence[str]
) -> str:
    """Build a subquery for a file's typed, deduplicated rows (empty if the file is rejected)."""
    parsers = {"date": date_of, "amount": amount_of}
    typed_cols = ", ".join(
        f"{parsers.get(n.split('_')[-1], str)(n)} AS {n}" for n in headers
    )
    return f"""(
    WITH {records_cte(file_filter, headers)},
    merged AS (SELECT DISTINCT {typed_cols} FROM records WHERE {format_each("{0} IS NOT NULL", key, " AND ")})
    FROM merged WHERE NOT EXISTS (FROM records WHERE reject_reason IS NOT NULL)
        AND (SELECT count(*) = count(DISTINCT concat_ws('~', {format_each("{0}", key)})) FROM merged))"""


def _entity_load_sql(
    name: str,
    file_filter: str,
    headers: Mapping[str, str],
    key: Sequence[str],
    required: Sequence[str],
) -> str:
    null_checks = ", ".join(
        f"CASE WHEN {n} IS NULL THEN '{headers[n]}; ' END" for n in required
    )
    return f"""
    SELECT '{name}' AS entity, alternate_key, if(hold_reason IS NULL, 'dw', 'hold') AS layer,
        CASE WHEN hold_reason IS NULL
            THEN row_number() OVER (PARTITION BY hold_reason ORDER BY alternate_key)
        END AS surrogate_key,
        CASE WHEN hold_reason IS NULL THEN fingerprint END AS row_hash, hold_reason
    FROM (
        SELECT {alternate_key_sql(_CLEARING_HOUSE, *key, width=None)} AS alternate_key,
            {row_hash_sql(", ".join([*headers, _CLEARING_HOUSE]))} AS fingerprint,
            nullif(concat({null_checks}), '') AS hold_reason
        FROM {_extract_sql(file_filter, headers, key)})"""


CONFIGURED_ENTITY_LOAD = " UNION ALL ".join(
    _entity_load_sql(
        name, file_filter, headers, [*headers][:num_key_cols], [*headers][2:]
    )
    for name, file_filter, headers, num_key_cols in [
        ("Payment", IS_CLAIM_FILE, _PAYMENT_HEADERS, 1),
        ("Directory", _IS_PROVIDER_FILE, _PROVIDER_HEADERS, 2),
    ]
)

CLAIM_LOAD_CONSTRAINTS = " UNION ALL ".join(
    f"""(
    WITH {LAYERS_CTE}, {staged_cte("waiting", valid=valid_condition)}, {LOAD_CTE}
    SELECT {trial} AS trial, count(*) FILTER (NOT is_error) AS staged,
        count(*) FILTER (is_error) AS held,
        count(*) FILTER (data_change_code > 0 AND NOT {VALID}) AS null_rows,
        count(*) FILTER (data_change_code > 0 AND {EXCEEDS_WAREHOUSE_WIDTH}) AS wide_rows,
        EXISTS (FROM clashes) AS load_failed,
        if(EXISTS (FROM clashes), NULL, count(*) FILTER (data_change_code = 1)) AS inserted,
        if(EXISTS (FROM clashes), NULL, count(*) FILTER (data_change_code = 2)) AS updated,
        (SELECT count(*) FROM loaded) AS warehouse_rows,
        (SELECT {total("paid_amount")} FROM loaded) AS warehouse_paid
    FROM classified)"""
    for trial, valid_condition in enumerate(
        ["true", "(provider_id IS NOT NULL)", VALID], start=1
    )
)

CLAIM_MART_BUILD = f"""
WITH member_table AS ({MEMBER_LOAD}), diagnosis_table AS ({DIAGNOSIS_FILE_LOAD})
SELECT alternate_key, claim_id, member_id, provider_id, service_from_date, claim_status,
    paid_amount, billed_amount, plan_code, provider_name, specialty,
    coalesce(diagnoses, 0) AS diagnosis_count, first_diagnosis,
    coalesce(adjustments, 0) AS adjustment_count, coalesce(adjusted, 0) AS adjustment_total
FROM ({CLAIM_FILE_LOAD})
LEFT JOIN (SELECT member_id, plan_code FROM member_table) USING (member_id)
LEFT JOIN (
    FROM {_extract_sql(_IS_PROVIDER_FILE, _PROVIDER_HEADERS, ["provider_id"])}
    WHERE provider_name IS NOT NULL
) USING (provider_id)
LEFT JOIN (
    SELECT claim_id, count(*) AS diagnoses,
        max(diagnosis_code) FILTER (sequence_no = '1') AS first_diagnosis
    FROM diagnosis_table GROUP BY claim_id
) USING (claim_id)
LEFT JOIN (
    SELECT claim_id, count(*) AS adjustments, {total("adjustment_amount")} AS adjusted
    FROM {_extract_sql(_IS_ADJUSTMENT_FILE, ADJUSTMENT_HEADERS, ["adjustment_id"])}
    WHERE reason_code IS NOT NULL GROUP BY claim_id
) USING (claim_id)
"""

WAREHOUSE_REKEY = f"""
WITH {LAYERS_CTE},
moved AS (
    SELECT *, {alternate_key_sql(SOURCE, "claim_id")} AS new_key,
        CASE WHEN layer = 'dw' THEN {row_hash_sql(f"{FIELDS}, {SOURCE}")} END AS new_hash
    FROM (SELECT 'dw' AS layer, * FROM dw UNION ALL BY NAME SELECT 'hold' AS layer, * FROM hold)
),
judged AS (
    SELECT *, NOT EXISTS (SELECT 1 FROM moved GROUP BY layer, new_key HAVING count(*) > 1)
        AND (source_system IS DISTINCT FROM {SOURCE} OR alternate_key <> new_key
            OR row_hash IS DISTINCT FROM new_hash) AS changed
    FROM moved
)
SELECT layer, alternate_key AS old_key, if(changed, new_key, alternate_key) AS alternate_key,
    claim_sk, claim_id, if(changed, {SOURCE}, source_system) AS source_system,
    if(changed, new_hash, row_hash) AS row_hash,
    if(changed AND layer = 'dw', {RUN_ID}, run_id) AS run_id,
    if(changed AND layer = 'dw', {NOW}, last_updated_date) AS last_updated_date, changed
FROM judged
"""
