"""SQL equivalents of the queries in :mod:`claimdock.queries.steps`."""

from claimdock.queries.shared_sql import (
    AMOUNTS,
    CLAIM_FILE_CTE,
    DATES,
    FIELDS,
    HOLD_REASON,
    LAYERS_CTE,
    LOADED_BATCH_CTE,
    NOW,
    RUN_ID,
    SENDERS_CTE,
    SOURCE,
    STAGED_BATCH_CTE,
    TYPED_FIELDS,
    VALID,
    row_hash_sql,
    alternate_key_sql,
    cast_column_sql,
)

CSV_SCAN = f"""
WITH {CLAIM_FILE_CTE} SELECT line_text, {FIELDS}, source_system, reject_reason FROM records
"""

LANDING_CONFORM = f"""
WITH {SENDERS_CTE}
SELECT {FIELDS}, source_system, {NOW} AS load_date FROM records WHERE reject_reason IS NULL
"""

DROP_NULL_KEYS = "SELECT * FROM claim_feed WHERE claim_id IS NOT NULL"

INCREMENTAL_FILTER = (
    "SELECT * FROM claim_feed WHERE load_date >= TIMESTAMP '2025-02-24 02:10:00'"
)

CAST_DATES = f"SELECT * REPLACE ({', '.join(f'{cast_column_sql(c)} AS {c}' for c in DATES)}) FROM claim_feed"

CAST_AMOUNTS = f"""
SELECT * REPLACE ({", ".join(f"{cast_column_sql(c)} AS {c}" for c in AMOUNTS)}) FROM claim_feed
"""

STAMP_SOURCE = (
    f"SELECT {FIELDS}, {SOURCE} AS source_system, {NOW} AS load_date FROM claim_feed"
)

ALTERNATE_KEY = f"""
SELECT {SOURCE} AS source_system, claim_id, {alternate_key_sql(SOURCE, "claim_id")} AS alternate_key
FROM claim_feed WHERE claim_id IS NOT NULL
"""

DEDUPE_ROWS = (
    f"SELECT DISTINCT {TYPED_FIELDS} FROM claim_feed WHERE claim_id IS NOT NULL"
)

HOLD_SUPERSEDE = (
    f"WITH {LAYERS_CTE} SELECT * FROM hold SEMI JOIN waiting USING (alternate_key)"
)

BATCH_WITH_RETRIES = f"""
WITH {LAYERS_CTE}
SELECT * FROM waiting
UNION ALL
SELECT alternate_key, source_system, {FIELDS}, {NOW}
FROM hold ANTI JOIN waiting USING (alternate_key)
"""

STAMP_LINEAGE = f"""
WITH {LAYERS_CTE} SELECT * REPLACE ({NOW} AS load_date), {RUN_ID} AS run_id FROM waiting
"""

ROW_HASH = f"WITH {LAYERS_CTE} SELECT *, {row_hash_sql()} AS row_hash FROM waiting"

FLAG_REQUIRED = f"""
WITH {LAYERS_CTE}
SELECT alternate_key, claim_id, member_id, provider_id, NOT {VALID} AS is_error FROM waiting
"""

HOLD_REASONS = f"""
WITH {LAYERS_CTE} SELECT alternate_key, claim_id, {HOLD_REASON} AS hold_reason FROM waiting
"""

QUARANTINE = f"""
WITH {STAGED_BATCH_CTE}
SELECT alternate_key, source_system, {FIELDS}, {NOW} AS insert_date, hold_reason
FROM staged WHERE is_error
"""

ROUTE_ROWS = f"""
WITH {LOADED_BATCH_CTE}
SELECT alternate_key, claim_id, data_change_code,
    CASE data_change_code WHEN 1 THEN 'new' WHEN 2 THEN 'changed' ELSE 'errors' END AS route
FROM classified WHERE data_change_code IS DISTINCT FROM 0
"""

INSERT_NEW = f"WITH {LOADED_BATCH_CTE} SELECT * FROM inserted"

SURROGATE_KEYS = (
    f"WITH {LOADED_BATCH_CTE} SELECT alternate_key, claim_id, claim_sk FROM inserted"
)

SCD1_UPDATE = f"WITH {LOADED_BATCH_CTE} SELECT * FROM overwritten"

BATCHED_WRITE = """
SELECT count(*) AS rows_written, CAST(0 AS BIGINT) AS oversized_files FROM claim_feed
"""
