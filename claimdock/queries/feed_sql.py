"""SQL equivalents of :mod:`claimdock.queries.feed`. Estimates have no exact expected result."""

from claimdock.queries.shared_sql import (
    AMOUNTS,
    DATES,
    FIELD_NAMES,
    FIELDS,
    HOLD_REASON,
    LANDED_NAMES,
    LAYERS_CTE,
    SOURCE,
    SPLIT_LINES_CTE,
    TYPED_FEED_CTE,
    VALID,
    VERSIONS_CTE,
    format_each,
    alternate_key_sql,
    normalize_id_sql,
    total,
    cast_column_sql,
    upper_trim_sql,
)

_LAYOUTS_CTE = """
layouts(entity_name, headers) AS (VALUES
    ('Claim', ['ClaimID', 'MemberID', 'ProviderID', 'ServiceFromDate', 'ServiceToDate',
        'PaidAmount', 'BilledAmount', 'ClaimStatus', 'AdjudicationDate', 'SourceSystem']),
    ('ClaimDiagnosis', ['ClaimID', 'Sequence', 'DiagnosisCode', 'OnsetDate']),
    ('ClaimAdjustment', ['AdjustmentID', 'ClaimID', 'ReasonCode', 'AdjustmentAmount']),
    ('Member', ['MemberID', 'MemberName', 'PlanCode', 'BirthDate', 'CoverageStartDate',
        'CoverageEndDate']),
    ('Provider', ['ProviderID', 'ProviderName', 'Specialty'])
)"""

HEADER_DRIFT = f"""
WITH {_LAYOUTS_CTE},
sent AS (
    SELECT file_id, entity_name, unnest(string_split(header_text, ',')) AS column_name
    FROM landing_files
),
expected AS (
    SELECT file_id, entity_name, unnest(headers) AS column_name
    FROM landing_files JOIN layouts USING (entity_name)
)
SELECT folder_path, file_name, column_name, finding,
    (SELECT count(*) FROM landing_lines l WHERE l.file_id = f.file_id) AS line_count
FROM landing_files f JOIN (
    SELECT *, 'missing' AS finding FROM (FROM expected EXCEPT FROM sent)
    UNION ALL
    SELECT *, 'unknown' FROM (FROM sent SEMI JOIN layouts USING (entity_name) EXCEPT FROM expected)
    UNION ALL
    SELECT *, 'repeated' FROM sent GROUP BY ALL HAVING count(*) > 1
) USING (file_id)
"""

LANDING_REJECTS = f"""
WITH {SPLIT_LINES_CTE}, {_LAYOUTS_CTE}
SELECT line_id, folder_path, file_name,
    CASE WHEN cells IS NULL THEN 'bad_syntax'
        WHEN len(cells) <> len(names) THEN 'field_count'
        WHEN len(list_filter(headers, lambda h: length(cells[list_position(names, h)])
            > CASE WHEN h = 'SourceSystem' THEN 50 WHEN h LIKE '%Name' THEN 100 ELSE 20 END)) > 0
        THEN 'too_wide' END AS reason,
    CAST(len(cells) AS INT) AS field_count
FROM split_lines LEFT JOIN layouts USING (entity_name)
WHERE reason IS NOT NULL
"""

CHECK_UNIQUE = f"""
WITH {TYPED_FEED_CTE}
SELECT delivery, claim_id, count(*) AS record_count, count(DISTINCT ({FIELDS})) AS distinct_rows,
    concat_ws(',', {format_each("CASE WHEN count(DISTINCT [{0}]) > 1 THEN '{0}' END")})
        AS differing_columns
FROM typed_feed WHERE claim_id IS NOT NULL
GROUP BY delivery, claim_id HAVING distinct_rows > 1
"""

_CELL = "SELECT CAST(load_date AS DATE), '{0}', {0} FROM claim_feed"
_CELLS_CTE = f"cells(delivery, column_name, cell) AS ({format_each(_CELL, LANDED_NAMES, ' UNION ALL ')})"

CHECK_COLUMNS = f"""
WITH {_CELLS_CTE}
SELECT delivery, column_name, count(*) - count(cell) AS null_count,
    count(*) FILTER (length(cell) > if(column_name = 'source_system', 50, 20)) AS too_wide_count,
    CAST(max(length(cell)) AS INT) AS max_length,
    too_wide_count = 0
        AND (null_count = 0 OR column_name NOT IN ('claim_id', 'member_id', 'provider_id'))
        AS passed
FROM cells GROUP BY delivery, column_name
"""

_LOST_VALUES = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, {name} AS lost_text, claim_id, load_date
    FROM claim_feed WHERE {name} IS NOT NULL AND {cast_column_sql(name)} IS NULL"""
    for name in DATES + AMOUNTS
)

CAST_LOSSES = f"""
SELECT column_name, lost_text, count(*) AS row_count, count(DISTINCT claim_id) AS claim_count,
    min(load_date) AS first_seen, max(load_date) AS last_seen
FROM ({_LOST_VALUES}) GROUP BY column_name, lost_text
"""

FEED_PROFILE = f"""
WITH {_CELLS_CTE},
shares AS (
    SELECT delivery, column_name, count(*) AS row_count, count(DISTINCT cell) AS distinct_count,
        count(*) FILTER (coalesce(trim(cell, ' '), '') = '') / count(*) AS missing_share
    FROM cells GROUP BY delivery, column_name
),
tops AS (
    SELECT delivery, column_name, cell AS top_value, count(*) AS n
    FROM cells WHERE cell IS NOT NULL GROUP BY delivery, column_name, cell
    QUALIFY row_number() OVER (PARTITION BY delivery, column_name ORDER BY n DESC, cell) = 1
)
SELECT delivery, column_name, row_count, distinct_count, top_value, coalesce(n, 0) AS top_count,
    missing_share,
    lag(missing_share) OVER (PARTITION BY column_name ORDER BY delivery) AS previous_missing_share
FROM shares LEFT JOIN tops USING (delivery, column_name)
"""

DELIVERY_CONTROL_TOTALS = f"""
WITH {TYPED_FEED_CTE}
SELECT delivery, fate, count(*) AS record_count, {total("paid_amount")} AS paid_total,
    {total("billed_amount")} AS billed_total
FROM (
    SELECT *, CASE WHEN claim_id IS NULL THEN 'no_key'
        WHEN row_number() OVER (PARTITION BY delivery, {FIELDS}) > 1 THEN 'repeat'
        WHEN count(*) OVER (PARTITION BY delivery, claim_id)
            > count(*) OVER (PARTITION BY delivery, {FIELDS}) THEN 'conflict'
        WHEN NOT {VALID} THEN 'held' ELSE 'valid' END AS fate
    FROM typed_feed
)
GROUP BY delivery, fate
"""

KEY_VARIANTS = f"""
SELECT claim_id, normal_id, count(*) OVER (PARTITION BY normal_id) AS spellings, feed_rows,
    warehouse_rows
FROM (
    SELECT claim_id, {normalize_id_sql("claim_id")} AS normal_id, count(*) FILTER (fed) AS feed_rows,
        count(*) FILTER (NOT fed) AS warehouse_rows
    FROM (
        SELECT claim_id, true AS fed FROM claim_feed UNION ALL SELECT claim_id, false FROM dw_claim
    )
    WHERE claim_id IS NOT NULL GROUP BY claim_id
)
QUALIFY spellings > 1
"""

LOAD_BLOCKERS = f"""
WITH {LAYERS_CTE},
delivered AS (
    SELECT claim_id, {alternate_key_sql(SOURCE, "claim_id")} AS alternate_key,
        min(CAST(load_date AS DATE)) AS first_delivery,
        count(DISTINCT CAST(load_date AS DATE)) AS delivery_count
    FROM claim_feed WHERE claim_id IS NOT NULL AND {VALID} GROUP BY claim_id
)
SELECT f.claim_id, claim_sk, 'missing_hash' AS reason, source_system AS stored_source,
    first_delivery, delivery_count
FROM delivered f JOIN dw USING (alternate_key) WHERE row_hash IS NULL
UNION ALL
SELECT claim_id, claim_sk, 'claim_id_taken', source_system, first_delivery, delivery_count
FROM delivered f JOIN dw USING (claim_id)
WHERE f.alternate_key NOT IN (SELECT alternate_key FROM dw)
"""

HOT_KEYS = f"""
WITH {_CELLS_CTE}
SELECT column_name, cell AS key_value, count(*) AS estimated_rows
FROM cells WHERE column_name IN ('claim_id', 'member_id', 'provider_id') AND cell IS NOT NULL
GROUP BY column_name, cell HAVING 100 * count(*) >= (SELECT count(*) FROM claim_feed)
"""

_BY_CLAIM = "WINDOW claim AS (PARTITION BY claim_id ORDER BY delivery)"

CLAIM_HISTORY_SCD2 = f"""
WITH {VERSIONS_CTE},
openings AS (
    SELECT * FROM valid_versions {_BY_CLAIM}
    QUALIFY {format_each("{0} IS DISTINCT FROM lag({0}) OVER claim", FIELD_NAMES, " OR ")}
)
SELECT {FIELDS}, CAST(row_number() OVER claim AS INT) AS version_no,
    delivery AS effective_start_date, lead(delivery) OVER claim AS effective_end_date,
    lead(delivery) OVER claim IS NULL AS is_current
FROM openings {_BY_CLAIM}
"""

CLAIM_STATUS_SNAPSHOTS = f"""
WITH {VERSIONS_CTE}
SELECT as_of, claim_status, count(*) AS claim_count, {total("paid_amount")} AS paid_total,
    {total("billed_amount")} AS billed_total
FROM (
    SELECT * FROM (SELECT DISTINCT delivery AS as_of FROM typed_feed)
    JOIN valid_versions ON delivery <= as_of
    QUALIFY delivery = max(delivery) OVER (PARTITION BY as_of, claim_id)
)
GROUP BY as_of, claim_status
"""

STALE_OVERWRITES = f"""
WITH {VERSIONS_CTE}
SELECT claim_id, delivery, claim_status, adjudication_date,
    max(adjudication_date) OVER (claim ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
        AS newest_earlier_date,
    lead(delivery) OVER claim IS NULL AS is_latest
FROM valid_versions {_BY_CLAIM}
QUALIFY newest_earlier_date IS NOT NULL AND coalesce(adjudication_date < newest_earlier_date, true)
"""

STATUS_TRANSITIONS = f"""
WITH {VERSIONS_CTE},
numbered AS (
    SELECT *, {upper_trim_sql("claim_status")} AS status, row_number() OVER claim AS n
    FROM versions {_BY_CLAIM}
)
SELECT a.status AS from_status, b.status AS to_status, count(*) AS pair_count,
    {total("CAST(coalesce(b.paid_amount, 0) AS DECIMAL(28,2)) - coalesce(a.paid_amount, 0)")}
        AS paid_change,
    avg(b.delivery - a.delivery) AS mean_days
FROM numbered a JOIN numbered b ON a.claim_id = b.claim_id AND b.n = a.n + 1
GROUP BY a.status, b.status
"""

HOLD_AGING = f"""
WITH {VERSIONS_CTE},
spells AS (
    SELECT claim_id, min(delivery) AS held_since, max(delivery) AS delivery,
        count(*) AS invalid_versions
    FROM versions v
    WHERE NOT EXISTS (
        FROM valid_versions w WHERE w.claim_id = v.claim_id AND w.delivery >= v.delivery
    )
    GROUP BY claim_id
)
SELECT claim_id, held_since,
    CAST((SELECT max(delivery) FROM typed_feed) - held_since AS INT) AS age_days, invalid_versions,
    claim_id IN (SELECT claim_id FROM valid_versions) AS ever_valid, {HOLD_REASON} AS hold_reason,
    billed_amount
FROM spells JOIN versions USING (claim_id, delivery)
"""
