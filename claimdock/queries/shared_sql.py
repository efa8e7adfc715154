"""DuckDB SQL fragments for the reference queries, which read views named after the tables.

The rules are implemented independently of the Spark code, so that comparing the two is a
meaningful test. Constants ending in ``_CTE`` hold comma-separated ``name AS (...)`` clauses.
"""

from collections.abc import Mapping, Sequence

NOW = "TIMESTAMP '2025-03-04 00:00:00'"
RUN_ID = "CAST(5000000000 AS BIGINT)"
SOURCE = "'CSV-IMPORT'"

DATES = ("service_from_date", "service_to_date", "adjudication_date")
AMOUNTS = ("paid_amount", "billed_amount")
CLAIM_HEADERS = {
    "claim_id": "ClaimID",
    "member_id": "MemberID",
    "provider_id": "ProviderID",
    "service_from_date": "ServiceFromDate",
    "service_to_date": "ServiceToDate",
    "paid_amount": "PaidAmount",
    "billed_amount": "BilledAmount",
    "claim_status": "ClaimStatus",
    "adjudication_date": "AdjudicationDate",
    "source_system": "SourceSystem",
}
LANDED_NAMES = list(CLAIM_HEADERS)
FIELD_NAMES = LANDED_NAMES[:-1]
FIELDS = ", ".join(FIELD_NAMES)

VALID = "(member_id IS NOT NULL AND provider_id IS NOT NULL)"
HOLD_REASON = """nullif(concat(
    CASE WHEN member_id IS NULL THEN 'MemberID; ' END,
    CASE WHEN provider_id IS NULL THEN 'ProviderID; ' END), '')"""


def date_of(column: str) -> str:
    """Return SQL that parses a string column as a date, or null if invalid."""
    trimmed = f"trim({column}, ' ')"
    time_pattern = "([ T]([01]?[0-9]|2[0-3]):[0-5]?[0-9]:[0-5]?[0-9])?"
    date_patterns = {
        f"([0-9]{{4}})-([0-9][0-9]?)-([0-9][0-9]?){time_pattern}": (1, 2, 3),
        "([0-9]{4})([0-9]{2})([0-9]{2})": (1, 2, 3),
        "([0-9][0-9]?)/([0-9][0-9]?)/([0-9]{4})": (3, 1, 2),
        "([0-9]{4})/([0-9][0-9]?)/([0-9][0-9]?)": (1, 2, 3),
    }
    when_clauses = []
    for pattern, groups in date_patterns.items():
        year, month, day = (
            f"regexp_extract({trimmed}, '^{pattern}$', {group})" for group in groups
        )
        date_string = f"nullif({year}, '0000') || '-' || {month} || '-' || {day}"
        when_clauses.append(
            f"WHEN regexp_full_match({trimmed}, '{pattern}') THEN {date_string}"
        )
    return f"TRY_CAST(CASE {' '.join(when_clauses)} END AS DATE)"


def amount_of(column: str) -> str:
    """Return SQL that parses a string column as a decimal amount, or null if invalid.

    Digits after the third decimal place do not affect rounding to cents.
    """
    trimmed = f"trim({column}, ' ')"
    truncated = f"regexp_replace({trimmed}, '([.][0-9]{{3}})[0-9]*', '\\1')"
    return f"""CASE WHEN regexp_full_match({trimmed}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
        THEN TRY_CAST(round(TRY_CAST({truncated} AS DECIMAL(30,3)), 2) AS DECIMAL(18,2)) END"""


def alternate_key_sql(*key_parts: str, width: int | None = 75) -> str:
    """Return SQL for the hex SHA-256 key. DuckDB lacks UTF-16, so it is encoded manually."""
    key_text = f"concat_ws('~', {', '.join(key_parts)})"
    characters = (
        f"string_split({f'left({key_text}, {width})' if width else key_text}, '')"
    )
    code_units = f"""flatten(list_transform({characters}, lambda c: CASE
        WHEN c = '' THEN []
        WHEN unicode(c) < 65536 THEN [unicode(c)]
        ELSE [55296 + (unicode(c) - 65536) // 1024, 56320 + unicode(c) % 1024] END))"""
    utf16le_hex = (
        f"list_transform({code_units}, lambda u: printf('%02x%02x', u % 256, u // 256))"
    )
    return f"sha256(unhex(coalesce(array_to_string({utf16le_hex}, ''), '')))"


def row_hash_sql(columns: str = f"{FIELDS}, source_system") -> str:
    """Return SQL for the hex MD5 row hash."""
    return f"md5(concat_ws('~', {columns}))"


def total(amount: str, over: str = "") -> str:
    """Return SQL that sums a monetary amount, treating nulls as 0."""
    return f"CAST(coalesce(sum({amount}) {over}, 0) AS DECIMAL(28,2))"


def upper_trim_sql(column: str) -> str:
    """Return SQL that trims spaces and uppercases ASCII letters."""
    letters = "abcdefghijklmnopqrstuvwxyz"
    return f"translate(trim({column}, ' '), '{letters}', '{letters.upper()}')"


def normalize_id_sql(column: str) -> str:
    """Return SQL that trims and uppercases an ID and strips leading zeros from its numbers."""
    return f"regexp_replace({upper_trim_sql(column)}, '0*([0-9]+)', '\\1', 'g')"


def get_max_width(column: str) -> int:
    """Return the maximum string length allowed for a column at landing."""
    return 50 if column == "source_system" else 100 if column.endswith("_name") else 20


def format_each(
    template: str, names: Sequence[str] = tuple(FIELD_NAMES), sep: str = ", "
) -> str:
    """Substitute each name for ``{0}`` in the template and join the results with ``sep``."""
    return sep.join(template.format(name) for name in names)


def cast_column_sql(name: str) -> str:
    """Return SQL that casts a landed claim column to its target type."""
    return (
        date_of(name) if name in DATES else amount_of(name) if name in AMOUNTS else name
    )


TYPED_FIELDS = ", ".join(f"{cast_column_sql(name)} AS {name}" for name in FIELD_NAMES)

TYPED_FEED_CTE = f"""
typed_feed AS (
    SELECT CAST(load_date AS DATE) AS delivery, load_date, {TYPED_FIELDS} FROM claim_feed
)"""

VERSIONS_CTE = f"""{TYPED_FEED_CTE},
versions AS (
    SELECT * FROM (SELECT DISTINCT delivery, {FIELDS} FROM typed_feed WHERE claim_id IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY delivery, claim_id) = 1
),
valid_versions AS (SELECT * FROM versions WHERE {VALID})"""

LAYERS_CTE = """
waiting AS (SELECT * REPLACE (lower(hex(alternate_key)) AS alternate_key) FROM raw_claim),
hold AS (SELECT * REPLACE (lower(hex(alternate_key)) AS alternate_key) FROM hold_claim),
dw AS (
    SELECT * REPLACE (lower(hex(alternate_key)) AS alternate_key, lower(hex(row_hash)) AS row_hash)
    FROM dw_claim
)"""

_CSV_FIELD = r'("([^"\r\n]|"")*"|[^,"\r\n]*)'

SPLIT_LINES_CTE = f"""
split_lines AS (
    SELECT line_id, line_text, folder_path, file_name, entity_name,
        string_split(header_text, ',') AS names,
        CASE WHEN regexp_full_match(line_text, '{_CSV_FIELD}(,{_CSV_FIELD})*') THEN list_transform(
            regexp_extract_all(line_text || ',', '{_CSV_FIELD},', 1),
            lambda f: nullif(if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f), '')
        ) END AS cells
    FROM landing_lines JOIN landing_files USING (file_id)
    WHERE trim(line_text, ' ') <> ''
)"""


def records_cte(file_filter: str, headers: Mapping[str, str] = CLAIM_HEADERS) -> str:
    """Build the ``records`` CTE, which parses the matching files and adds ``reject_reason``."""
    projection = ", ".join(
        f"cells[list_position(names, '{h}')] AS {c}" for c, h in headers.items()
    )
    is_too_wide = " OR ".join(
        f"length({name}) > {get_max_width(name)}" for name in headers
    )
    return f"""{SPLIT_LINES_CTE},
records AS (
    SELECT *, CASE WHEN cells IS NULL THEN 'bad_syntax'
        WHEN len(cells) <> len(names) THEN 'field_count'
        WHEN {is_too_wide} THEN 'too_wide' END AS reject_reason
    FROM (SELECT *, {projection} FROM split_lines WHERE {file_filter})
)"""


IS_CLAIM_FILE = "folder_path = 'inbox/claim/' AND file_name = 'claims_current.csv'"
CLAIM_FILE_CTE = records_cte(IS_CLAIM_FILE)
SENDERS_CTE = records_cte("folder_path = 'inbox/senders/'")
DIAGNOSIS_HEADERS = {
    "claim_id": "ClaimID",
    "sequence_no": "Sequence",
    "diagnosis_code": "DiagnosisCode",
    "onset_date": "OnsetDate",
}
ADJUSTMENT_HEADERS = {
    "adjustment_id": "AdjustmentID",
    "claim_id": "ClaimID",
    "reason_code": "ReasonCode",
    "adjustment_amount": "AdjustmentAmount",
}
DIAGNOSIS_FILE_CTE = records_cte(
    "folder_path = 'inbox/diagnosis/' AND file_name = 'diagnoses.csv'",
    DIAGNOSIS_HEADERS,
)


def staged_cte(batch: str, runs: str = "true", valid: str = VALID) -> str:
    """Build the ``staged`` CTE, which validates a batch along with retried quarantined rows.

    The CTE is empty unless the ``runs`` predicate is true.
    """
    columns = f"alternate_key, source_system, {FIELDS}"
    return f"""
staged AS (
    SELECT *, NOT {valid} AS is_error, {HOLD_REASON} AS hold_reason, {row_hash_sql()} AS row_hash
    FROM (
        SELECT {columns} FROM {batch}
        UNION ALL
        SELECT {columns} FROM hold ANTI JOIN {batch} USING (alternate_key)
    )
    WHERE {runs}
)"""


def new_rows_sql(source: str, sk_offset: str) -> str:
    """Return SQL that maps valid rows to warehouse rows, assigning surrogate keys in key order."""
    return f"""
    SELECT {sk_offset} + row_number() OVER (ORDER BY alternate_key) AS claim_sk, alternate_key,
        source_system, {FIELDS}, true AS is_current, {NOW} AS effective_start_date,
        CAST(NULL AS TIMESTAMP) AS effective_end_date, {NOW} AS last_updated_date,
        {RUN_ID} AS run_id, row_hash
    FROM {source}"""


MAX_CLAIM_SK = "(SELECT coalesce(max(claim_sk), 0) FROM dw)"
_TEXT_COLUMNS = ("claim_id", "member_id", "provider_id", "claim_status")
EXCEEDS_WAREHOUSE_WIDTH = f"(length(source_system) > 50 OR {format_each('length({0}) > 20', _TEXT_COLUMNS, ' OR ')})"

LOAD_CTE = f"""
classified AS (
    SELECT s.*, CASE WHEN s.is_error THEN NULL WHEN d.row_hash IS NULL THEN 1
        WHEN d.row_hash <> s.row_hash THEN 2 ELSE 0 END AS data_change_code
    FROM staged s LEFT JOIN dw d USING (alternate_key)
),
inserted AS ({new_rows_sql("classified WHERE data_change_code = 1", MAX_CLAIM_SK)}),
changed AS (SELECT * FROM classified WHERE data_change_code = 2),
overwritten AS (
    SELECT * FROM dw ANTI JOIN changed USING (alternate_key)
    UNION ALL
    SELECT claim_sk, alternate_key, c.source_system, {format_each("c.{0}")}, is_current,
        effective_start_date, effective_end_date, {NOW}, {RUN_ID}, c.row_hash
    FROM dw JOIN changed c USING (alternate_key)
),
clashes AS (
    SELECT claim_id FROM classified
    WHERE data_change_code > 0 AND (NOT {VALID} OR {EXCEEDS_WAREHOUSE_WIDTH})
    UNION ALL
    SELECT claim_id FROM inserted
    WHERE alternate_key IN (SELECT alternate_key FROM dw) OR claim_id IN (SELECT claim_id FROM dw)
    UNION ALL
    SELECT claim_id FROM (FROM overwritten UNION ALL FROM inserted)
    WHERE claim_id IN (SELECT claim_id FROM classified WHERE data_change_code > 0)
    GROUP BY claim_id HAVING count(*) > 1
),
loaded AS (
    SELECT * FROM dw WHERE EXISTS (FROM clashes)
    UNION ALL
    SELECT * FROM (FROM overwritten UNION ALL FROM inserted) WHERE NOT EXISTS (FROM clashes)
)"""

STAGED_BATCH_CTE = f"{LAYERS_CTE}, {staged_cte('waiting')}"
LOADED_BATCH_CTE = f"{STAGED_BATCH_CTE}, {LOAD_CTE}"
