"""SQL equivalents of the queries in :mod:`claimdock.queries.groups`, where expressible in SQL."""

ACTIVE_ENTITIES = """
SELECT source_table_load_id, group_name,
    CAST(row_number() OVER (PARTITION BY group_id ORDER BY load_order, source_table_load_id) AS INT)
        AS load_position,
    source_table_name, target_schema_name, target_table_name, f.file_id IS NOT NULL AS file_found,
    CASE WHEN f.file_id IS NOT NULL
        THEN (SELECT count(*) FROM landing_lines l WHERE l.file_id = f.file_id) END AS line_count
FROM source_table_load e
JOIN table_group USING (group_id)
LEFT JOIN landing_files f ON folder_path = source_folder_path AND file_name = source_file_name
WHERE e.is_active
"""
