WITH files AS (
    SELECT object_key, string_split(object_key, '/')[-1] AS name, name[:8] AS name_day,
        regexp_extract(name, '([0-9]{8})[A-Za-z0-9_]+\.csv', 1) AS digits
    FROM staged_files
)
SELECT object_key, lower(table_name) AS table_name,
    if(table_name IS NULL, NULL, as_date(name_day)::VARCHAR) AS business_date,
    'tables/' || lower(table_name) || '/' AS target_path,
    if(digits = '', NULL, digits[:4] || '-' || digits[5:6] || '-' || digits[7:]) AS name_date
FROM files
LEFT JOIN table_specs
    ON lower(name[9:]) = lower(table_name) || '.csv' AND strlen(name) = length(name) AND as_date(name_day) IS NOT NULL
