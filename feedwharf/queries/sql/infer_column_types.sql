WITH cells AS (
    SELECT * FROM (SELECT COLUMNS('^paperworkbatch_'), ts FROM batch_rows UNION ALL BY NAME SELECT NULL::VARCHAR AS ts)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), counts AS (
    SELECT column_name, count(*) FILTER (trim(cell, ' ') <> '') AS filled_count,
        count(as_bigint(cell)) AS bigint_count, count(as_decimal(cell)) AS decimal_count,
        count(as_boolean(cell)) AS boolean_count, count(as_timestamp(cell)) AS timestamp_count
    FROM cells GROUP BY column_name
)
SELECT *,
    CASE WHEN filled_count = 0 THEN 'string' WHEN bigint_count >= 0.95 * filled_count THEN 'bigint'
        WHEN decimal_count >= 0.95 * filled_count THEN 'decimal(18,5)'
        WHEN boolean_count >= 0.95 * filled_count THEN 'boolean'
        WHEN timestamp_count >= 0.95 * filled_count THEN 'timestamp' ELSE 'string' END AS proposed_type
FROM counts
