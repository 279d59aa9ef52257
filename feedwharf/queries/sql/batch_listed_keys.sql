SELECT object_key, 'batch_' || (place // 200 + 1) AS batch_id, (place - place // 200 * 200 + 1)::INTEGER AS position
FROM (
    SELECT object_key, row_number() OVER (ORDER BY object_key) - 1 AS place
    FROM (SELECT DISTINCT object_key FROM object_listing WHERE size_bytes > 0)
)
