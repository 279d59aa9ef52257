SELECT * FROM (
    SELECT object_key, octet_length(content) AS size_bytes,
        split_part(object_key, '/', 3)[11:] AS ingest_ds, split_part(object_key, '/', 4)[11:] AS ingest_ts
    FROM raw_archives
    WHERE regexp_matches(object_key, '^[^/]+/[^/]+/ingest_ds=[0-9]{8}/ingest_ts=[0-9]{6}/')
)
WHERE ingest_ds BETWEEN '20240722' AND '20240728' AND size_bytes > 0 AND object_key NOT LIKE '%/'
