SELECT source, run_id,
    CASE WHEN broken THEN 'broken_manifest' WHEN last_key IS NULL THEN 'nothing_listed'
        WHEN [split_part(last_key, '/', 3)[11:], split_part(last_key, '/', 4)[11:]] <= [mark_ds, mark_ts] THEN 'committed'
        ELSE 'uncommitted' END AS status,
    listed_keys, staged_keys, last_key
FROM (
    SELECT split_part(manifest_key, '/', 1) AS source,
        regexp_replace(split_part(manifest_key, '/', -1), '(\.[0-9]+)?\.json$', '') AS run_id,
        bool_or(broken) AS broken,
        count(object_key) FILTER (kind = 's3_listings') AS listed_keys,
        count(object_key) FILTER (kind = 'unzip_file') AS staged_keys,
        max(object_key) FILTER (kind = 's3_listings' AND as_date(key_day) IS NOT NULL) AS last_key
    FROM (
        SELECT DISTINCT *, split_part(manifest_key, '/', 2) AS kind,
            regexp_extract(object_key, '^[^/]+/[^/]+/ingest_ds=([0-9]{8})/ingest_ts=[0-9]{6}/', 1) AS key_day
        FROM (SELECT manifest_key, keys IS NULL AS broken, unnest(coalesce(keys, []) || [NULL]) AS object_key
              FROM manifest_lists)
    )
    WHERE kind IN ('s3_listings', 'unzip_file')
    GROUP BY ALL
)
JOIN feeds USING (source)
