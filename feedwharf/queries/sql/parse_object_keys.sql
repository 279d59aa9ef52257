SELECT object_key,
    CASE WHEN o.ingest_ds IS NULL THEN 'malformed'
        WHEN EXISTS (FROM feed_configs c WHERE c.database_name = o.database_name AND c.feed_name = o.feed_name)
        THEN 'claimed' ELSE 'unclaimed' END AS status,
    database_name, feed_name, ingest_ds, ingest_ts, string_split(object_key, '/')[-1] AS file_name
FROM (SELECT DISTINCT object_key FROM object_listing) LEFT JOIN objects o USING (object_key)
