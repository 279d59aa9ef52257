SELECT source, object_key, size_bytes
FROM eligible
WHERE active AND past_mark AND days_past_mark <= day_limit
    AND list_contains(exclude_keys, object_key[length(database_name) + length(feed_name) + 3:]) IS NOT TRUE
QUALIFY rank() OVER (PARTITION BY source ORDER BY ingest_ds, ingest_ts) <= object_limit
