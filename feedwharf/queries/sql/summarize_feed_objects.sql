SELECT source, count(object_key) AS num_keys, coalesce(sum(size_bytes), 0)::BIGINT AS total_bytes,
    min(object_key) AS first_key, max(object_key) AS last_key, max(ingest_ds) AS max_ds, max(ingest_ts) AS max_ts,
    arg_max(ingest_ts, object_key) AS last_ts
FROM feeds LEFT JOIN eligible USING (source)
GROUP BY source
