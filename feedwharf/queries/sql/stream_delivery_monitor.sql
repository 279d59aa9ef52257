SELECT database_name, feed_name, ingest_ds, count(*) AS object_count, sum(size_bytes)::BIGINT AS total_bytes,
    count(*) FILTER (size_bytes <= 0) AS empty_count,
    count(*) FILTER (last_modified::DATE > as_date(ingest_ds)) AS late_count,
    max(ingest_ts) AS last_ts, max(last_modified) AS last_arrival
FROM objects
GROUP BY database_name, feed_name, ingest_ds
