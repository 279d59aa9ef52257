SELECT source, object_key, ingest_ds, ingest_ts
FROM pending
WHERE active AND days_past_mark < day_limit
QUALIFY rank() OVER (PARTITION BY source ORDER BY ingest_ds, ingest_ts) <= object_limit
