SELECT source, object_key, window_start, days_skipped::INTEGER AS days_skipped
FROM (
    SELECT *, min(ingest_ds) OVER feed AS window_start, min(days_past_mark) OVER feed AS days_skipped
    FROM pending WHERE active WINDOW feed AS (PARTITION BY source)
)
WHERE days_past_mark - days_skipped < day_limit
QUALIFY rank() OVER (PARTITION BY source ORDER BY ingest_ds, ingest_ts) <= object_limit
