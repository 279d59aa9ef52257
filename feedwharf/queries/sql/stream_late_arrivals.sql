SELECT object_key, last_modified, mark[:8] AS mark_ds, mark[9:] AS mark_ts
FROM (
    SELECT *, max(ingest_ds || ingest_ts) OVER (
        PARTITION BY database_name, feed_name ORDER BY last_modified
        RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS mark
    FROM objects WHERE as_date(ingest_ds) <= last_modified::DATE
)
WHERE ingest_ds || ingest_ts < mark
