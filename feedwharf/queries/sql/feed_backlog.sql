SELECT source,
    CASE WHEN f.active IS NOT TRUE THEN 'inactive' WHEN f.mark_date IS NULL OR f.mark_ds > '20240801' THEN 'bad_mark'
        WHEN count(object_key) = 0 THEN 'up_to_date' WHEN min(days_past_mark) >= f.day_limit THEN 'stalled'
        ELSE 'behind' END AS status,
    count(object_key) AS pending_keys, coalesce(sum(size_bytes), 0)::BIGINT AS pending_bytes,
    count(DISTINCT ingest_ds || ingest_ts) AS pending_deliveries, min(ingest_ds) AS first_pending_day
FROM feeds f LEFT JOIN pending USING (source)
GROUP BY source, f.active, f.mark_date, f.mark_ds, f.day_limit
