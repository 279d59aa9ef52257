SELECT source, hwm_id, origin, active, pattern, mark_ds AS ingest_ds, mark_ts AS ingest_ts, max_days, max_objects,
    '20240801153000' AS audit_timestamp
FROM feeds
