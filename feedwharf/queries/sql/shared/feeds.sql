-- Each feed with the settings of its last state record, or its defaults.
WITH last_records AS (
    SELECT * FROM hwm_records WHERE hwm_type = 'custom'
    QUALIFY row_number() OVER (PARTITION BY hwm_id ORDER BY audit_timestamp DESC, write_id DESC) = 1
), resolved AS (
    SELECT c.source, c.database_name, c.feed_name, c.exclude_keys, c.ingest_ds AS default_ds, c.ingest_ts AS default_ts,
        concat_ws('#', c.subtenant, c.source, c.database_name, c.feed_name) AS hwm_id,
        if(r.hwm_id IS NULL, 'default', 'stored') AS origin,
        if(r.hwm_id IS NULL, c.active, r.active) AS active,
        if(r.hwm_id IS NULL, c.pattern, r.pattern) AS pattern,
        if(r.hwm_id IS NULL, c.ingest_ds, r.ingest_ds) AS mark_ds,
        if(r.hwm_id IS NULL, c.ingest_ts, r.ingest_ts) AS mark_ts,
        if(r.hwm_id IS NULL, c.max_days, r.max_days) AS max_days,
        if(r.hwm_id IS NULL, c.max_objects, r.max_objects) AS max_objects
    FROM feed_configs c
    LEFT JOIN last_records r ON r.hwm_id = concat_ws('#', c.subtenant, c.source, c.database_name, c.feed_name)
)
SELECT *, as_date(mark_ds) AS mark_date,
    greatest(coalesce(as_bigint(max_days), 1), 1) AS day_limit,
    greatest(coalesce(as_bigint(max_objects), 1), 1) AS object_limit
FROM resolved
