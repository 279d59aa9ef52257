SELECT source, object_key, last_modified, mark[1] AS mark_ds, mark[2] AS mark_ts
FROM (
    SELECT source, object_key, last_modified, [e.ingest_ds, e.ingest_ts] AS stamp, [r.ingest_ds, r.ingest_ts] AS mark
    FROM eligible e JOIN hwm_records r USING (hwm_id)
    WHERE hwm_type = 'custom' AND audit_timestamp <= strftime(last_modified, '%Y%m%d%H%M%S')
    QUALIFY row_number() OVER (PARTITION BY source, object_key ORDER BY audit_timestamp DESC, write_id DESC) = 1
)
WHERE stamp <= mark
