SELECT hwm_id, hwm_type, arg_max(ingest_ds, place) AS ingest_ds, arg_max(ingest_ts, place) AS ingest_ts,
    max(audit_timestamp) AS audit_timestamp, count(*) AS write_count,
    count(*) FILTER (mark > mark_before) AS advance_count, count(*) FILTER (mark < mark_before) AS rewind_count,
    arg_max(mark, place) = max(mark) AS at_highest
FROM (
    SELECT *, [ingest_ds, ingest_ts] AS mark, lag([ingest_ds, ingest_ts]) OVER writes AS mark_before,
        row_number() OVER writes AS place
    FROM hwm_records
    WINDOW writes AS (PARTITION BY hwm_id, hwm_type ORDER BY audit_timestamp, write_id)
)
GROUP BY hwm_id, hwm_type
