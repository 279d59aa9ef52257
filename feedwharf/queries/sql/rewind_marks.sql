WITH first_missed AS (
    SELECT source, min(ingest_ds) AS ds, arg_min(ingest_ts, object_key)::INT AS ts
    FROM eligible ANTI JOIN listed_keys USING (source, object_key)
    WHERE active AND [ingest_ds, ingest_ts] > [default_ds, default_ts] AND NOT past_mark
    GROUP BY source
)
SELECT source, mark_ds AS old_ds, mark_ts AS old_ts,
    coalesce(ds, mark_ds) AS new_ds, coalesce(printf('%06d', ts - 1), mark_ts) AS new_ts,
    ts IS NOT NULL AS moved
FROM feeds LEFT JOIN first_missed USING (source)
