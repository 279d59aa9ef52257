WITH RECURSIVE runs AS (
    SELECT source, 0 AS run_no, 0::BIGINT AS num_keys, '' AS first_key, '' AS last_key, mark_ds, mark_ts
    FROM feeds WHERE active
    UNION ALL
    SELECT source, run_no + 1, count(*), min(object_key), max(object_key),
        arg_max(ingest_ds, object_key), arg_max(ingest_ts, object_key)
    FROM (
        SELECT source, run_no, object_key, ingest_ds, ingest_ts
        FROM runs JOIN pending USING (source)
        WHERE [ingest_ds, ingest_ts] > [runs.mark_ds, runs.mark_ts]
            AND as_date(ingest_ds) - as_date(runs.mark_ds) < day_limit
        QUALIFY rank() OVER (PARTITION BY source ORDER BY ingest_ds, ingest_ts) <= object_limit
    )
    GROUP BY source, run_no
)
SELECT * FROM runs WHERE run_no > 0
