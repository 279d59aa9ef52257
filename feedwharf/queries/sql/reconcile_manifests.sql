WITH handed AS (
    SELECT source, object_key, count(*) AS manifest_count FROM listed_keys JOIN feeds USING (source) GROUP BY ALL
)
SELECT source, object_key,
    if(object_key IN (SELECT object_key FROM object_listing), 'repeated', 'gone') AS finding, manifest_count
FROM handed
WHERE manifest_count > 1 OR object_key NOT IN (SELECT object_key FROM object_listing)
UNION ALL
SELECT source, object_key, 'never_listed', 0
FROM eligible ANTI JOIN handed USING (source, object_key)
WHERE [ingest_ds, ingest_ts] > [default_ds, default_ts] AND NOT past_mark
