WITH stamps AS (
    SELECT source, split_part(object_key, '/', 3)[11:] AS ingest_ds, split_part(object_key, '/', 4)[11:] AS ingest_ts
    FROM listed_keys JOIN feeds USING (source)
    WHERE regexp_matches(object_key, '^[^/]+/[^/]+/ingest_ds=[0-9]{8}/ingest_ts=[0-9]{6}/')
        AND split_part(object_key, '/', 1) = database_name AND split_part(object_key, '/', 2) = feed_name
), candidates AS (
    SELECT source, max([ingest_ds, ingest_ts]) AS stamp FROM stamps WHERE as_date(ingest_ds) IS NOT NULL GROUP BY source
)
SELECT source, mark_ds AS old_ds, mark_ts AS old_ts,
    if(moved, stamp[1], mark_ds) AS new_ds, if(moved, stamp[2], mark_ts) AS new_ts, moved
FROM (
    SELECT *, (active AND stamp > [mark_ds, mark_ts]) IS TRUE AS moved FROM feeds LEFT JOIN candidates USING (source)
)
