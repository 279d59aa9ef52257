-- The distinct well-formed keys with their folder values.
SELECT * FROM (
    SELECT DISTINCT *, split_part(object_key, '/', 1) AS database_name, split_part(object_key, '/', 2) AS feed_name,
        split_part(object_key, '/', 3)[11:] AS ingest_ds, split_part(object_key, '/', 4)[11:] AS ingest_ts
    FROM object_listing
    WHERE regexp_matches(object_key, '^[^/]+/[^/]+/ingest_ds=[0-9]{8}/ingest_ts=[0-9]{6}/')
)
WHERE as_date(ingest_ds) IS NOT NULL
