-- The raw keys in listing manifests, once per manifest.
SELECT DISTINCT * FROM (
    SELECT manifest_key, split_part(manifest_key, '/', 1) AS source, unnest(keys) AS object_key
    FROM manifest_lists WHERE split_part(manifest_key, '/', 2) = 's3_listings'
)
