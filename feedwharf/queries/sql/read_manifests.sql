SELECT manifest_key, generate_subscripts(keys, 1)::INTEGER AS position, unnest(keys) AS object_key,
    len(keys)::INTEGER AS num_keys, true AS valid
FROM manifest_lists
UNION ALL
SELECT manifest_key, 0, NULL, 0, keys IS NOT NULL FROM manifest_lists WHERE coalesce(len(keys), 0) = 0
