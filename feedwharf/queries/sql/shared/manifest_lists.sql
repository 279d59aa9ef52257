-- Each manifest's keys; null unless its body is an object with a list of strings.
SELECT manifest_key,
    CASE WHEN json_type(document, '$.keys') = 'ARRAY'
        AND len(list_filter(json_type(document, '$.keys[*]'), lambda kind: kind <> 'VARCHAR')) = 0
    THEN json_extract_string(document, '$.keys[*]') END AS keys
FROM (SELECT manifest_key, if(json_valid(body), body, 'null') AS document FROM run_manifests)
