WITH stored AS (
    SELECT as_bigint(paperworkbatch_paperworkver_key) AS form_version, paperworkbatch_key, ts
    FROM batch_rows WHERE in_newest
)
SELECT 'back' AS config_name, * FROM stored WHERE form_version > 35
UNION ALL
SELECT 'window' AS config_name, * FROM stored WHERE form_version > 8 AND form_version <= 12
UNION ALL
SELECT 'untyped' AS config_name, * FROM stored WHERE form_version = 2
