WITH stored AS (
    SELECT bus_date, paperworkbatch_key, ts FROM batch_rows WHERE in_newest
)
SELECT 'same' AS config_name, * FROM stored WHERE bus_date = '2024-07-04'
UNION ALL
SELECT 'back' AS config_name, * FROM stored WHERE bus_date >= '2024-07-24'
UNION ALL
SELECT 'window' AS config_name, * FROM stored WHERE bus_date > '2024-06-28' AND bus_date <= '2024-07-03'
