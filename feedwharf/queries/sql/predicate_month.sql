WITH stored AS (
    SELECT bus_date, paperworkbatch_key, ts FROM batch_rows WHERE in_newest
)
SELECT 'this' AS config_name, * FROM stored WHERE bus_date > '2024-06-30'
UNION ALL
SELECT 'back' AS config_name, * FROM stored WHERE bus_date <= '2024-03-31'
UNION ALL
SELECT 'window' AS config_name, * FROM stored WHERE bus_date > '2024-02-29' AND bus_date <= '2024-05-31'
