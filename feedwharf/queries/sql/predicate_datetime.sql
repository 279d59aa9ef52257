WITH stored AS (
    SELECT strftime(as_timestamp(vendcost_effdate), '%Y%m%d%H%M%S000') AS eff_stamp, vendcost_key, ts
    FROM cost_rows WHERE in_newest
)
SELECT 'default' AS config_name, * FROM stored WHERE eff_stamp > '20220524000000000'
UNION ALL
SELECT 'back' AS config_name, * FROM stored WHERE eff_stamp >= '20240624000000000'
UNION ALL
SELECT 'window' AS config_name, * FROM stored WHERE eff_stamp > '20240603000000000' AND eff_stamp <= '20240617000000000'
