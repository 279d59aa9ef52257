SELECT row_key AS vendcost_key, as_bigint(vendcost_venditem_key) AS vendcost_venditem_key,
    as_timestamp(vendcost_effdate) AS vendcost_effdate, as_decimal(vendcost_pack_cost) AS vendcost_pack_cost, ts,
    max(file_day) OVER same_key AS last_seen, NOT bool_or(in_newest) OVER same_key AS deleted
FROM cost_rows
WHERE row_key IS NOT NULL
WINDOW same_key AS (PARTITION BY row_key)
QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY precedence DESC) = 1
