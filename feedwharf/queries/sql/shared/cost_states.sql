-- Every cost key on every extract's day, with its typed values there, or null where the extract lacks it.
SELECT file_day, row_key, pack_cost, state,
    lag(file_day) OVER key_days AS day_before, lag(state) OVER key_days AS state_before,
    lag(pack_cost) OVER key_days AS pack_cost_before
FROM (SELECT row_key, unnest((SELECT list(DISTINCT file_day) FROM cost_rows)) AS file_day
      FROM (SELECT DISTINCT row_key FROM cost_rows WHERE wins))
LEFT JOIN (
    SELECT file_day, row_key, as_decimal(vendcost_pack_cost) AS pack_cost,
        json_array(as_bigint(vendcost_venditem_key), as_bigint(vendcost_type), as_timestamp(vendcost_effdate),
            as_boolean(vendcost_is_promo), as_timestamp(vendcost_promo_end_date), as_decimal(vendcost_pack_cost)::VARCHAR,
            as_bigint(vendcost_vendcostzone_key), as_bigint(vendcost_site_key),
            as_boolean(vendcost_discontinue))::VARCHAR AS state
    FROM cost_rows WHERE wins
) USING (file_day, row_key)
WINDOW key_days AS (PARTITION BY row_key ORDER BY file_day)
