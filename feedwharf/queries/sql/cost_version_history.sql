SELECT row_key AS vendcost_key, (row_number() OVER (PARTITION BY row_key ORDER BY file_day))::INTEGER AS version_no,
    as_date(file_day) AS valid_from, as_date(next_change) AS valid_to, pack_cost AS vendcost_pack_cost
FROM (
    SELECT *, lead(file_day) OVER (PARTITION BY row_key ORDER BY file_day) AS next_change
    FROM cost_states WHERE state IS DISTINCT FROM state_before
)
WHERE state IS NOT NULL
