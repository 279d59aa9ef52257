SELECT file_day AS ingest_ds, row_key AS vendcost_key,
    CASE WHEN state_before IS NULL THEN 'insert' WHEN state IS NULL THEN 'delete' ELSE 'update' END AS change,
    pack_cost_before AS old_pack_cost, pack_cost AS new_pack_cost
FROM cost_states
WHERE day_before IS NOT NULL AND state IS DISTINCT FROM state_before
