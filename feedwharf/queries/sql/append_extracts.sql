SELECT 'run-' || file_day AS job_id, count(*) AS row_count, count(DISTINCT row_key) AS key_count,
    sum(as_decimal(vendcost_pack_cost))::DECIMAL(28, 5) AS total_pack_cost
FROM cost_rows
GROUP BY file_day
