SELECT file_day AS ingest_ds, strftime(delivered_at, '%H%M%S') AS ingest_ts, vendcost_key, vendcost_pack_cost, ts
FROM cost_rows
WHERE file_day = '20240730'
