WITH costs AS (
    SELECT file_day AS ingest_ds, as_bigint(vendcost_type) AS cost_type, vendcost_key, ts FROM cost_rows
), found AS (
    SELECT 'recent' AS request, * FROM costs WHERE ingest_ds >= '20240731' OR (cost_type = 1 AND ingest_ds = '20240726')
    UNION ALL
    SELECT 'ahead', * FROM costs WHERE ingest_ds > '20240801'
)
SELECT request, if(ingest_ds IS NULL, 'no_new_data', 'data') AS status, ingest_ds, cost_type, vendcost_key, ts
FROM (VALUES ('recent'), ('ahead')) requests(request) LEFT JOIN found USING (request)
