WITH missing AS (
    SELECT source, strftime(DATE '2024-07-18' + day_no::INTEGER, '%Y%m%d') AS ingest_ds
    FROM (SELECT source, unnest(range(14)) AS day_no FROM feeds WHERE active)
    EXCEPT
    SELECT source, ingest_ds FROM eligible
)
SELECT source, min(ingest_ds) AS first_day, max(ingest_ds) AS last_day, count(*)::INTEGER AS day_count
FROM (SELECT *, ingest_ds::BIGINT - row_number() OVER (PARTITION BY source ORDER BY ingest_ds) AS stretch FROM missing)
GROUP BY source, stretch
