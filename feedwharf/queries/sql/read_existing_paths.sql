SELECT bus_date, paperworkbatch_key, paperworkbatch_site_key, ts
FROM batch_rows
WHERE in_newest
    AND (bus_date LIKE '2024-06-1%' OR bus_date IN ('2024-07-04', '2024-07-30', '2024-09-01') OR bus_date LIKE '2023-%')
