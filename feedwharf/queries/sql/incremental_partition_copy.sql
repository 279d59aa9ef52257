SELECT file_day AS ingest_ds, run_no, mark_after, count(*) AS row_count
FROM cost_rows
JOIN (VALUES (1, '20240726', '20240728'), (2, '20240728', '20240730'), (3, '20240730', '20240801'))
    runs(run_no, mark_before, mark_after) ON file_day > mark_before AND file_day <= mark_after
GROUP BY ALL
