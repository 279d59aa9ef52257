SELECT paperworkbatch_key, paperworkbatch_warnings, ts, expected_count, actual_count
FROM (
    SELECT COLUMNS('^paperworkbatch_'), ts,
        count(*) FILTER (in_oldest) AS expected_count, count(*) FILTER (in_newest) AS actual_count
    FROM batch_rows GROUP BY ALL
)
WHERE expected_count <> actual_count
