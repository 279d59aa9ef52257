-- The dated rows of paperwork_batches. Among rows with one key, the greatest precedence wins.
SELECT *, file_day = min(file_day) OVER () AS in_oldest, file_day = max(file_day) OVER () AS in_newest,
    row_key IS NOT NULL AND row_number() OVER (PARTITION BY file_day, row_key ORDER BY precedence DESC) = 1 AS wins
FROM (
    SELECT *, left(input_file_name, 8) AS file_day, as_bigint(paperworkbatch_key) AS row_key,
        strftime(as_timestamp(paperworkbatch_busdate), '%Y-%m-%d') AS bus_date,
        list_transform([ts, *COLUMNS(* EXCLUDE (delivered_at))], lambda raw: coalesce('=' || raw, '')) AS precedence
    FROM paperwork_batches
)
WHERE as_date(file_day) IS NOT NULL
