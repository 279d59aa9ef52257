WITH batch AS (SELECT * FROM batch_rows WHERE in_newest AND bus_date >= '2024-07-01')
SELECT bus_date, paperworkbatch_key, paperworkbatch_warnings, ts, input_file_name
FROM (SELECT * FROM batch UNION ALL SELECT * FROM batch_rows ANTI JOIN batch USING (bus_date) WHERE in_oldest)
