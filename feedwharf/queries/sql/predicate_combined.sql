SELECT file_day AS ingest_ds, bus_date, as_bigint(paperworkbatch_submit_status) AS submit_status, paperworkbatch_key, ts
FROM batch_rows
WHERE file_day > '20240731' AND bus_date > '2024-05-31' AND as_bigint(paperworkbatch_submit_status) < 3
