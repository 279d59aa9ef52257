SELECT file_day AS ingest_ds, bus_date, paperworkbatch_key, ts
FROM batch_rows
SEMI JOIN (
    SELECT * FROM batch_rows WHERE as_bigint(paperworkbatch_errors) >= 2 AND as_bigint(paperworkbatch_warnings) >= 2
) USING (file_day, bus_date)
