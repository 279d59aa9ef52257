SELECT row_key AS paperworkbatch_key, as_bigint(paperworkbatch_site_key) AS paperworkbatch_site_key, bus_date,
    as_bigint(paperworkbatch_submit_status) AS paperworkbatch_submit_status,
    as_bigint(paperworkbatch_warnings) AS paperworkbatch_warnings, ts
FROM batch_rows
WHERE row_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY precedence DESC) = 1
