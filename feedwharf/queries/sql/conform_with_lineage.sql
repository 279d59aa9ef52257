SELECT row_key AS vendcost_key, as_bigint(vendcost_venditem_key) AS vendcost_venditem_key,
    as_bigint(vendcost_type) AS vendcost_type, as_timestamp(vendcost_effdate) AS vendcost_effdate,
    as_boolean(vendcost_is_promo) AS vendcost_is_promo, as_timestamp(vendcost_promo_end_date) AS vendcost_promo_end_date,
    as_decimal(vendcost_pack_cost) AS vendcost_pack_cost,
    as_bigint(vendcost_vendcostzone_key) AS vendcost_vendcostzone_key, as_bigint(vendcost_site_key) AS vendcost_site_key,
    as_boolean(vendcost_discontinue) AS vendcost_discontinue, ts, input_file_name, 'run-1' AS job_id,
    TIMESTAMP '2024-08-01 15:30:00' AS creation_datetime, file_day AS ingest_ds, '153000' AS ingest_ts,
    as_date(file_day)::VARCHAR AS business_date, 'central' AS source
FROM cost_rows
