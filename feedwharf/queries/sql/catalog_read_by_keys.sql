SELECT file_day AS ingest_ds, as_bigint(vendcost_venditem_key) AS venditem_key, vendcost_key, vendcost_pack_cost, ts
FROM cost_rows
WHERE as_bigint(vendcost_venditem_key) IN (
    SELECT row_key FROM item_rows WHERE in_newest AND as_bigint(venditem_repl_venditem_key) IS NULL
)
