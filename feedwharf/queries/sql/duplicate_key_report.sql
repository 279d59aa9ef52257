SELECT *, CASE WHEN variant_count = 1 THEN 'repeat' WHEN version_count = variant_count THEN 'versions'
    ELSE 'conflict' END AS kind
FROM (
    SELECT file_day AS ingest_ds, row_key AS vendcost_key, count(*) AS row_count,
        count(DISTINCT [vendcost_venditem_key, vendcost_type, vendcost_effdate, vendcost_is_promo,
            vendcost_promo_end_date, vendcost_pack_cost, vendcost_vendcostzone_key, vendcost_site_key,
            vendcost_discontinue, ts]) AS variant_count,
        count(DISTINCT [ts]) AS version_count
    FROM cost_rows WHERE row_key IS NOT NULL GROUP BY file_day, row_key HAVING count(*) > 1
)
