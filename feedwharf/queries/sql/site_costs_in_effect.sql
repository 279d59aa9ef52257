WITH costs AS (
    SELECT row_key AS vendcost_key, as_bigint(vendcost_venditem_key) AS venditem_key,
        as_bigint(vendcost_site_key) AS own_site, as_bigint(vendcost_vendcostzone_key) AS zone_key,
        as_timestamp(vendcost_effdate) AS effective, as_decimal(vendcost_pack_cost) AS pack_cost
    FROM cost_rows
    WHERE in_newest AND wins AND as_boolean(vendcost_discontinue) IS NOT TRUE
        AND coalesce(as_timestamp(vendcost_promo_end_date) >= TIMESTAMP '2024-08-01', true)
), zones AS (
    SELECT as_bigint(vendczsites_vendcostzone_key) AS zone_key, as_bigint(vendczsites_site_key) AS zone_site
    FROM zone_rows WHERE in_newest AND wins
), packs AS (
    SELECT row_key AS venditem_key, as_decimal(venditem_pack_qty) AS pack_qty FROM item_rows WHERE in_newest AND wins
)
SELECT site_key, venditem_key, vendcost_key, pack_cost, pack_cost::DOUBLE / nullif(pack_qty, 0)::DOUBLE AS unit_cost
FROM (SELECT *, coalesce(own_site, zone_site) AS site_key FROM costs LEFT JOIN zones USING (zone_key))
LEFT JOIN packs USING (venditem_key)
WHERE site_key IS NOT NULL AND venditem_key IS NOT NULL AND pack_cost IS NOT NULL
    AND effective <= TIMESTAMP '2024-08-01 15:30:00'
QUALIFY row_number() OVER (PARTITION BY site_key, venditem_key ORDER BY effective DESC, vendcost_key DESC) = 1
