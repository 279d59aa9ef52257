WITH referring AS (
    SELECT 'cost_item' AS check_name, as_bigint(vendcost_venditem_key) AS missing_key FROM cost_rows WHERE in_newest
    UNION ALL SELECT 'cost_zone', as_bigint(vendcost_vendcostzone_key) FROM cost_rows WHERE in_newest
    UNION ALL SELECT 'item_replacement', as_bigint(venditem_repl_venditem_key) FROM item_rows WHERE in_newest
    UNION ALL SELECT 'group_parent', as_bigint(itemgrp_parent_itemgrp_key) FROM group_rows WHERE in_newest
), known AS (
    SELECT unnest(['cost_item', 'item_replacement']) AS check_name, row_key AS missing_key FROM item_rows WHERE in_newest
    UNION ALL SELECT 'cost_zone', as_bigint(vendczsites_vendcostzone_key) FROM zone_rows WHERE in_newest
    UNION ALL SELECT 'group_parent', row_key FROM group_rows WHERE in_newest
)
SELECT check_name, missing_key, count(*) AS row_count
FROM referring ANTI JOIN known USING (check_name, missing_key)
WHERE missing_key IS NOT NULL
GROUP BY ALL
