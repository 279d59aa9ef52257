WITH RECURSIVE tree AS (
    SELECT row_key, as_bigint(itemgrp_parent_itemgrp_key) AS parent FROM group_rows WHERE in_newest AND wins
), descent AS (
    SELECT row_key, if(parent IS NULL, 'ok', 'orphan') AS status, if(parent IS NULL, row_key, NULL) AS root_key,
        if(parent IS NULL, 0, NULL) AS depth, if(parent IS NULL, row_key::VARCHAR, NULL) AS path
    FROM tree WHERE parent IS NULL OR parent NOT IN (SELECT row_key FROM tree)
    UNION ALL
    SELECT tree.row_key, status, root_key, depth + 1, path || '/' || tree.row_key
    FROM descent JOIN tree ON tree.parent = descent.row_key
)
SELECT row_key AS itemgrp_key, coalesce(status, 'cycle') AS status, root_key, depth, path
FROM tree LEFT JOIN descent USING (row_key)
