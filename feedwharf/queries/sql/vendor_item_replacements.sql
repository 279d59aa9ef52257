WITH RECURSIVE items AS (
    SELECT row_key, as_bigint(venditem_repl_venditem_key) AS successor FROM item_rows WHERE in_newest AND wins
), chains AS (
    SELECT row_key, if(successor IS NULL, 'ok', 'dangling') AS status, row_key AS final_key, 0 AS hops
    FROM items WHERE successor IS NULL OR successor NOT IN (SELECT row_key FROM items)
    UNION ALL
    SELECT items.row_key, status, final_key, hops + 1 FROM chains JOIN items ON items.successor = chains.row_key
)
SELECT row_key AS venditem_key, coalesce(status, 'cycle') AS status, final_key, hops
FROM items LEFT JOIN chains USING (row_key)
