-- product_companions: the query's result in DuckDB SQL over the clean and fact tables.
WITH items AS (
    SELECT DISTINCT l.order_id, l.product_id
    FROM c_lines l JOIN order_facts USING (order_id) JOIN c_products USING (product_id)
), holding AS (
    SELECT product_id, count(*) AS baskets FROM items GROUP BY product_id
), pairs AS (
    SELECT a.product_id, b.product_id AS companion_id, count(*) AS together
    FROM items a JOIN items b ON a.order_id = b.order_id AND a.product_id <> b.product_id GROUP BY 1, 2
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY together DESC, companion_id) AS rank FROM pairs
)
SELECT r.product_id, CAST(r.rank AS INTEGER) AS rank, r.companion_id, r.together AS orders_together,
       r.together::DOUBLE / h.baskets AS confidence,
       r.together::DOUBLE / h.baskets / (c.baskets::DOUBLE / (SELECT count(DISTINCT order_id) FROM items)) AS lift
FROM ranked r JOIN holding h USING (product_id) JOIN holding c ON c.product_id = r.companion_id
WHERE r.rank <= 5
