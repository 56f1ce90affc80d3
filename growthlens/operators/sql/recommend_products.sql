-- recommend_products: the query's result in DuckDB SQL over the clean and fact tables.
WITH items AS (
    SELECT DISTINCT l.order_id, l.product_id, o.user_id
    FROM c_lines l JOIN order_facts o USING (order_id) JOIN c_products p USING (product_id)
),
held AS (SELECT product_id, count(*) AS baskets FROM items GROUP BY 1),
pairs AS (
    SELECT a.product_id, b.product_id AS companion_id, count(*) AS together
    FROM items a JOIN items b ON a.order_id = b.order_id AND a.product_id <> b.product_id GROUP BY 1, 2
),
companions AS (
    SELECT p.product_id, p.companion_id, p.together::DOUBLE / h.baskets AS confidence
    FROM pairs p JOIN held h USING (product_id)
    QUALIFY row_number() OVER (PARTITION BY p.product_id ORDER BY p.together DESC, p.companion_id) <= 5
),
bought AS (SELECT DISTINCT user_id, product_id FROM items),
scores AS (
    SELECT b.user_id, c.companion_id AS product_id, round(sum(c.confidence), 12) AS score
    FROM bought b JOIN companions c USING (product_id) GROUP BY 1, 2
)
SELECT u.user_id, CAST(row_number() OVER (PARTITION BY u.user_id ORDER BY coalesce(s.score, 0) DESC,
           coalesce(h.baskets, 0) DESC, p.product_id) AS INTEGER) AS rank,
       p.product_id, coalesce(s.score, 0)::DOUBLE AS score
FROM c_users u CROSS JOIN c_products p
LEFT JOIN scores s ON s.user_id = u.user_id AND s.product_id = p.product_id
LEFT JOIN held h ON h.product_id = p.product_id
WHERE NOT EXISTS (SELECT 1 FROM bought b WHERE b.user_id = u.user_id AND b.product_id = p.product_id)
QUALIFY rank <= 5
