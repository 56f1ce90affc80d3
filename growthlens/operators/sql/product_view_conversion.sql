-- product_view_conversion: the query's result in DuckDB SQL over the clean and fact tables.
WITH views AS (
    SELECT p.product_id, a.user_id, min(a.event_ts) AS first_view
    FROM c_activity a JOIN c_products p ON split_part(a.page, '?', 1) = '/product/' || p.product_id
    GROUP BY 1, 2
),
judged AS (
    SELECT v.product_id, EXISTS (
        SELECT 1 FROM order_facts o JOIN c_lines l USING (order_id)
        WHERE o.user_id = v.user_id AND l.product_id = v.product_id AND o.ordered_at >= v.first_view) AS bought
    FROM views v
)
SELECT p.product_id, count(j.product_id) AS viewers, count(*) FILTER (j.bought) AS buyers,
       buyers::DOUBLE / nullif(viewers, 0) AS conversion
FROM c_products p LEFT JOIN judged j USING (product_id) GROUP BY p.product_id
