-- monetization_rollup: the query's result in DuckDB SQL over the clean and fact tables.
WITH repeaters AS (
    SELECT user_id FROM (
        SELECT user_id, order_date - first_value(order_date) OVER w AS days, row_number() OVER w AS nth
        FROM order_facts WINDOW w AS (PARTITION BY user_id ORDER BY ordered_at, order_id))
    WHERE nth = 2 AND days BETWEEN 0 AND 29
), users AS (
    SELECT f.*, s.segment, r.user_id IS NOT NULL AS repeats
    FROM user_facts f LEFT JOIN repeaters r USING (user_id)
    JOIN (SELECT user_id, CASE WHEN active_days <= 0 THEN 'inactive' WHEN active_days < 8 THEN 'light'
                 WHEN active_days < 15 THEN 'regular' ELSE 'power' END AS segment FROM user_facts) s USING (user_id)
), sums AS (
    SELECT channel, device, segment, count(*) AS users, count(*) FILTER (WHERE orders >= 1) AS payers,
           CAST(coalesce(sum(orders), 0) AS BIGINT) AS orders, CAST(coalesce(sum(revenue), 0) AS DECIMAL(38,2)) AS revenue,
           count(*) FILTER (WHERE repeats) AS repeaters
    FROM users GROUP BY CUBE (channel, device, segment)
)
SELECT *, revenue::DOUBLE / nullif(users, 0) AS arpu, revenue::DOUBLE / nullif(payers, 0) AS arppu,
       payers::DOUBLE / nullif(users, 0) AS payer_share, revenue::DOUBLE / nullif(orders, 0) AS aov,
       repeaters::DOUBLE / nullif(payers, 0) AS repeat_rate
FROM sums
