-- repeat_purchase_rate: the query's result in DuckDB SQL over the clean and fact tables.
WITH ranked AS (
    SELECT user_id, order_date,
           row_number() OVER (PARTITION BY user_id ORDER BY ordered_at, order_id) AS nth,
           count(*) OVER (PARTITION BY user_id) AS n,
           first_value(order_date) OVER (PARTITION BY user_id ORDER BY ordered_at, order_id) AS first_date
    FROM order_facts
)
SELECT count(DISTINCT user_id) AS buyers,
       count(*) FILTER (WHERE nth = 2 AND order_date - first_date BETWEEN 0 AND 29) AS repeaters,
       (count(*) FILTER (WHERE nth = 2 AND order_date - first_date BETWEEN 0 AND 29))::DOUBLE
           / nullif(count(DISTINCT user_id), 0) AS repeat_rate
FROM ranked
