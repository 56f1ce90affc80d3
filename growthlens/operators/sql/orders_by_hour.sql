-- orders_by_hour: the query's result in DuckDB SQL over the clean and fact tables.
SELECT hour, orders, orders::DOUBLE / sum(orders) OVER () AS share,
       CAST(dense_rank() OVER (ORDER BY orders DESC) AS INTEGER) AS rank
FROM (SELECT CAST(hour(ordered_at) AS INTEGER) AS hour, count(*) AS orders FROM order_facts GROUP BY 1) x
