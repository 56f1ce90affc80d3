-- device_comparison: the query's result in DuckDB SQL over the clean and fact tables.
SELECT device, count(*) AS users, avg(active_days)::DOUBLE AS avg_active_days,
       sum(orders)::DOUBLE / count(*) AS orders_per_user,
       count(*) FILTER (WHERE orders >= 1)::DOUBLE / count(*) AS payer_share,
       sum(revenue)::DOUBLE / count(*) AS arpu,
       sum(revenue)::DOUBLE / nullif(sum(orders), 0) AS aov
FROM user_facts GROUP BY device
