-- refresh_daily_kpis: the daily table in DuckDB SQL over the clean and fact tables.
SELECT kpi_date, sum(new_users)::BIGINT AS new_users, sum(active_users)::BIGINT AS active_users,
       sum(orders)::BIGINT AS orders, sum(revenue)::DECIMAL(38, 2) AS revenue,
       sum(gross_profit)::DECIMAL(38, 2) AS gross_profit, sum(spend)::DECIMAL(38, 2) AS spend,
       sum(clicks)::BIGINT AS clicks
FROM (
  SELECT registration_date AS kpi_date, 1 AS new_users, 0 AS active_users, 0 AS orders, 0 AS revenue,
         0 AS gross_profit, 0 AS spend, 0 AS clicks FROM c_users
  UNION ALL SELECT activity_date, 0, 1, 0, 0, 0, 0, 0 FROM user_days
  UNION ALL SELECT order_date, 0, 0, 1, revenue, gross_profit, 0, 0 FROM order_facts
  UNION ALL SELECT stat_date, 0, 0, 0, 0, 0, spend, clicks FROM c_ad_stats
) AS figures
GROUP BY kpi_date
