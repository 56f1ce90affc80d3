-- rolling_active_users: the query's result in DuckDB SQL over the clean and fact tables.
SELECT o.activity_date,
       CAST(count(DISTINCT d.user_id) FILTER (WHERE d.activity_date = o.activity_date) AS BIGINT) AS dau,
       CAST(count(DISTINCT d.user_id) FILTER (WHERE d.activity_date > o.activity_date - 7) AS BIGINT) AS wau,
       CAST(count(DISTINCT d.user_id) AS BIGINT) AS active_28d
FROM observed_days o LEFT JOIN user_days d
  ON d.activity_date <= o.activity_date AND d.activity_date > o.activity_date - 28
GROUP BY o.activity_date
