-- engagement_rollup: the query's result in DuckDB SQL over the clean and fact tables.
SELECT date_trunc('month', d.activity_date)::DATE AS month, user_channel AS channel, user_device AS device,
       count(*) AS user_days, count(DISTINCT d.user_id) AS mau,
       count(*)::DOUBLE / any_value(s.days) AS avg_dau,
       count(*)::DOUBLE / any_value(s.days) / count(DISTINCT d.user_id) AS stickiness
FROM (SELECT d.user_id, d.activity_date, coalesce(p.channel, 'unknown') AS user_channel,
             coalesce(p.device, 'unknown') AS user_device
      FROM user_days d LEFT JOIN user_profile p USING (user_id)) d
JOIN stickiness_rows s ON s.month = date_trunc('month', d.activity_date)
GROUP BY GROUPING SETS ((1, 2, 3), (1, 2), (1, 3), (1))
