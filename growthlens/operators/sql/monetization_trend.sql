-- monetization_trend: the query's result in DuckDB SQL over the clean and fact tables.
WITH known AS (
    SELECT f.user_id, CAST(date_trunc('month', f.order_date) AS DATE) AS month, f.revenue
    FROM order_facts f JOIN c_users u USING (user_id)
),
signups AS (SELECT cohort_month AS month, count(*) AS signups FROM user_profile GROUP BY 1),
bounds AS (
    SELECT (SELECT min(month) FROM signups) AS lo,
           greatest((SELECT max(month) FROM signups), coalesce((SELECT max(month) FROM known), (SELECT max(month) FROM signups))) AS hi
),
months AS (
    SELECT CAST(unnest(generate_series(lo::TIMESTAMP, hi::TIMESTAMP, INTERVAL 1 MONTH)) AS DATE) AS month FROM bounds
),
mo AS (SELECT month, sum(revenue) AS revenue, count(DISTINCT user_id) AS payers FROM known GROUP BY 1)
SELECT m.month, CAST(coalesce(mo.revenue, 0) AS DECIMAL(38,2)) AS revenue,
       CAST(sum(coalesce(s.signups, 0)) OVER (ORDER BY m.month) AS BIGINT) AS users,
       CAST(coalesce(mo.payers, 0) AS BIGINT) AS payers,
       coalesce(mo.revenue, 0)::DOUBLE / nullif(sum(coalesce(s.signups, 0)) OVER (ORDER BY m.month), 0) AS arpu,
       coalesce(mo.revenue, 0)::DOUBLE / nullif(coalesce(mo.payers, 0), 0) AS arppu,
       coalesce(mo.payers, 0)::DOUBLE / nullif(sum(coalesce(s.signups, 0)) OVER (ORDER BY m.month), 0) AS payer_share
FROM months m LEFT JOIN signups s USING (month) LEFT JOIN mo USING (month)
