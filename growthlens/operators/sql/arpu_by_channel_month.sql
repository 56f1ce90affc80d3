-- arpu_by_channel_month: the query's result in DuckDB SQL over the clean and fact tables.
WITH known AS (
    SELECT p.channel, f.user_id, CAST(date_trunc('month', f.order_date) AS DATE) AS month, f.revenue
    FROM order_facts f JOIN user_profile p USING (user_id)
),
signups AS (SELECT channel, cohort_month AS month, count(*) AS signups FROM user_profile GROUP BY 1, 2),
bounds AS (
    SELECT (SELECT min(month) FROM signups) AS lo,
           greatest((SELECT max(month) FROM signups),
                    coalesce((SELECT max(month) FROM known), (SELECT max(month) FROM signups))) AS hi
),
months AS (
    SELECT CAST(unnest(generate_series(lo::TIMESTAMP, hi::TIMESTAMP, INTERVAL 1 MONTH)) AS DATE) AS month
    FROM bounds
),
grid AS (SELECT c.channel, m.month FROM (SELECT DISTINCT channel FROM user_profile) c CROSS JOIN months m),
mo AS (SELECT channel, month, sum(revenue) AS revenue, count(DISTINCT user_id) AS payers FROM known GROUP BY 1, 2),
base AS (
    SELECT g.channel, g.month, coalesce(mo.revenue, 0) AS revenue,
           sum(coalesce(s.signups, 0)) OVER (PARTITION BY g.channel ORDER BY g.month) AS users,
           coalesce(mo.payers, 0) AS payers
    FROM grid g LEFT JOIN signups s USING (channel, month) LEFT JOIN mo USING (channel, month)
)
SELECT channel, month, CAST(revenue AS DECIMAL(38,2)) AS revenue, CAST(users AS BIGINT) AS users,
       CAST(payers AS BIGINT) AS payers,
       revenue::DOUBLE / nullif(users, 0) AS arpu,
       revenue::DOUBLE / nullif(payers, 0) AS arppu,
       payers::DOUBLE / nullif(users, 0) AS payer_share
FROM base
