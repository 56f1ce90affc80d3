-- growth_accounting: the query's result in DuckDB SQL over the clean and fact tables.
WITH um AS (
    SELECT DISTINCT user_id, CAST(date_trunc('month', activity_date) AS DATE) AS month FROM user_days
),
flagged AS (
    SELECT month,
           lag(month) OVER (PARTITION BY user_id ORDER BY month) AS prev,
           lead(month) OVER (PARTITION BY user_id ORDER BY month) AS next
    FROM um
),
counts AS (
    SELECT month, count(*) AS active,
           count(*) FILTER (WHERE prev IS NULL) AS new,
           count(*) FILTER (WHERE prev = CAST(month - INTERVAL 1 MONTH AS DATE)) AS retained,
           count(*) FILTER (WHERE prev IS NOT NULL AND prev <> CAST(month - INTERVAL 1 MONTH AS DATE)) AS resurrected
    FROM flagged GROUP BY month
),
churn AS (
    SELECT CAST(month + INTERVAL 1 MONTH AS DATE) AS month, count(*) AS churned
    FROM flagged WHERE next IS NULL OR next <> CAST(month + INTERVAL 1 MONTH AS DATE) GROUP BY 1
)
SELECT m.month, CAST(coalesce(active, 0) AS BIGINT) AS active, CAST(coalesce(new, 0) AS BIGINT) AS new,
       CAST(coalesce(retained, 0) AS BIGINT) AS retained, CAST(coalesce(resurrected, 0) AS BIGINT) AS resurrected,
       CAST(coalesce(churned, 0) AS BIGINT) AS churned
FROM monthly m LEFT JOIN counts USING (month) LEFT JOIN churn USING (month)
