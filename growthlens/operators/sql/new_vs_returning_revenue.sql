-- new_vs_returning_revenue: the query's result in DuckDB SQL over the clean and fact tables.
WITH o AS (
    SELECT f.user_id, CAST(date_trunc('month', f.order_date) AS DATE) AS month, f.revenue,
           p.cohort_month >= CAST(date_trunc('month', f.order_date) AS DATE) AS is_new
    FROM order_facts f JOIN user_profile p USING (user_id)
)
SELECT month,
       CAST(coalesce(sum(revenue) FILTER (WHERE is_new), 0) AS DECIMAL(38,2)) AS new_revenue,
       CAST(coalesce(sum(revenue) FILTER (WHERE NOT is_new), 0) AS DECIMAL(38,2)) AS returning_revenue,
       count(DISTINCT user_id) FILTER (WHERE is_new) AS new_buyers,
       count(DISTINCT user_id) FILTER (WHERE NOT is_new) AS returning_buyers
FROM o GROUP BY month
