-- ltv_curve_by_cohort: the query's result in DuckDB SQL over the clean and fact tables.
WITH cohorts AS (SELECT cohort_month, count(*) AS users FROM user_profile GROUP BY 1),
offs AS (
    SELECT p.cohort_month, f.order_date - p.registration_date AS off, f.revenue
    FROM order_facts f JOIN user_profile p USING (user_id)
)
SELECT c.cohort_month, CAST(n.day_n AS INTEGER) AS day_n, c.users,
       CAST(coalesce((SELECT sum(o.revenue) FROM offs o WHERE o.cohort_month = c.cohort_month
                      AND o.off >= 0 AND o.off < n.day_n), 0) AS DECIMAL(38,2)) AS revenue,
       coalesce((SELECT sum(o.revenue) FROM offs o WHERE o.cohort_month = c.cohort_month
                 AND o.off >= 0 AND o.off < n.day_n), 0)::DOUBLE / c.users AS ltv
FROM cohorts c CROSS JOIN (SELECT unnest([7, 30, 60, 90, 180, 365]) AS day_n) n
