-- cohort_matrix: the query's result in DuckDB SQL over the clean and fact tables.
WITH last AS (
    SELECT CAST(date_trunc('month', greatest((SELECT max(activity_date) FROM user_days),
                                             (SELECT max(order_date) FROM order_facts))) AS DATE) AS last_month
),
cohorts AS (SELECT cohort_month, count(*) AS cohort_size FROM user_profile GROUP BY 1),
grid AS (
    SELECT c.cohort_month, c.cohort_size, unnest(range(0, greatest(0,
           12 * (year(l.last_month) - year(c.cohort_month)) + month(l.last_month) - month(c.cohort_month)) + 1)) AS month_index
    FROM cohorts c CROSS JOIN last l
),
act AS (
    SELECT p.cohort_month,
           12 * (year(d.activity_date) - year(p.cohort_month)) + month(d.activity_date) - month(p.cohort_month) AS month_index,
           count(DISTINCT d.user_id) AS active_users, count(*) AS user_days
    FROM user_days d JOIN user_profile p USING (user_id) GROUP BY 1, 2
),
rev AS (
    SELECT p.cohort_month,
           12 * (year(f.order_date) - year(p.cohort_month)) + month(f.order_date) - month(p.cohort_month) AS month_index,
           sum(f.revenue) AS revenue
    FROM order_facts f JOIN user_profile p USING (user_id) GROUP BY 1, 2
)
SELECT g.cohort_month, CAST(g.month_index AS INTEGER) AS month_index, CAST(g.cohort_size AS BIGINT) AS cohort_size,
       CAST(coalesce(a.active_users, 0) AS BIGINT) AS active_users,
       coalesce(a.active_users, 0)::DOUBLE / g.cohort_size AS active_share,
       a.user_days::DOUBLE / nullif(a.active_users, 0) AS days_per_active_user,
       coalesce(r.revenue, 0)::DOUBLE / g.cohort_size AS revenue_per_user
FROM grid g LEFT JOIN act a USING (cohort_month, month_index) LEFT JOIN rev r USING (cohort_month, month_index)
