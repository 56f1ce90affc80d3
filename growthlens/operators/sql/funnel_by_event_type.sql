-- funnel_by_event_type: the query's result in DuckDB SQL over the clean and fact tables.
WITH f AS (
    SELECT user_id, activity_date,
           max(CASE WHEN event_type = 'product_view' THEN 1 ELSE 0 END) AS s1,
           max(CASE WHEN event_type = 'add_to_cart' THEN 1 ELSE 0 END) AS s2,
           max(CASE WHEN event_type = 'checkout_start' THEN 1 ELSE 0 END) AS s3,
           max(CASE WHEN event_type = 'purchase' THEN 1 ELSE 0 END) AS s4
    FROM c_activity GROUP BY 1, 2
),
per_step AS (
    SELECT activity_date, 1 AS step_no, 'product_view' AS step, s1 AS reached, s1 AS through FROM f
    UNION ALL SELECT activity_date, 2, 'add_to_cart', s2, s1 * s2 FROM f
    UNION ALL SELECT activity_date, 3, 'checkout_start', s3, s1 * s2 * s3 FROM f
    UNION ALL SELECT activity_date, 4, 'purchase', s4, s1 * s2 * s3 * s4 FROM f
),
daily AS (
    SELECT activity_date, step_no, sum(reached) AS users, sum(through) AS funnel_users
    FROM per_step GROUP BY 1, 2
),
steps AS (
    SELECT * FROM (VALUES (1, 'product_view'), (2, 'add_to_cart'), (3, 'checkout_start'),
                          (4, 'purchase')) AS v(step_no, step)
),
grid AS (
    SELECT o.activity_date, s.step_no, s.step,
           coalesce(a.active_users, 0) AS active_users,
           coalesce(d.users, 0) AS users, coalesce(d.funnel_users, 0) AS funnel_users
    FROM observed_days o CROSS JOIN steps s
    LEFT JOIN (SELECT activity_date, count(*) AS active_users FROM user_days GROUP BY 1) a
        USING (activity_date)
    LEFT JOIN daily d ON d.activity_date = o.activity_date AND d.step_no = s.step_no
)
SELECT activity_date, CAST(step_no AS INTEGER) AS step_no, step,
       CAST(active_users AS BIGINT) AS active_users, CAST(users AS BIGINT) AS users,
       CAST(funnel_users AS BIGINT) AS funnel_users,
       funnel_users::DOUBLE / nullif(coalesce(lag(funnel_users) OVER (PARTITION BY activity_date ORDER BY step_no),
                                              active_users), 0)::DOUBLE AS step_conversion,
       funnel_users::DOUBLE / nullif(first_value(funnel_users) OVER (PARTITION BY activity_date ORDER BY step_no), 0)::DOUBLE
           AS overall_conversion
FROM grid
