-- ordered_funnel_by_event_type: the query's result in DuckDB SQL over the clean and fact tables.
WITH f AS (
    SELECT user_id, activity_date,
           max(CASE WHEN event_type = 'product_view' THEN 1 ELSE 0 END) AS s1,
           max(CASE WHEN event_type = 'add_to_cart' THEN 1 ELSE 0 END) AS s2,
           max(CASE WHEN event_type = 'checkout_start' THEN 1 ELSE 0 END) AS s3,
           max(CASE WHEN event_type = 'purchase' THEN 1 ELSE 0 END) AS s4
    FROM c_activity GROUP BY 1, 2
),
r1 AS (
    SELECT user_id, activity_date, min(event_ts) AS t FROM c_activity
    WHERE event_type = 'product_view' GROUP BY 1, 2
),
r2 AS (
    SELECT e.user_id, e.activity_date, min(e.event_ts) AS t
    FROM c_activity e JOIN r1 p ON p.user_id = e.user_id AND p.activity_date = e.activity_date
    WHERE e.event_type = 'add_to_cart' AND e.event_ts >= p.t GROUP BY 1, 2
),
r3 AS (
    SELECT e.user_id, e.activity_date, min(e.event_ts) AS t
    FROM c_activity e JOIN r2 p ON p.user_id = e.user_id AND p.activity_date = e.activity_date
    WHERE e.event_type = 'checkout_start' AND e.event_ts >= p.t GROUP BY 1, 2
),
r4 AS (
    SELECT e.user_id, e.activity_date, min(e.event_ts) AS t
    FROM c_activity e JOIN r3 p ON p.user_id = e.user_id AND p.activity_date = e.activity_date
    WHERE e.event_type = 'purchase' AND e.event_ts >= p.t GROUP BY 1, 2
),
passed AS (
    SELECT activity_date, 1 AS step_no, count(*) AS n FROM r1 GROUP BY 1
    UNION ALL SELECT activity_date, 2, count(*) FROM r2 GROUP BY 1
    UNION ALL SELECT activity_date, 3, count(*) FROM r3 GROUP BY 1
    UNION ALL SELECT activity_date, 4, count(*) FROM r4 GROUP BY 1
),
per_step AS (
    SELECT activity_date, 1 AS step_no, sum(s1) AS users FROM f GROUP BY 1
    UNION ALL SELECT activity_date, 2, sum(s2) FROM f GROUP BY 1
    UNION ALL SELECT activity_date, 3, sum(s3) FROM f GROUP BY 1
    UNION ALL SELECT activity_date, 4, sum(s4) FROM f GROUP BY 1
),
steps AS (
    SELECT * FROM (VALUES (1, 'product_view'), (2, 'add_to_cart'), (3, 'checkout_start'),
                          (4, 'purchase')) AS v(step_no, step)
),
grid AS (
    SELECT o.activity_date, s.step_no, s.step,
           coalesce(a.active_users, 0) AS active_users,
           coalesce(u.users, 0) AS users, coalesce(p.n, 0) AS funnel_users
    FROM observed_days o CROSS JOIN steps s
    LEFT JOIN (SELECT activity_date, count(*) AS active_users FROM user_days GROUP BY 1) a
        USING (activity_date)
    LEFT JOIN per_step u ON u.activity_date = o.activity_date AND u.step_no = s.step_no
    LEFT JOIN passed p ON p.activity_date = o.activity_date AND p.step_no = s.step_no
)
SELECT activity_date, CAST(step_no AS INTEGER) AS step_no, step,
       CAST(active_users AS BIGINT) AS active_users, CAST(users AS BIGINT) AS users,
       CAST(funnel_users AS BIGINT) AS funnel_users,
       funnel_users::DOUBLE / nullif(coalesce(lag(funnel_users) OVER (PARTITION BY activity_date ORDER BY step_no),
                                              active_users), 0)::DOUBLE AS step_conversion,
       funnel_users::DOUBLE / nullif(first_value(funnel_users) OVER (PARTITION BY activity_date ORDER BY step_no), 0)::DOUBLE
           AS overall_conversion
FROM grid
