-- retention: the query's result in DuckDB SQL over the clean and fact tables.
SELECT  CAST(n.day_n AS INTEGER) AS day_n, CAST(p.new_users AS BIGINT) AS new_users,
       CAST(coalesce(r.retained, 0) AS BIGINT) AS retained,
       coalesce(r.retained, 0)::DOUBLE / nullif(p.new_users, 0)::DOUBLE AS retention
FROM (SELECT  count(*) AS new_users FROM user_profile ) p
CROSS JOIN (SELECT unnest([1, 7, 30]) AS day_n) n
LEFT JOIN (SELECT  d.activity_date - u.registration_date AS day_n, count(*) AS retained
           FROM user_days d JOIN user_profile u USING (user_id)
           WHERE d.activity_date - u.registration_date IN (SELECT unnest([1, 7, 30]))
           GROUP BY 1) r ON r.day_n = n.day_n
