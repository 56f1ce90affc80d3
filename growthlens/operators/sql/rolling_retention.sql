-- rolling_retention: the query's result in DuckDB SQL over the clean and fact tables.
SELECT CAST(n.day_n AS INTEGER) AS day_n, CAST(p.new_users AS BIGINT) AS new_users,
       CAST(count(l.user_id) AS BIGINT) AS retained,
       count(l.user_id)::DOUBLE / nullif(p.new_users, 0)::DOUBLE AS retention
FROM (SELECT count(*) AS new_users FROM c_users) p
CROSS JOIN (SELECT unnest([1, 7, 30]) AS day_n) n
LEFT JOIN (SELECT d.user_id, max(d.activity_date - u.registration_date) AS last_day_n
           FROM user_days d JOIN user_profile u USING (user_id) GROUP BY 1) l ON l.last_day_n >= n.day_n
GROUP BY n.day_n, p.new_users
