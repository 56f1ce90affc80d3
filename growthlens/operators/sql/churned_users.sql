-- churned_users: the query's result in DuckDB SQL over the clean and fact tables.
WITH bound AS (SELECT max(activity_date) AS as_of FROM user_days),
last AS (SELECT user_id, max(activity_date) AS last_active_date FROM user_days GROUP BY user_id)
SELECT u.user_id, l.last_active_date, CAST(a.as_of - l.last_active_date AS INTEGER) AS days_inactive
FROM c_users u CROSS JOIN bound a LEFT JOIN last l USING (user_id)
WHERE u.registration_date <= a.as_of - 30
  AND (l.last_active_date IS NULL OR l.last_active_date < a.as_of - 29)
