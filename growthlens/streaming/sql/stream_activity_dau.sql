-- stream_activity_dau: distinct users per day among events that arrived before
-- 00:00 of the third day after their date.
SELECT activity_date, count(DISTINCT user_id) AS dau
FROM c_activity
WHERE received_at < CAST(activity_date + 3 AS TIMESTAMP)
GROUP BY activity_date
