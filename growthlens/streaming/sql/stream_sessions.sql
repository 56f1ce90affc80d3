-- stream_sessions: sessions (30-minute gap) of events that arrived within an hour.
WITH used AS (
    SELECT * FROM c_activity WHERE received_at - event_ts <= INTERVAL 1 HOUR
),
e AS (
    SELECT user_id, event_id, event_ts,
           CASE WHEN lag(event_ts) OVER (PARTITION BY user_id ORDER BY event_ts, event_id) IS NULL
                  OR event_ts - lag(event_ts) OVER (PARTITION BY user_id ORDER BY event_ts, event_id) > INTERVAL 30 MINUTE
                THEN 1 ELSE 0 END AS starts
    FROM used
),
n AS (
    SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY event_ts, event_id ROWS UNBOUNDED PRECEDING) AS session_no
    FROM e
)
SELECT user_id, min(event_ts) AS session_start, max(event_ts) AS session_end, count(*) AS events,
       CAST(floor(epoch_us(max(event_ts)) / 1000000 - epoch_us(min(event_ts)) / 1000000) AS BIGINT) AS duration_seconds
FROM n GROUP BY user_id, session_no
