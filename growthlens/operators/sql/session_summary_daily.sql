-- session_summary_daily: the query's result in DuckDB SQL over the clean and fact tables.
SELECT CAST(session_start AS DATE) AS session_date, count(*) AS sessions, count(DISTINCT user_id) AS users,
       avg(duration_seconds)::DOUBLE AS avg_duration_seconds, avg(events)::DOUBLE AS avg_events
FROM (
WITH e AS (
    SELECT user_id, event_id, event_ts,
           CASE WHEN lag(event_ts) OVER (PARTITION BY user_id ORDER BY event_ts, event_id) IS NULL
                  OR event_ts - lag(event_ts) OVER (PARTITION BY user_id ORDER BY event_ts, event_id) > INTERVAL 30 MINUTE
                THEN 1 ELSE 0 END AS starts
    FROM c_activity
),
n AS (
    SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY event_ts, event_id ROWS UNBOUNDED PRECEDING) AS session_no
    FROM e
)
SELECT user_id, min(event_ts) AS session_start, max(event_ts) AS session_end, count(*) AS events,
       CAST(floor(epoch_us(max(event_ts)) / 1000000 - epoch_us(min(event_ts)) / 1000000) AS BIGINT) AS duration_seconds
FROM n GROUP BY user_id, session_no
) s GROUP BY 1
