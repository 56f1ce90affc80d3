-- platform_engagement: the query's result in DuckDB SQL over the clean and fact tables.
WITH e AS (
    SELECT user_id, event_id, event_ts, activity_date, coalesce(platform, 'unknown') AS platform
    FROM c_activity
),
marked AS (
    SELECT *,
           CASE WHEN lag(event_ts) OVER w IS NULL OR event_ts - lag(event_ts) OVER w > INTERVAL 30 MINUTE
                THEN 1 ELSE 0 END AS starts
    FROM e WINDOW w AS (PARTITION BY user_id, platform ORDER BY event_ts, event_id)
),
numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY user_id, platform ORDER BY event_ts, event_id
                                ROWS UNBOUNDED PRECEDING) AS session_no
    FROM marked
),
visits AS (
    SELECT platform, count(*) AS events,
           floor(epoch_us(max(event_ts)) / 1000000 - epoch_us(min(event_ts)) / 1000000) AS duration_seconds
    FROM numbered GROUP BY platform, user_id, session_no
),
per_platform AS (
    SELECT platform, count(*) AS sessions, avg(duration_seconds)::DOUBLE AS avg_session_seconds,
           avg(events)::DOUBLE AS avg_events_per_session
    FROM visits GROUP BY 1
),
active AS (
    SELECT platform, count(DISTINCT user_id) AS active_users, count(*) AS events FROM e GROUP BY 1
),
platform_days AS (
    SELECT platform, count(*) AS user_days
    FROM (SELECT DISTINCT platform, user_id, activity_date FROM e) GROUP BY 1
)
SELECT a.platform, CAST(a.active_users AS BIGINT) AS active_users, CAST(d.user_days AS BIGINT) AS user_days,
       d.user_days::DOUBLE / (SELECT count(*) FROM observed_days) AS avg_dau,
       CAST(a.events AS BIGINT) AS events, CAST(s.sessions AS BIGINT) AS sessions,
       s.sessions::DOUBLE / nullif(a.active_users, 0) AS sessions_per_user,
       s.avg_session_seconds, s.avg_events_per_session
FROM active a JOIN platform_days d USING (platform) JOIN per_platform s USING (platform)
