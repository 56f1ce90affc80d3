-- campaign_pacing: the query's result in DuckDB SQL over the clean and fact tables.
WITH bounds AS (SELECT max(stat_date) AS span_end FROM c_ad_stats),
runs AS (
    SELECT c.campaign_id, CAST(unnest(generate_series(
               c.started_on, least(coalesce(c.ended_on, b.span_end), b.span_end), INTERVAL 1 DAY))
               AS DATE) AS stat_date
    FROM c_campaigns c CROSS JOIN bounds b
    WHERE least(coalesce(c.ended_on, b.span_end), b.span_end) >= c.started_on
),
days AS (
    SELECT coalesce(r.campaign_id, s.campaign_id) AS campaign_id,
           coalesce(r.stat_date, s.stat_date) AS stat_date,
           r.campaign_id IS NOT NULL AS in_run,
           CAST(coalesce(s.spend, 0) AS DECIMAL(38,2)) AS spend
    FROM runs r FULL JOIN c_ad_stats s
      ON r.campaign_id = s.campaign_id AND r.stat_date = s.stat_date
)
SELECT d.campaign_id, d.stat_date, d.in_run,
       CAST(c.daily_budget AS DECIMAL(38,2)) AS daily_budget, d.spend,
       d.spend::DOUBLE / nullif(c.daily_budget, 0)::DOUBLE AS budget_used,
       CASE WHEN NOT d.in_run THEN 'outside_run'
            WHEN c.daily_budget IS NULL THEN NULL
            WHEN d.spend > c.daily_budget THEN 'over'
            WHEN d.spend < c.daily_budget * 0.5 THEN 'under'
            ELSE 'on_pace' END AS pacing
FROM days d LEFT JOIN c_campaigns c USING (campaign_id)
