-- daily_ad_performance: the query's result in DuckDB SQL over the clean and fact tables.
SELECT stat_date, channel, spend, impressions, clicks,
       spend::DOUBLE * 1000 / nullif(impressions, 0)::DOUBLE AS cpm,
       spend::DOUBLE / nullif(clicks, 0)::DOUBLE AS cpc,
       clicks::DOUBLE / nullif(impressions, 0)::DOUBLE AS ctr
FROM (SELECT s.stat_date, coalesce(c.channel, 'unknown') AS channel,
             CAST(sum(s.spend) AS DECIMAL(38,2)) AS spend,
             CAST(sum(s.impressions) AS BIGINT) AS impressions,
             CAST(sum(s.clicks) AS BIGINT) AS clicks
      FROM c_ad_stats s LEFT JOIN c_campaigns c USING (campaign_id)
      GROUP BY 1, 2) d
