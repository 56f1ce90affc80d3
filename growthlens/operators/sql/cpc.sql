-- cpc: the query's result in DuckDB SQL over the clean and fact tables.
SELECT campaign_id, channel, spend, clicks,
       spend::DOUBLE / nullif(clicks, 0)::DOUBLE AS cpc
FROM (
SELECT s.campaign_id, coalesce(c.channel, 'unknown') AS channel,
       CAST(sum(s.spend) AS DECIMAL(38,2)) AS spend,
       CAST(sum(s.impressions) AS BIGINT) AS impressions,
       CAST(sum(s.clicks) AS BIGINT) AS clicks
FROM c_ad_stats s LEFT JOIN c_campaigns c USING (campaign_id)
GROUP BY s.campaign_id, c.channel
) d
