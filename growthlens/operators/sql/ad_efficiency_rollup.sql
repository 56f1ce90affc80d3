-- ad_efficiency_rollup: the query's result in DuckDB SQL over the clean and fact tables.
SELECT k.channel, k.campaign_type, CAST(coalesce(sum(a.spend), 0) AS DECIMAL(38,2)) AS spend,
       CAST(coalesce(sum(a.impressions), 0) AS BIGINT) AS impressions, CAST(coalesce(sum(a.clicks), 0) AS BIGINT) AS clicks,
       sum(a.spend)::DOUBLE * 1000 / nullif(sum(a.impressions), 0) AS cpm,
       sum(a.spend)::DOUBLE / nullif(sum(a.clicks), 0) AS cpc,
       sum(a.clicks)::DOUBLE / nullif(sum(a.impressions), 0) AS ctr
FROM c_ad_stats a JOIN campaign_totals k USING (campaign_id)
GROUP BY GROUPING SETS ((k.channel, k.campaign_type), (k.channel), (k.campaign_type), ())
