-- alert_ad_anomalies: the query's result in DuckDB SQL over the clean and fact tables.
WITH figures AS (
    SELECT campaign_id, stat_date, 'spend' AS metric, spend::DOUBLE AS value FROM c_ad_stats
    UNION ALL SELECT campaign_id, stat_date, 'cpm', spend::DOUBLE * 1000 / nullif(impressions, 0) FROM c_ad_stats
    UNION ALL SELECT campaign_id, stat_date, 'cpc', spend::DOUBLE / nullif(clicks, 0) FROM c_ad_stats
    UNION ALL SELECT campaign_id, stat_date, 'ctr', clicks::DOUBLE / nullif(impressions, 0) FROM c_ad_stats
)
SELECT f.campaign_id, f.stat_date, f.metric, f.value, median(e.value) AS expected, mad(e.value) AS spread
FROM figures f JOIN figures e
  ON e.campaign_id = f.campaign_id AND e.metric = f.metric AND f.stat_date - e.stat_date BETWEEN 1 AND 28
WHERE f.value IS NOT NULL AND e.value IS NOT NULL
GROUP BY ALL
HAVING count(*) >= 14 AND abs(f.value - median(e.value)) > 5 * mad(e.value)
