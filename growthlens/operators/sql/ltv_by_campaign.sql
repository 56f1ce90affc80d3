-- ltv_by_campaign: the query's result in DuckDB SQL over the clean and fact tables.
SELECT campaign_id, channel, campaign_type, count(*) AS users,
       CAST(sum(revenue_30d) AS DECIMAL(38,2)) AS revenue_30d,
       sum(revenue_30d)::DOUBLE / count(*)::DOUBLE AS ltv
FROM user_facts WHERE campaign_id IS NOT NULL GROUP BY campaign_id, channel, campaign_type
