-- romi_by_campaign_type: the query's result in DuckDB SQL over the clean and fact tables.
SELECT campaign_type, spend, gross_profit, romi,
       CASE WHEN romi IS NOT NULL THEN CAST(dense_rank() OVER (ORDER BY romi DESC NULLS LAST) AS INTEGER) END AS rank
FROM (SELECT campaign_type, CAST(sum(spend) AS DECIMAL(38,2)) AS spend,
             CAST(sum(gross_profit) AS DECIMAL(38,2)) AS gross_profit,
             (sum(gross_profit) - sum(spend))::DOUBLE / nullif(sum(spend), 0)::DOUBLE AS romi
      FROM campaign_totals GROUP BY campaign_type) x
