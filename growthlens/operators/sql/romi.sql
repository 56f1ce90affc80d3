-- romi: the query's result in DuckDB SQL over the clean and fact tables.
SELECT campaign_id, channel, campaign_type, spend, gross_profit,
       (gross_profit - spend)::DOUBLE / nullif(spend, 0)::DOUBLE AS romi,
       (gross_profit - spend)::DOUBLE / nullif(spend, 0)::DOUBLE > 0 AS is_profitable
FROM campaign_totals
