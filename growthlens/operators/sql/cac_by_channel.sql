-- cac_by_channel: the query's result in DuckDB SQL over the clean and fact tables.
SELECT channel, spend, users, cac,
       CASE WHEN cac IS NOT NULL THEN CAST(dense_rank() OVER (ORDER BY cac ASC NULLS LAST) AS INTEGER) END AS rank
FROM (SELECT channel, spend, users, spend::DOUBLE / nullif(users, 0)::DOUBLE AS cac
      FROM (SELECT channel, CAST(sum(spend) AS DECIMAL(38,2)) AS spend, CAST(sum(users) AS BIGINT) AS users,
       CAST(sum(clicks) AS BIGINT) AS clicks, CAST(sum(gross_profit) AS DECIMAL(38,2)) AS gross_profit
FROM campaign_totals GROUP BY channel) s WHERE channel <> 'unknown') x
