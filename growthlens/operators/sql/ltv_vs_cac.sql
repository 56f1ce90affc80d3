-- ltv_vs_cac: the query's result in DuckDB SQL over the clean and fact tables.
SELECT channel, spend, users, revenue_30d, cac, ltv, ltv / nullif(cac, 0) AS ltv_to_cac, cac < ltv AS is_viable
FROM (SELECT s.channel, s.spend, s.users,
             CAST(coalesce(u.revenue_30d, 0) AS DECIMAL(38,2)) AS revenue_30d,
             s.spend::DOUBLE / nullif(s.users, 0)::DOUBLE AS cac,
             coalesce(u.revenue_30d, 0)::DOUBLE / nullif(s.users, 0)::DOUBLE AS ltv
      FROM (SELECT channel, CAST(sum(spend) AS DECIMAL(38,2)) AS spend, CAST(sum(users) AS BIGINT) AS users,
       CAST(sum(clicks) AS BIGINT) AS clicks, CAST(sum(gross_profit) AS DECIMAL(38,2)) AS gross_profit
FROM campaign_totals GROUP BY channel) s LEFT JOIN (SELECT channel, count(*) AS users, count(*) FILTER (WHERE orders >= 1) AS payers,
       count(*) FILTER (WHERE orders >= 2) AS repeat_payers,
       CAST(sum(revenue_30d) AS DECIMAL(38,2)) AS revenue_30d
FROM user_facts GROUP BY channel) u USING (channel)
      WHERE s.channel <> 'unknown') x
