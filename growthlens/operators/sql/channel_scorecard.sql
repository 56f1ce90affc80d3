-- channel_scorecard: the query's result in DuckDB SQL over the clean and fact tables.
SELECT channel, spend, clicks, users, payers, cac, ltv_30d, romi, conversion, cac < ltv_30d AS is_viable
FROM (SELECT coalesce(s.channel, u.channel) AS channel, s.spend, s.clicks,
             CAST(coalesce(u.users, 0) AS BIGINT) AS users, CAST(coalesce(u.payers, 0) AS BIGINT) AS payers,
             s.spend::DOUBLE / nullif(coalesce(u.users, 0), 0)::DOUBLE AS cac,
             u.revenue_30d::DOUBLE / nullif(coalesce(u.users, 0), 0)::DOUBLE AS ltv_30d,
             (s.gross_profit - s.spend)::DOUBLE / nullif(s.spend, 0)::DOUBLE AS romi,
             coalesce(u.payers, 0)::DOUBLE / nullif(coalesce(u.users, 0), 0)::DOUBLE AS conversion
      FROM (SELECT channel, CAST(sum(spend) AS DECIMAL(38,2)) AS spend, CAST(sum(users) AS BIGINT) AS users,
       CAST(sum(clicks) AS BIGINT) AS clicks, CAST(sum(gross_profit) AS DECIMAL(38,2)) AS gross_profit
FROM campaign_totals GROUP BY channel) s FULL JOIN (SELECT channel, count(*) AS users, count(*) FILTER (WHERE orders >= 1) AS payers,
       count(*) FILTER (WHERE orders >= 2) AS repeat_payers,
       CAST(sum(revenue_30d) AS DECIMAL(38,2)) AS revenue_30d
FROM user_facts GROUP BY channel) u ON s.channel = u.channel) x
