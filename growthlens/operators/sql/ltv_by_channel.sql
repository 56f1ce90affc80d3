-- ltv_by_channel: the query's result in DuckDB SQL over the clean and fact tables.
SELECT channel, users, revenue, ltv,
       CAST(dense_rank() OVER (ORDER BY ltv DESC NULLS LAST) AS INTEGER) AS rank
FROM (SELECT channel, users, revenue_30d AS revenue, revenue_30d::DOUBLE / nullif(users, 0)::DOUBLE AS ltv
      FROM (SELECT channel, count(*) AS users, count(*) FILTER (WHERE orders >= 1) AS payers,
       count(*) FILTER (WHERE orders >= 2) AS repeat_payers,
       CAST(sum(revenue_30d) AS DECIMAL(38,2)) AS revenue_30d
FROM user_facts GROUP BY channel) u) x
