-- time_to_first_purchase: the query's result in DuckDB SQL over the clean and fact tables.
SELECT channel, count(*) AS payers, avg(days)::DOUBLE AS mean_days,
       CAST(quantile_disc(days, 0.5) AS INTEGER) AS median_days, CAST(max(days) AS INTEGER) AS max_days
FROM (SELECT channel, CAST(first_order_at AS DATE) - registration_date AS days
      FROM user_facts WHERE orders >= 1) x
GROUP BY channel
