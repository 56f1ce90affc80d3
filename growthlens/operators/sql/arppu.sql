-- arppu: the query's result in DuckDB SQL over the clean and fact tables.
SELECT CAST(coalesce(sum(revenue), 0) AS DECIMAL(38,2)) AS revenue,
       count(*) FILTER (WHERE orders >= 1) AS payers,
       coalesce(sum(revenue), 0)::DOUBLE / nullif(count(*) FILTER (WHERE orders >= 1), 0) AS arppu FROM user_facts
