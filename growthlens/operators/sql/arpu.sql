-- arpu: the query's result in DuckDB SQL over the clean and fact tables.
SELECT CAST(coalesce(sum(revenue), 0) AS DECIMAL(38,2)) AS revenue, count(*) AS users,
       sum(revenue)::DOUBLE / nullif(count(*), 0) AS arpu FROM user_facts
